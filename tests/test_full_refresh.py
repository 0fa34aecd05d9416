"""End-to-end tests for the full refresh and the CLI.

These cover pipeline stages and files, so they train few trees. Model quality is tested separately.
"""

import csv
import shutil
from pathlib import Path

import pytest

from journeykit import cli
from journeykit.plans import exports
from journeykit.plans.views import VIEW_NAMES
from journeykit.sources.lead_files import REQUIRED_HEADERS
from journeykit.sources.publishing import PUBLISHED

NUM_TREES = 3
REPORT_NAMES = {view: report for report, view in VIEW_NAMES.items()}


def read_current_extracts(directory: Path) -> dict[str, list[dict]]:
    """Discover and read every CSV extract in a directory, as a non-Spark consumer would."""
    records = {}
    for extract in directory.glob("*.csv"):
        name = REPORT_NAMES.get(extract.stem, extract.stem)
        records[name] = []
        for part_file in sorted(extract.glob("*.csv")):
            with part_file.open(newline="", encoding="utf-8") as file:
                records[name] += csv.DictReader(file)
    return records


def normalize_row_order(extracts: dict[str, list[dict]]) -> dict[str, list]:
    return {name: sorted(map(str, records)) for name, records in extracts.items()}


def run(command: str, **options) -> None:
    cli.main(
        [*command.split(), *[f"--{name}={value}" for name, value in options.items()]]
    )


@pytest.fixture(scope="module")
def refreshed(spark, odd_dir, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("refreshed")
    target_dirs = {name: base_dir / name for name in ("warehouse", "output")}
    run("refresh", input=odd_dir, trees=NUM_TREES, **target_dirs)
    return base_dir


def test_failed_checks_set_the_exit_status(refreshed, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("check", warehouse=refreshed / "warehouse", output=tmp_path)
    assert "leads_without_touch" in capsys.readouterr().out


def test_reconcile_and_totals_run_on_a_stored_warehouse(
    odd_dir, refreshed, tmp_path, capsys
):
    (manifest_path := tmp_path / "announced.json").write_text('{"lost_parcels": 3}')
    run(
        "reconcile",
        input=odd_dir,
        warehouse=refreshed / "warehouse",
        announced=manifest_path,
    )
    run("totals 2026-02-01 2026-02-28", warehouse=refreshed / "warehouse")
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in ("spend_days", "lost_parcels", "2026-02-01"))
    assert "2026-01-01" not in stdout


def test_marts_can_be_exported_from_a_stored_warehouse(refreshed, tmp_path):
    run("export", warehouse=refreshed / "warehouse", output=tmp_path)
    assert read_current_extracts(tmp_path / PUBLISHED).keys() == exports.MARTS.keys()


def test_export_fails_on_missing_warehouse(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        run("export", warehouse=tmp_path / "nowhere", output=tmp_path)


def test_sql_can_join_the_stored_tables_and_read_the_marts(refreshed, capsys):
    statement = """
        SELECT count(*) = (SELECT sum(cohort_leads) FROM weekly_cohorts) AS agrees
        FROM fact_leads JOIN dim_channel ON source_channel_key = channel_key"""
    cli.main(["sql", statement, f"--warehouse={refreshed / 'warehouse'}"])
    assert "|true" in capsys.readouterr().out


def test_uploads_are_scored_with_the_model_trained_by_refresh(
    spark, odd_dir, refreshed, tmp_path
):
    upload_path = tmp_path / "new.csv"
    upload_path.write_text(",".join(REQUIRED_HEADERS) + "\nnew,1,MAIL,,Unheard Of,90\n")
    model_path = refreshed / "output" / "model"
    run("score", input=odd_dir, uploads=upload_path, model=model_path, output=tmp_path)
    (scored_row,) = spark.read.parquet(str(tmp_path / "scores" / "*")).collect()
    assert scored_row.channel_name == "Mail" and 0 < scored_row.lead_score < 100


def test_strict_load_fails_on_unknown_platforms(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="Nowhere"):
        run("load --strict", input=odd_dir, warehouse=tmp_path)


def test_queries_and_streams_run_by_name(spark, odd_dir, tmp_path, capsys):
    run("query executive_totals", input=odd_dir)
    assert "avg_touches_per_lead" in capsys.readouterr().out

    (tmp_path / "ad_spend").mkdir()
    shutil.copy(Path(odd_dir, "ad_spend.parquet"), tmp_path / "ad_spend")
    run("stream spend", input=odd_dir, landing=tmp_path, output=tmp_path / "state")
    assert "|2026" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "change"), [("append", "\n|2 "), ("upsert", "inserted")]
)
def test_incremental_loads_are_idempotent(
    spark, odd_dir, tmp_path, capsys, command, change
):
    for _ in range(2):
        run(command, input=odd_dir, output=tmp_path)
        stdout = capsys.readouterr().out
    assert "count" in stdout and change not in stdout
