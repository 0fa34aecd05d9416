"""Tests for stored tables, CSV files and uploads. All malformed input is synthetic."""

import csv
import itertools
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from journeykit.operators.dedupe import keep_last
from journeykit.runtime import create_local_df
from journeykit.sources import publishing
from journeykit.sources.csv_extracts import CsvExtract
from journeykit.sources.csv_files import read_crm_csv, read_csv
from journeykit.sources.extracts import ExtractFolder, Extracts
from journeykit.sources.keyed_tables import KeyedTable
from journeykit.sources.lead_files import LeadFiles
from journeykit.sources.publishing import PROCESSED, PUBLISHED, Publisher
from journeykit.sources.schemas import (
    EXTRACT_SCHEMAS,
    LONG,
    TEXT,
    MissingColumnsError,
    schema,
)
from journeykit.sources.tables import Table
from tests.builders import collect_by_key
from tests.sql_comparison import assert_same_rows


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "v1-of-table"), schema(id=LONG))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_read_returns_last_overwrite_plus_later_appends(spark, table):
    assert (table.version, ids(table.read())) == (0, [])
    table.append(spark.range(0, 1))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(20, 21))
    assert [ids(table.read(as_of)) for as_of in (0, 1, 2, None)] == [
        [],
        [0],
        [10],
        [10, 20],
    ]


def test_append_is_idempotent_for_committed_version(spark, table):
    table.append(spark.range(1), version=4)
    table.append(spark.range(1), version=4)
    assert ids(table.read()) == [0]
    with pytest.raises(ValueError, match="version 3"):
        table.append(spark.range(1), version=3)


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr("if(id = 7, raise_error('stop'), id) AS id")
        )
    assert (table.version, ids(table.read())) == (1, [0, 1])


def test_read_ignores_uncommitted_files(spark, table):
    uncommitted_dir = Path(table.path, "v000000001-added-killed")
    spark.range(100, 103).write.parquet(str(uncommitted_dir))
    (uncommitted_dir / "_SUCCESS").unlink()
    table.append(spark.range(1), version=1)
    assert ids(table.read()) == [0]


def test_keyed_table_compaction_preserves_all_versions(spark, tmp_path):
    table_schema = schema(id=LONG, record_no=LONG)
    dedupe = partial(keep_last, key=["id"])
    table = KeyedTable(
        spark, str(tmp_path), table_schema, dedupe, ["id"], buckets=1, max_folders=2
    )
    for batch in ([(1, 5), (1, 6)], [(1, 4), (2, 1)], [(2, 7)], [(3, 2)]):
        table.upsert(create_local_df(spark, batch, table_schema))

    assert len(list(tmp_path.glob("*/*/extent=whole"))) == 1
    versions = [
        collect_by_key(table.read(as_of), "id", "record_no") for as_of in (1, 2, 3, 4)
    ]
    assert versions == [{1: 6}, {1: 6, 2: 1}, {1: 6, 2: 7}, {1: 6, 2: 7, 3: 2}]
    assert ids(table.read(matching=spark.range(2, 9))) == [2, 3]


def test_key_lookup_and_compaction_access_only_matching_bucket(spark, tmp_path):
    df = spark.range(200).selectExpr("id", "0L AS record_no")
    make_table = partial(
        KeyedTable, spark, str(tmp_path), df.schema, partial(keep_last, key=["id"])
    )
    table = make_table(["id"], buckets=8, max_folders=1)
    key_df = spark.range(7, 8)
    table.upsert(df)
    table.upsert(key_df.selectExpr("id", "1L AS record_no"))

    matched_df = table.read(matching=key_df.selectExpr("int(id) AS id"))
    assert matched_df.collect() == [(7, 1)] and len(matched_df.inputFiles()) == 1
    assert len(list(tmp_path.glob("v*2-added-*/bucket*"))) == 1
    assert ids(table.read()) == list(range(200))
    with pytest.raises(ValueError, match="bucket_of_8"):
        make_table(["id"], buckets=4).read()


def test_csv_with_one_record_per_line_is_split_across_partitions(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "a.csv").write_text("\n".join(["id", *map(str, range(2000))]))
    df = read_csv(spark, str(tmp_path), schema(id=LONG), one_record_per_line=True)
    assert df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert ids(df) == list(range(2000))


def test_csv_extract_round_trips_arbitrary_text(spark, tmp_path):
    tokens = [
        "",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "#",
        "\0",
        "\xa0",
        "é",
        "nan",
        "\N{OTTER}",
    ]
    tokens.append("\N{ZERO WIDTH NO-BREAK SPACE}")
    texts = [None, "x" * 100_000, *map("".join, itertools.product(tokens, repeat=3))]
    records = [(text, index, text) for index, text in enumerate(texts)]
    df = create_local_df(spark, records, schema(first=TEXT, id=LONG, last=TEXT))
    assert_same_rows(CsvExtract.store(df, str(tmp_path)).collect(), records)


def test_crm_csv_is_read_by_header_name(spark, tmp_path):
    header = " PROSPECT_ID ,Record_No,note,lead_number,lead_created_date,utm_source,utm_medium,"
    header += "utm_campaign,max_stage_reached,enrollment_date,commission_inr"
    lines = ['" a\n""b""",1,x,7.0,2026-02-28, web ,N/A,"",5,1999-01-02,10.5']
    lines.append("NA,2,,x,2026-02-30,,,,,,")
    (tmp_path / "crm.csv").write_text(
        "\r\n".join([header, *lines]), encoding="utf-8-sig"
    )

    first, second = sorted(read_crm_csv(spark, str(tmp_path)).collect())

    created = (date(2026, 2, 28), 20260228)
    enrolled = (date(1999, 1, 2), 19990102)
    assert first == (
        1,
        ' a\n"b"',
        7,
        *created,
        " web ",
        None,
        None,
        5,
        *enrolled,
        Decimal("10.50"),
    )
    assert second == (2, *[None] * 11)


def test_error_lists_all_missing_csv_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b\n1\n")
    with pytest.raises(MissingColumnsError, match="columns: a, c$"):
        read_csv(
            spark, str(tmp_path), schema(a=LONG, b=LONG, c=LONG, d=LONG), optional=["d"]
        )


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), schema(a=LONG, b=LONG)).collect()


def test_csv_records_are_numbered_in_file_order(spark, tmp_path):
    lines = [
        "2026-01-02,z,Search,9,1,5",
        "2026-01-01,a,,9,2,5.5",
        "2026-01-02,z,Search,9,1,5",
    ]
    header = "date,campaign_id,platform,impressions,clicks,cost_inr"
    (tmp_path / "ad_spend.csv").write_text("\n".join([header, *lines, lines[1]]))

    ad_spend_df = ExtractFolder(spark, str(tmp_path))["ad_spend"]

    assert ad_spend_df.schema == EXTRACT_SCHEMAS["ad_spend"]
    rows = ad_spend_df.select("record_no", "spend_date", "ad_clicks").collect()
    assert sorted(rows) == [(1, "2026-01-02", 1)] * 2 + [(2, "2026-01-01", 2)] * 2


def test_extracts_may_omit_only_optional_columns(spark, small_dir, tmp_path):
    profiles_df = ExtractFolder(spark, small_dir)["lead_profiles"]
    profiles_df.drop("city").write.parquet(
        str(tmp_path / "ok" / "lead_profiles.parquet")
    )
    profiles_df.drop("converted").write.parquet(
        str(tmp_path / "bad" / "lead_profiles.parquet")
    )

    for extracts in (
        ExtractFolder(spark, str(tmp_path / "ok")),
        Extracts.from_frames(spark, {"lead_profiles": profiles_df.drop("city")}),
    ):
        extracts.verify(["lead_profiles"])
        assert extracts["lead_profiles"].select("city").distinct().collect() == [
            (None,)
        ]
    with pytest.raises(MissingColumnsError, match="converted"):
        ExtractFolder(spark, str(tmp_path / "bad")).verify(["lead_profiles"])
    with pytest.raises(FileNotFoundError, match="crm_leads.csv"):
        ExtractFolder(spark, str(tmp_path / "ok")).verify(["crm_leads"])


def test_ingest_separates_leads_rejected_files_and_malformed_lines(spark, tmp_path):
    header = "Converted,Prospect ID,Lead Number,Lead Source,Specialization"
    lines = [
        f"{header}, Total Time Spent on Website ",
        '1,"a,b",x,NA,Law,30',
        "1,cut",
        '0,"open',
    ]
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    (upload_dir / "good.csv").write_text("\r\n".join(lines))
    (upload_dir / "short.csv").write_text(f"{header}\n1,c,2,web,Law\n")

    leads_df = LeadFiles.from_folder(spark, str(upload_dir)).ingest(str(tmp_path))

    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / name / "*"))

    columns = (
        "prospect_id",
        "lead_number",
        "lead_source",
        "total_time_spent_on_website",
        "city",
    )
    assert collect_by_key(leads_df, "line_no", *columns) == {
        2: ("a,b", None, None, 30, None)
    }
    reasons = collect_by_key(read_output("malformed_lines"), "line_no", "reason")
    assert reasons == {3: "field_count", 4: "bad_quoting"}
    (rejected_file,) = read_output("refused_files").collect()
    assert rejected_file.file_name.endswith("short.csv")
    assert rejected_file.missing_columns == "Total Time Spent on Website"


def read_csv_ids(folder: Path) -> list[int]:
    lines_per_file = [
        part.read_text().splitlines() for part in sorted(folder.glob("*.csv"))
    ]
    return [
        int(record["id"])
        for lines in lines_per_file
        for record in csv.DictReader(lines)
    ]


@pytest.mark.parametrize("direct_copy_bytes", [10**9, 0])
def test_republishing_overwrites_output_and_preserves_order(
    spark, tmp_path, monkeypatch, direct_copy_bytes
):
    monkeypatch.setattr(publishing, "DIRECT_COPY_BYTES", direct_copy_bytes)
    for num_rows, num_partitions in ((9, 4), (5, 2)):
        publisher = Publisher(spark, str(tmp_path))
        df = spark.range(num_rows, numPartitions=num_partitions).selectExpr("-id AS id")
        publisher.write("report", df, order=["id"])
        publisher.write("leads", df)
        publisher.write("notes", df, to_publish=False)
        publisher.publish()

    for folder in (PROCESSED, PUBLISHED):
        report = publisher.extracts(folder)["report"]
        assert [row.id for row in report.read().collect()] == [-4, -3, -2, -1, 0]
        assert sorted(read_csv_ids(tmp_path / folder / "leads.csv")) == [
            -4,
            -3,
            -2,
            -1,
            0,
        ]
    published = {path.name for path in (tmp_path / PUBLISHED).glob("[!._]*")}
    assert published == {"report.csv", "leads.csv"}
    assert published == set(publisher.manifest()["extracts"].values())
    assert not list(tmp_path.rglob("*_draft*"))
    with pytest.raises(FileNotFoundError):
        publisher.read("unwritten", schema(id=LONG))


def test_partial_publish_is_not_marked_complete(spark, tmp_path):
    class FailingPublisher(Publisher):
        def replace_published(self, name: str, staging_path: str) -> None:
            if name == "b":
                raise ConnectionError("the cluster went away")
            super().replace_published(name, staging_path)

    def publish(publisher_cls: type[Publisher], value: int) -> None:
        publisher = publisher_cls(spark, str(tmp_path))
        for name in "ab":
            publisher.write(name, spark.range(value, value + 1))
        publisher.publish()

    def read_published_state() -> tuple:
        contents = [read_csv_ids(tmp_path / PUBLISHED / f"{name}.csv") for name in "ab"]
        return Publisher(spark, str(tmp_path)).manifest()["complete_run"], *contents

    publish(Publisher, 1)
    assert read_published_state() == (1, [1], [1])
    (unmanaged_file := tmp_path / PUBLISHED / "a.csv" / "readme.txt").write_text(
        "not ours"
    )
    with pytest.raises(ConnectionError):
        publish(FailingPublisher, 2)
    assert read_published_state() == (None, [2], [1])
    publish(Publisher, 3)
    assert read_published_state() == (3, [3], [3]) and unmanaged_file.exists()
