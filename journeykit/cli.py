"""The command line: ``python -m journeykit <command>``, or the same under ``spark-submit``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from journeykit.catalog import discover_queries
from journeykit.functions.dates import DEFAULT_CALENDAR, Calendar
from journeykit.plans import exports
from journeykit.plans.full_refresh import full_refresh
from journeykit.plans.views import WarehouseSql
from journeykit.quality.mapping import validate_channel_mapping
from journeykit.quality.reconcile import reconcile_source_manifest, reconcile_load
from journeykit.quality.suite import run_suite
from journeykit.scoring.models import DEFAULT_BOOSTING, Boosting, ConversionModel
from journeykit.scoring.outputs import score_uploads
from journeykit.sources.extracts import ExtractFolder
from journeykit.sources.keyed_tables import DEFAULT_BUCKETS
from journeykit.sources.lead_files import LeadFiles
from journeykit.sources.publishing import PUBLISHED, Publisher
from journeykit.sources.tables import Table
from journeykit.streaming.attribution import ChannelAttribution
from journeykit.streaming.journeys import JourneyState
from journeykit.streaming.kpis import DailyChannelKpis
from journeykit.streaming.leads import LeadLoad
from journeykit.streaming.spend import SpendUpsert
from journeykit.streaming.touch_counts import CampaignTouchCounts
from journeykit.warehouse.audit import compute_date_range_totals
from journeykit.warehouse.incremental import CurrentLeads, FactHistory
from journeykit.warehouse.load import WarehouseLoad
from journeykit.warehouse.star import ExtractStar
from journeykit.warehouse.store import Warehouse

MAX_DISPLAY_ROWS = 50

STREAMS = {
    "leads": LeadLoad,
    "spend": SpendUpsert,
    "touch-counts": CampaignTouchCounts,
    "daily-kpis": DailyChannelKpis,
    "journeys": JourneyState,
    "attribution": ChannelAttribution,
}

FOLDERS = {
    "input": "folder of extracts, each <name>.parquet or <name>.csv",
    "warehouse": "folder of the star schema",
    "output": "folder for what the command writes",
    "uploads": "folder of uploaded lead CSV files",
    "model": "folder of a saved model: <output>/model of a refresh",
    "landing": "folder in which deliveries land, one subfolder per extract",
}


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the warehouse, score the leads, and export and publish all extracts."""
    publisher = Publisher(spark, options.output)
    extracts = _open_extracts(spark, options)
    warehouse = _open_warehouse(spark, options)
    boosting = Boosting(trees=options.trees, max_leads=options.max_tree_leads)
    full_refresh(extracts, warehouse, publisher, boosting, f"{options.output}/model")
    _show(
        exports.summarize_exports(publisher, PUBLISHED).select(
            "extract_name", "row_count"
        )
    )


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the warehouse from the extracts and show its audit log."""
    extracts = _open_extracts(spark, options)
    if options.strict:
        validate_channel_mapping(
            extracts["channel_map"], extracts["campaign_master"], strict=True
        )
    warehouse = _open_warehouse(spark, options)
    _show(WarehouseLoad(extracts, warehouse, options.strict, options.exact_keys).run())


def append(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add new leads and touches to a history whose stored rows never change."""
    history = FactHistory(spark, options.output)
    history.append_new(_build_extract_star(spark, options))
    _show(
        history.leads.read()
        .groupBy("load_no")
        .count()
        .orderBy("load_no", ascending=False)
    )


def upsert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply CRM records to a table of each lead's latest state."""
    current = CurrentLeads(
        spark, options.output, _build_calendar(options), options.buckets
    )
    before = current.table.version
    current.upsert(_open_extracts(spark, options)["crm_leads"])
    _show(current.changes_since(before).groupBy("merge_action").count())


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the post-load checks; the exit status is 1 if any fails."""
    verdicts = run_suite(_open_loaded_warehouse(spark, options), options.output)
    _show(verdicts)
    if not verdicts.filter("status = 'fail'").isEmpty():
        sys.exit(1)


def reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare the stored warehouse with its extracts, and with the defects that they announce."""
    extracts = _open_extracts(spark, options)
    warehouse = _open_loaded_warehouse(spark, options)
    _show(reconcile_load(extracts, warehouse))
    if options.announced:
        _show(reconcile_source_manifest(options.announced, extracts, warehouse))


def totals(spark: SparkSession, options: argparse.Namespace) -> None:
    """Total the stored facts over a range of days, reading only its months."""
    rows = compute_date_range_totals(
        _open_loaded_warehouse(spark, options), options.first, options.last
    )
    _show(rows.orderBy(*rows.columns[:3]))


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the marts of the warehouse as CSV and publish them."""
    publisher = Publisher(spark, options.output)
    exports.export_marts(
        exports.compute_marts(_open_loaded_warehouse(spark, options), spark), publisher
    )
    publisher.publish()
    _show(exports.summarize_exports(publisher, PUBLISHED).drop("header"))


def score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest uploaded lead files and score them with a saved model."""
    leads = LeadFiles.from_folder(spark, options.uploads).ingest(options.output)
    model = ConversionModel.load(spark, options.model)
    scores = score_uploads(model, leads, _build_extract_star(spark, options).rules)
    _show(Table.store(scores, f"{options.output}/scores"))


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from the deliveries in a landing folder."""
    job = STREAMS[options.job](
        _build_extract_star(spark, options), options.output, options.buckets
    )
    job.start(job.deliveries(options.landing), options.interval).awaitTermination()
    _show(job.read())


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement over the tables and views of the warehouse and show its first rows."""
    _show(WarehouseSql(_open_loaded_warehouse(spark, options)).sql(options.statement))


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one ready-made query on the extracts; show its first rows or store them all."""
    rows = discover_queries()[options.name](spark, options.input)
    _show(Table.store(rows, options.output) if options.output else rows)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="journeykit")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *folders: str, dated: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in folders:
            sub.add_argument(f"--{name}", required=True, help=FOLDERS[name])
        if dated:
            first_day = DEFAULT_CALENDAR.first_day
            days = DEFAULT_CALENDAR.days
            sub.add_argument("--first-day", type=date.fromisoformat, default=first_day)
            sub.add_argument(
                "--days", type=int, default=days, help="length of the calendar"
            )
        if dated and "input" in folders:
            splittable = "no CSV value holds a line break, so large files can be split"
            sub.add_argument(
                "--one-record-per-line", action="store_true", help=splittable
            )
        if run in (upsert, stream):
            fixed = "partitions of the stored state; it cannot be changed later"
            sub.add_argument("--buckets", type=int, default=DEFAULT_BUCKETS, help=fixed)
        return sub

    refreshing = command(refresh, "input", "warehouse", "output")
    refreshing.add_argument("--trees", type=int, default=DEFAULT_BOOSTING.trees)
    refreshing.add_argument(
        "--max-tree-leads", type=int, default=DEFAULT_BOOSTING.max_leads
    )

    loading = command(load, "input", "warehouse")
    loading.add_argument(
        "--strict", action="store_true", help="fail on any invalid record"
    )
    loading.add_argument(
        "--exact-keys", action="store_true", help="take rules as written"
    )

    command(append, "input", "output")
    command(upsert, "input", "output")
    command(check, "warehouse", "output")
    reconciling = command(reconcile, "input", "warehouse")
    reconciling.add_argument(
        "--announced", help="JSON file of the defect counts of the source"
    )

    totalling = command(totals, "warehouse")
    for day in ("first", "last"):
        totalling.add_argument(day, type=date.fromisoformat)

    command(export, "warehouse", "output")
    command(sql, "warehouse").add_argument("statement")
    command(score, "input", "uploads", "model", "output")

    streaming = command(stream, "input", "landing", "output")
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )

    querying = command(query, "input", dated=False)
    querying.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    querying.add_argument("--output", help=FOLDERS["output"])
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName("journeykit").config(
        "spark.ui.enabled", False
    )
    options.run(builder.getOrCreate(), options)


def _build_calendar(options: argparse.Namespace) -> Calendar:
    return Calendar(options.first_day, options.days)


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, _build_calendar(options))


def _open_loaded_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    # Otherwise a mistyped path would pass every check, and publish empty extracts.
    warehouse = _open_warehouse(spark, options)
    if not warehouse.audit_log.version:
        raise FileNotFoundError(f"No load has been committed to {warehouse.path}")
    return warehouse


def _open_extracts(spark: SparkSession, options: argparse.Namespace) -> ExtractFolder:
    return ExtractFolder(spark, options.input, options.one_record_per_line)


def _build_extract_star(
    spark: SparkSession, options: argparse.Namespace
) -> ExtractStar:
    return ExtractStar(_open_extracts(spark, options), _build_calendar(options))


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)
