"""CSV exports of the marts and the lead timeline."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from journeykit.attribution.reports import channel_attribution
from journeykit.functions.numbers import round_money
from journeykit.marts.cohorts import weekly_cohorts
from journeykit.marts.funnel import funnel_stage_conversion
from journeykit.marts.kpis import daily_channel_kpis
from journeykit.operators.ordering import add_file_row_numbers
from journeykit.plans.views import VIEW_NAMES
from journeykit.runtime import run_concurrently, snapshot
from journeykit.sources.csv_extracts import CsvExtract
from journeykit.sources.publishing import Publisher
from journeykit.warehouse.star import StarSchema

MARTS = {
    "daily_channel_kpis": daily_channel_kpis,
    "funnel_stage_conversion": funnel_stage_conversion,
    "weekly_cohorts": weekly_cohorts,
    "channel_attribution": channel_attribution,
}

# Control total column for each mart. Consumers use its sum to verify they received all rows.
CONTROL_COLUMNS = {
    "daily_channel_kpis": "spend_inr",
    "funnel_stage_conversion": "stage_1_captured",
    "weekly_cohorts": "cohort_commission_inr",
    "channel_attribution": "lt_revenue",
}

TIMELINE_COLUMNS = (
    "record_no",
    "created_date_key",
    "channel_name",
    "max_stage_key",
    "enrollment_date_key",
    "commission_inr",
)


def compute_marts(star: StarSchema, spark: SparkSession) -> dict[str, DataFrame]:
    """Materialize the dashboard marts concurrently and return them keyed by name."""
    mart_dfs = run_concurrently(
        spark, *[partial(_materialize_mart, mart, star) for mart in MARTS.values()]
    )
    return dict(zip(MARTS, mart_dfs, strict=True))


def _materialize_mart(
    mart: Callable[[StarSchema], DataFrame], star: StarSchema
) -> DataFrame:
    return snapshot(mart(star))


def export_marts(marts: Mapping[str, DataFrame], publisher: Publisher) -> None:
    """Write each mart as a processed extract named after its SQL view."""
    sort_orders = {
        "weekly_cohorts": ["week_start_date", "year_num"],
        "channel_attribution": [
            desc("total_spend_inr"),
            desc("lt_revenue"),
            "channel_name",
        ],
    }

    def export_mart(name: str) -> None:
        file_name = f"{VIEW_NAMES[name]}.csv"
        publisher.write(
            name, marts[name], sort_orders.get(name, ()), file_name=file_name
        )

    run_concurrently(publisher.spark, *[partial(export_mart, name) for name in marts])


def summarize_exports(publisher: Publisher, *folders: str) -> DataFrame:
    """Read exported files and report row count, header and control total per folder and extract."""

    def summarize_extract(folder: str, name: str, extract: CsvExtract) -> DataFrame:
        header = extract.header()
        return extract.read().agg(
            lit(folder).alias("folder"),
            lit(name).alias("extract_name"),
            expr("count(*) AS row_count"),
            lit(len(header)).alias("column_count"),
            lit(",".join(header)).alias("header"),
            round_money(f"sum({CONTROL_COLUMNS.get(name, 0)})").alias("control_total"),
        )

    tasks = [
        partial(summarize_extract, folder, name, extract)
        for folder in folders
        for name, extract in publisher.extracts(folder).items()
    ]
    return reduce(DataFrame.union, run_concurrently(publisher.spark, *tasks))


def export_lead_timeline(star: StarSchema, path: str) -> DataFrame:
    """Write all leads in creation order and read them back with their row positions.

    The sort uses range partitioning, so each task writes a contiguous range of the timeline and
    the order continues across files sorted by name.
    """
    sorted_df = star.leads(*TIMELINE_COLUMNS).orderBy("created_date_key", "record_no")
    numbered_df = add_file_row_numbers(
        CsvExtract.store(sorted_df, path), "row_position"
    )
    return numbered_df.select("prospect_id", "row_position", *TIMELINE_COLUMNS)
