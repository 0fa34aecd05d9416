"""Data quality checks to run on the warehouse after every load."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from journeykit.functions.text import UNMAPPED_CAMPAIGN
from journeykit.marts.kpis import channel_mix
from journeykit.quality import fact_checks
from journeykit.runtime import run_concurrently
from journeykit.sources.tables import Table
from journeykit.warehouse.audit import count_table_rows
from journeykit.warehouse.seeds import ENROLLED_STAGE
from journeykit.warehouse.store import Warehouse

COUNTED_TABLES = (
    "dim_channel",
    "dim_campaign",
    "dim_course",
    "fact_leads",
    "fact_touchpoints",
    "fact_spend",
)


def run_suite(warehouse: Warehouse, report_dir: str) -> DataFrame:
    """Run each check and return its status: 'info' for row counts, otherwise 'pass' or 'fail'.

    Writes the channel mix and one table of violating rows per check to ``report_dir``. A passing
    check writes an empty table, which clears stale results from a previous load.
    """
    leads_df = warehouse.read("fact_leads")
    violations = {
        "duplicate_prospects": leads_df.groupBy("prospect_id")
        .count()
        .filter("count > 1"),
        "leads_without_touch": fact_checks.leads_without_touch(warehouse),
        "enrolled_before_created": fact_checks.enrolled_before_created(warehouse),
        "stage_out_of_range": leads_df.filter(
            f"max_stage_key IS NULL OR max_stage_key NOT BETWEEN 1 AND {ENROLLED_STAGE}"
        ),
        "clicks_over_impressions": warehouse.read("fact_spend").filter(
            "clicks > impressions"
        ),
        "first_touch_not_earliest": fact_checks.first_touch_not_earliest(warehouse),
    }
    reports = {**violations, "channel_mix": channel_mix(warehouse)}
    stored_reports = run_concurrently(
        warehouse.spark,
        *[
            partial(Table.store, df, f"{report_dir}/{name}")
            for name, df in reports.items()
        ],
    )

    info_checks = {f"rows_{name}": warehouse.read(name) for name in COUNTED_TABLES}
    info_checks["unmapped_campaign_leads"] = leads_df.filter(
        col("campaign_id") == UNMAPPED_CAMPAIGN
    )
    violation_counts_df = count_table_rows(
        dict(zip(violations, stored_reports, strict=False))
    )
    return (
        count_table_rows(info_checks)
        .selectExpr("metric AS check_name", "value AS result_count", "'info' AS status")
        .union(
            violation_counts_df.selectExpr(
                "metric", "value", "if(value = 0, 'pass', 'fail')"
            )
        )
    )
