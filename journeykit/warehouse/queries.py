"""Warehouse load and merge queries over a folder of extracts.

Each query writes its tables to a new scratch folder and returns the data read back from it.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from journeykit.operators.merge import merge_dimension
from journeykit.runtime import run_concurrently, new_scratch_folder, snapshot
from journeykit.sources.extracts import ExtractFolder
from journeykit.sources.tables import JsonTable, Table
from journeykit.warehouse.audit import compute_date_range_totals, count_touch_defects
from journeykit.warehouse.facts import BEHAVIOUR_COLUMNS
from journeykit.warehouse.incremental import CurrentLeads, FactHistory
from journeykit.warehouse.load import load_scratch_warehouse
from journeykit.warehouse.star import ExtractStar, open_star_schema
from journeykit.warehouse.store import create_scratch_warehouse

# Cutoff for incremental queries: records received before this date load first, the rest second.
SECOND_LOAD_FROM = date(2026, 5, 1)

# A week that spans two months, and the rest of the year on either side.
DATE_RANGES = {
    "before": (date(2026, 1, 1), date(2026, 4, 26)),
    "week": (date(2026, 4, 27), date(2026, 5, 3)),
    "after": (date(2026, 5, 4), date(2026, 12, 31)),
}


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts into a star schema and return the audit log."""
    return load_scratch_warehouse(spark, data_dir).audit_log.read()


def read_facts_by_date(
    spark: SparkSession,
    data_dir: str,
    ranges: Mapping[str, tuple[date, date]] = DATE_RANGES,
) -> DataFrame:
    """Load a warehouse and compute fact totals per date range, using month partition pruning."""
    warehouse = load_scratch_warehouse(spark, data_dir)
    range_totals = [
        compute_date_range_totals(warehouse, *bounds).select(
            lit(name).alias("range_name"), "*"
        )
        for name, bounds in ranges.items()
    ]
    return reduce(DataFrame.union, range_totals)


def seed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a warehouse and return its date dimension with CRM row counts by creation date."""
    warehouse = create_scratch_warehouse(spark)
    daily_counts = (
        ExtractFolder(spark, data_dir)["crm_leads"]
        .groupBy(warehouse.calendar.parse("lead_created_date").alias("full_date"))
        .agg(expr("count(*) AS crm_rows"))
    )
    warehouse.set_up()
    dim_date = warehouse.read("dim_date")
    return dim_date.join(daily_counts, "full_date", "left").selectExpr(
        *dim_date.columns, "coalesce(crm_rows, 0) AS crm_rows"
    )


def map_sources_to_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each traffic source to its channel and flag misspelt or unmapped sources."""
    star = open_star_schema(spark, data_dir)
    return star.rules.source_report(
        star.extracts["crm_leads"], star.extracts["touchpoints"]
    )


def load_dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the channels from the mapping rules into an empty channel dimension."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.merge_channels(open_star_schema(spark, data_dir).rules)
    return warehouse.read("dim_channel")


def load_dim_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the requested courses into an empty dimension and count prospects per course."""
    prospects = open_star_schema(spark, data_dir).prospects("specialization")
    counts = snapshot(
        prospects.groupBy("specialization").agg(expr("count(*) AS prospects"))
    )
    warehouse = create_scratch_warehouse(spark)
    warehouse.merge_courses(counts)
    courses = warehouse.read("dim_course")
    return courses.join(counts, "specialization").select(*courses.columns, "prospects")


def load_dim_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the campaign master into an empty dimension and quarantine rejected records."""
    star = open_star_schema(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.merge_channels(star.rules)
    warehouse.merge_campaigns(star.extracts["campaign_master"])
    return warehouse.read("dim_campaign").drop("channel_key")


def clean_crm_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated prospects, valid or not, with normalised tags and web behaviour."""
    return open_star_schema(spark, data_dir).prospects(
        "record_no", "lead_number", "channel_name", "campaign_tag", *BEHAVIOUR_COLUMNS
    )


def load_fact_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load leads with consistent dates, stage and commission, and quarantine the rest."""
    star = open_star_schema(spark, data_dir)
    attributes = (
        "record_no",
        "lead_number",
        "created_date_key",
        "channel_name",
        "campaign_id",
        *BEHAVIOUR_COLUMNS,
        "max_stage_key",
        "converted_flag",
        "enrollment_date_key",
        "commission_inr",
    )
    leads = star.leads("lead_key", *attributes).select(
        "lead_key", "prospect_id", *attributes
    )
    fact_df, _ = _store_fact(
        new_scratch_folder(spark, "leads"), leads, star.rejected_leads()
    )
    return fact_df


def load_fact_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one touch per loaded lead and sequence number; count and quarantine the rest."""
    star = open_star_schema(spark, data_dir)
    folder = new_scratch_folder(spark, "touches")
    leads = snapshot(star.leads())
    attributes = ("touch_date_key", "channel_name", "campaign_id")
    touches, rejected_df = star.split_touches(leads, "touchpoint_key", *attributes)
    fact_df, quarantine_df = _store_fact(folder, touches, rejected_df)
    defect_counts = count_touch_defects(
        star.extracts["touchpoints"], fact_df, quarantine_df, leads
    )
    JsonTable.store(defect_counts, f"{folder}/audit_log")
    return fact_df.select("touchpoint_key", "prospect_id", "touch_seq", *attributes)


def load_fact_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid daily spend for known campaigns and quarantine the rest."""
    star = open_star_schema(spark, data_dir)
    folder = new_scratch_folder(spark, "spend")
    columns = (
        "date_key",
        "campaign_id",
        "channel_name",
        "impressions",
        "clicks",
        "spend_inr",
    )
    fact_df, _ = _store_fact(
        folder, star.spend(*columns), star.rejected_spend(star.campaigns)
    )
    return fact_df


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all rejected lead, touch and spend records and return their rejection reasons."""
    rejected_df = open_star_schema(spark, data_dir).quarantine()
    quarantine_df = Table.store(rejected_df, new_scratch_folder(spark, "quarantine"))
    return quarantine_df.select("source_table", "record_no", "reason", "copies")


def merge_campaigns_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new campaigns into the stored dimension, leaving existing rows and keys unchanged."""
    return _merge_stored_campaigns(open_star_schema(spark, data_dir), update=False)


def upsert_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current campaigns into the stored dimension, preserving surrogate keys."""
    return _merge_stored_campaigns(open_star_schema(spark, data_dir), update=True)


def append_new_facts(
    spark: SparkSession, data_dir: str, cutoff_date: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Append facts in two incremental loads and report what each load added per lead."""
    extracts = ExtractFolder(spark, data_dir)
    history = FactHistory(
        spark,
        new_scratch_folder(spark, "history"),
        lead_columns=("lead_key", "record_no", "created_date_key", "max_stage_key"),
        touch_columns=("touchpoint_key", "touch_date_key"),
    )
    history.append_new(ExtractStar(extracts.received_before(cutoff_date)))
    history.append_new(ExtractStar(extracts))

    before_cutoff = f"received_at < TIMESTAMP_NTZ '{cutoff_date}'"
    touches_by_lead = history.touches.read().groupBy("lead_key")
    touch_counts = touches_by_lead.agg(
        expr("count_if(load_no = 1) AS touches_load_1"),
        expr("count_if(load_no = 2) AS touches_load_2"),
        expr(f"count_if(load_no = 2 AND {before_cutoff}) AS adopted_touches"),
    )
    leads = history.leads.read().selectExpr(
        "lead_key", "prospect_id", "record_no", "max_stage_key", "load_no AS lead_load"
    )
    return leads.join(touch_counts, "lead_key", "left").fillna(
        0, touch_counts.columns[1:]
    )


def upsert_lead_updates(
    spark: SparkSession, data_dir: str, cutoff_date: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert each lead's latest valid record in two batches; return the second batch's changes."""
    crm_leads = ExtractFolder(spark, data_dir)["crm_leads"]
    before_cutoff = expr(f"received_at < TIMESTAMP_NTZ '{cutoff_date}'").eqNullSafe(
        True
    )
    current_leads = CurrentLeads(spark, new_scratch_folder(spark, "current-leads"))
    current_leads.upsert(crm_leads.filter(before_cutoff))
    first_batch_version = current_leads.table.version
    current_leads.upsert(crm_leads.filter(~before_cutoff))
    return current_leads.changes_since(first_batch_version)


def _store_fact(
    folder: str, valid_df: DataFrame, rejected_df: DataFrame
) -> list[DataFrame]:
    return run_concurrently(
        valid_df.sparkSession,
        lambda: Table.store(valid_df, f"{folder}/fact"),
        lambda: Table.store(rejected_df, f"{folder}/quarantine"),
    )


def _merge_stored_campaigns(star: ExtractStar, update: bool) -> DataFrame:
    dim_df = star.extracts["stored_campaigns"]
    merged_df = merge_dimension(
        dim_df, star.campaigns.rows, "campaign_id", "campaign_key", update
    )
    result_df = merged_df.select(
        "campaign_key", "campaign_id", "prior_key", *dim_df.columns[2:], "merge_action"
    )
    return Table.store(
        result_df, new_scratch_folder(dim_df.sparkSession, "dim_campaign")
    )
