"""Data quality queries over a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from journeykit.quality import extract_checks, fact_checks, reconcile
from journeykit.quality.mapping import validate_channel_mapping
from journeykit.quality.suite import run_suite
from journeykit.runtime import new_scratch_folder
from journeykit.sources.extracts import ExtractFolder
from journeykit.warehouse.load import WarehouseLoad, load_scratch_warehouse
from journeykit.warehouse.star import open_star_schema
from journeykit.warehouse.store import create_scratch_warehouse


def check_mapping_config(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find invalid or conflicting channel rules, unknown platforms and a missing fallback."""
    extracts = ExtractFolder(spark, data_dir)
    return validate_channel_mapping(
        extracts["channel_map"], extracts["campaign_master"], strict
    )


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with duplicate or missing keys in each extract."""
    return extract_checks.build_key_report(ExtractFolder(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw values that reference an unknown prospect, campaign, stage or date."""
    return extract_checks.find_missing_references(open_star_schema(spark, data_dir))


def check_enrollment_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List CRM records whose stage, enrollment date and commission are inconsistent."""
    star = open_star_schema(spark, data_dir)
    return extract_checks.find_enrollment_violations(
        star.extracts["crm_leads"], star.calendar
    )


def check_spend_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spend records with missing or invalid measures."""
    return extract_checks.find_spend_violations(
        ExtractFolder(spark, data_dir)["ad_spend"]
    )


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, length and range violations for each constrained column."""
    return extract_checks.build_column_limit_report(ExtractFolder(spark, data_dir))


def dq_duplicate_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prospects with multiple CRM rows, distinguishing benign duplicates from conflicts."""
    return extract_checks.duplicate_prospects(
        ExtractFolder(spark, data_dir)["crm_leads"]
    )


def dq_profile_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List per-prospect mismatches between the CRM and lead profile extracts."""
    extracts = ExtractFolder(spark, data_dir)
    return extract_checks.find_profile_mismatches(
        extracts["crm_leads"], extracts["lead_profiles"]
    )


def dq_leads_without_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List leads with no touchpoint available for attribution, with their raw touchpoint counts."""
    star = open_star_schema(spark, data_dir)
    unattributed_df = fact_checks.leads_without_touch(star)
    return fact_checks.with_raw_touch_count(
        unattributed_df, star.extracts["touchpoints"]
    )


def dq_enrolled_before_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """List leads whose enrollment date precedes their creation date."""
    return fact_checks.enrolled_before_created(open_star_schema(spark, data_dir))


def dq_first_touch_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List journeys where the touchpoint with sequence number 1 is not the earliest."""
    return fact_checks.first_touch_not_earliest(open_star_schema(spark, data_dir))


def dq_campaign_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and revenue of leads with no mapped campaign, by channel."""
    return fact_checks.compute_campaign_coverage(open_star_schema(spark, data_dir))


def dq_last_touch_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List leads that do not match their last touchpoint, which should have created the lead."""
    return fact_checks.find_last_touch_mismatches(open_star_schema(spark, data_dir))


def dq_source_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates, missing campaigns and unnormalized sources fixed during cleaning."""
    return reconcile.count_source_defects(open_star_schema(spark, data_dir))


def reconcile_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a scratch warehouse and reconcile its counts against the source extracts."""
    warehouse = load_scratch_warehouse(spark, data_dir)
    return reconcile.reconcile_load(ExtractFolder(spark, data_dir), warehouse)


def quality_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a scratch warehouse, run the post-load checks and return the status of each."""
    return run_suite(
        load_scratch_warehouse(spark, data_dir), new_scratch_folder(spark, "quality")
    )


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a load without committing it and count violations of each key and check constraint."""
    return WarehouseLoad(
        ExtractFolder(spark, data_dir), create_scratch_warehouse(spark)
    ).rehearse()
