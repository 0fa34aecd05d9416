"""Reconciliation of expected and observed counts. Mismatches are reported but never fail a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from journeykit.functions.text import UNMAPPED_CAMPAIGN, normalize
from journeykit.operators.dedupe import count_duplicates
from journeykit.runtime import create_local_df
from journeykit.sources.extracts import Extracts
from journeykit.sources.schemas import LONG, NATURAL_KEYS, TEXT, schema
from journeykit.warehouse.audit import unpivot_metrics, count_crm_defects
from journeykit.warehouse.star import ExtractStar
from journeykit.warehouse.store import Warehouse

# Integer manifest fields that are settings rather than defect counts.
MANIFEST_SETTINGS = ("seed",)
# Maps source manifest metric names to audit log counter names.
AUDITED_DEFECTS = {
    "crm_missing_utm_campaign_on_paid_leads": "paid_leads_with_missing_campaign",
    "crm_exact_duplicate_rows": "exact_duplicate_rows_removed",
}


def reconcile(expected_df: DataFrame, observed_df: DataFrame) -> DataFrame:
    """Compare two ``metric``/``value`` DataFrames. A metric missing from either is a mismatch."""
    return (
        expected_df.selectExpr("metric", "value AS expected")
        .join(observed_df.selectExpr("metric", "value AS observed"), "metric", "full")
        .selectExpr(
            "*", "observed - expected AS difference", "observed <=> expected AS agrees"
        )
    )


def reconcile_load(extracts: Extracts, warehouse: Warehouse) -> DataFrame:
    """Compare expected counts from the extracts and audit log with the stored fact tables."""

    def count_distinct_keys(table: str, metric: str) -> DataFrame:
        key_sql = ", ".join(NATURAL_KEYS[table])
        return extracts[table].selectExpr(f"count(DISTINCT {key_sql}) AS {metric}")

    converted_df = extracts["lead_profiles"].filter("converted = 1")
    expected_df = unpivot_metrics(
        count_distinct_keys("crm_leads", "leads"),
        count_distinct_keys("touchpoints", "touches"),
        count_distinct_keys("ad_spend", "spend_days"),
        converted_df.selectExpr("count(DISTINCT prospect_id) AS enrollments"),
    ).union(
        _read_audit_counters(
            warehouse, missing_campaigns="paid_leads_with_missing_campaign"
        )
    )
    observed_df = unpivot_metrics(
        warehouse.read("fact_leads").selectExpr(
            "count(*) AS leads",
            "sum(converted_flag) AS enrollments",
            f"count_if(campaign_id = '{UNMAPPED_CAMPAIGN}') AS missing_campaigns",
        ),
        warehouse.read("fact_touchpoints").selectExpr("count(*) AS touches"),
        warehouse.read("fact_spend").selectExpr("count(*) AS spend_days"),
    )
    return reconcile(expected_df, observed_df)


def reconcile_source_manifest(
    path: str, extracts: Extracts, warehouse: Warehouse
) -> DataFrame:
    """Compare the defect counts in a source manifest with those found in the loaded extracts."""
    observed_df = _find_unnormalized_sources(extracts).union(
        _read_audit_counters(warehouse, **AUDITED_DEFECTS)
    )
    manifest_df = read_source_manifest(warehouse.spark, path)
    return reconcile(manifest_df, observed_df).withColumnRenamed(
        "expected", "announced"
    )


def read_source_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the integer fields of a single-object JSON manifest as metrics, excluding settings."""
    fields = spark.read.json(path, multiLine=True, mode="FAILFAST").first().asDict()
    metrics = [
        (name, value)
        for name, value in fields.items()
        if type(value) is int and name not in MANIFEST_SETTINGS
    ]
    return create_local_df(spark, metrics, schema(metric=TEXT, value=LONG))


def count_source_defects(star: ExtractStar) -> DataFrame:
    """Count the duplicates, missing campaigns and unnormalized sources fixed during cleaning."""
    extracts = star.extracts
    duplicate_counts = [
        count_duplicates(extracts[table].select("record_no")).selectExpr(
            f"sum(copies - 1) AS {table}_exact_duplicate_rows"
        )
        for table in ("touchpoints", "ad_spend")
    ]
    crm_defects_df = count_crm_defects(extracts["crm_leads"], star.rules)
    return unpivot_metrics(crm_defects_df, *duplicate_counts).union(
        _find_unnormalized_sources(extracts)
    )


def _find_unnormalized_sources(extracts: Extracts) -> DataFrame:
    """Count distinct records whose ``utm_source`` changes when trimmed and lowercased."""
    counts = [
        extracts[table]
        .filter(col("utm_source") != normalize("utm_source"))
        .selectExpr(f"count(DISTINCT record_no) AS {prefix}_utm_source_case_whitespace")
        for prefix, table in (("crm", "crm_leads"), ("touchpoints", "touchpoints"))
    ]
    return unpivot_metrics(*counts)


def _read_audit_counters(warehouse: Warehouse, **counters: str) -> DataFrame:
    """Read and rename audit log counters, each given as ``alias="counter_name"``."""
    audit_df = warehouse.audit_log.read().filter(col("metric").isin(*counters.values()))
    return audit_df.replace(
        {counter: alias for alias, counter in counters.items()}, subset="metric"
    )
