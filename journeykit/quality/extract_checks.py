"""Data quality checks on raw extracts, for pre-load validation or reporting to source owners."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, lit, nullif, stack, when

from journeykit.functions.dates import Calendar
from journeykit.functions.text import UNKNOWN_SOURCE, default_if_empty, normalize, strip
from journeykit.runtime import create_local_df
from journeykit.sources.extracts import Extracts
from journeykit.sources.schemas import EXTRACT_SCHEMAS, NATURAL_KEYS, TEXT, schema
from journeykit.warehouse import facts
from journeykit.warehouse.seeds import ENROLLED_STAGE
from journeykit.warehouse.star import ExtractStar

# Inclusive (min, max) bounds accepted downstream: length for strings, value for numbers.
COLUMN_LIMITS = {
    "crm_leads": {"prospect_id": (0, 60)},
    "lead_profiles": {
        "lead_origin": (0, 50),
        "current_occupation": (0, 60),
        "city": (0, 60),
        "last_activity": (0, 80),
        "specialization": (0, 80),
        "converted": (0, 1),
    },
    "touchpoints": {"touch_seq": (-99, 99)},
    "campaign_master": {
        "campaign_id": (0, 40),
        "campaign_name": (0, 120),
        "objective": (0, 30),
    },
    "channel_map": {
        "channel_name": (0, 50),
        "channel_group": (0, 30),
        "is_paid": (0, 1),
    },
}


def build_key_report(
    extracts: Extracts, keys: Mapping[str, tuple[str, ...]] = NATURAL_KEYS
) -> DataFrame:
    """Return exact counts of duplicate rows, null keys and duplicate keys for each extract."""

    def select_keys(table: str) -> DataFrame:
        key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in keys[table])
        key_exprs = ", ".join(f"string({name})" for name in keys[table])
        return extracts[table].selectExpr(
            f"'{table}' AS table_name",
            f"if({key_not_null}, array({key_exprs}), NULL) AS key",
            "record_no",
        )

    totals_df = (
        reduce(DataFrame.union, map(select_keys, keys))
        .groupBy("table_name", "key")
        .agg(expr("count(*) AS key_rows"), expr("count(DISTINCT record_no) AS records"))
        .groupBy("table_name")
        .agg(
            expr("sum(key_rows) AS row_count"),
            expr("sum(key_rows - records) AS repeated_rows"),
            expr("sum(if(key IS NULL, key_rows, 0)) AS null_key_rows"),
            expr("count(key) AS distinct_keys"),
            expr("count_if(key IS NOT NULL AND key_rows > 1) AS repeated_keys"),
            expr("max(if(key IS NULL, 0, key_rows)) AS max_rows_per_key"),
        )
    )
    tables_df = create_local_df(
        extracts.spark, [(table,) for table in keys], schema(table_name=TEXT)
    )
    return tables_df.join(totals_df, "table_name", "left").fillna(0)


def find_missing_references(star: ExtractStar) -> DataFrame:
    """Return raw values with no matching prospect, campaign, stage or date, with row counts."""

    # Dates and stages are validated inline. Only invalid values reach the anti join, where their
    # parent type "none" never matches.
    def build_date_ref(column: str) -> tuple[str, Column]:
        return "none", when(star.calendar.parse(column).isNull(), col(column))

    prospect_ref = ("prospect", col("prospect_id"))
    campaign_ref = ("campaign", nullif(strip("utm_campaign"), lit("")))
    invalid_stage = expr(
        f"if({facts.INVALID_STAGE_CONDITION}, string(max_stage_reached), NULL)"
    )
    # Table -> column -> (parent type, value expression).
    foreign_keys = {
        "crm_leads": {
            "utm_campaign": campaign_ref,
            "max_stage_reached": ("none", invalid_stage),
            "lead_created_date": build_date_ref("lead_created_date"),
            "enrollment_date": build_date_ref("enrollment_date"),
        },
        "lead_profiles": {"prospect_id": prospect_ref},
        "touchpoints": {
            "prospect_id": prospect_ref,
            "utm_campaign": campaign_ref,
            "touch_date": build_date_ref("touch_date"),
        },
        "ad_spend": {
            "campaign_id": ("campaign", col("campaign_id")),
            "spend_date": build_date_ref("spend_date"),
        },
    }

    def unpivot_foreign_keys(table: str) -> DataFrame:
        stack_args = []
        for name, (parent, value) in foreign_keys[table].items():
            stack_args += [lit(table), lit(name), lit(parent), value]
        stacked_df = star.extracts[table].select(
            stack(lit(len(foreign_keys[table])), *stack_args)
        )
        return stacked_df.toDF("table_name", "column_name", "parent", "missing_value")

    prospects_df = star.extracts["crm_leads"].selectExpr("'prospect'", "prospect_id")
    campaigns_df = star.campaigns.rows.selectExpr("'campaign'", "campaign_id")
    parent_keys_df = (
        prospects_df.union(campaigns_df).toDF("parent", "missing_value").distinct()
    )
    return (
        reduce(DataFrame.union, map(unpivot_foreign_keys, foreign_keys))
        .filter("missing_value IS NOT NULL")
        .groupBy("table_name", "column_name", "parent", "missing_value")
        .agg(expr("count(*) AS row_count"))
        .join(parent_keys_df, ["parent", "missing_value"], "left_anti")
        .select("table_name", "column_name", "missing_value", "row_count")
    )


def find_enrollment_violations(crm_leads: DataFrame, calendar: Calendar) -> DataFrame:
    """Check stage, enrollment and commission consistency; return a row per record and violation."""
    conditions = {
        "bad_stage": facts.INVALID_STAGE_CONDITION,
        **facts.ENROLLMENT_VIOLATIONS,
    }
    return _find_violations(
        facts.with_lead_dates(crm_leads, calendar),
        conditions,
        "prospect_id",
        "max_stage_reached",
    )


def find_spend_violations(ad_spend: DataFrame) -> DataFrame:
    """Validate spend measures and return one row per record and violation."""
    output_cols = ("campaign_id", "spend_date", "impressions", "ad_clicks", "cost_inr")
    return _find_violations(ad_spend, facts.MEASURE_VIOLATIONS, *output_cols)


def build_column_limit_report(
    extracts: Extracts,
    limits: Mapping[str, Mapping[str, tuple[int, int]]] = COLUMN_LIMITS,
) -> DataFrame:
    """Return null count, out-of-range count and max length or value per column in ``limits``."""

    def profile_table(table: str) -> DataFrame:
        stats_exprs = []
        for name, (low, high) in limits[table].items():
            size_expr = (
                f"length({name})"
                if EXTRACT_SCHEMAS[table][name].dataType == TEXT
                else name
            )
            stats_exprs.append(f"""struct('{table}' AS table_name,
                           '{name}' AS column_name,
                           count_if({name} IS NULL) AS null_rows,
                           count_if({size_expr} NOT BETWEEN {low} AND {high}) AS violating_rows,
                           bigint(max({size_expr})) AS max_size)""")
        stats_df = extracts[table].selectExpr(
            f"array({', '.join(stats_exprs)}) AS entries"
        )
        return stats_df.select(inline("entries"))

    return reduce(DataFrame.union, map(profile_table, limits))


def duplicate_prospects(crm_leads: DataFrame) -> DataFrame:
    """Return prospects with multiple CRM rows, flagging those with conflicting values."""
    content_cols = [
        name for name in crm_leads.columns if name not in ("record_no", "received_at")
    ]
    # Group by content instead of comparing rows pairwise to keep the cost linear for hot keys.
    return (
        crm_leads.filter("prospect_id IS NOT NULL")
        .groupBy(*content_cols)
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT record_no) AS record_count"),
            expr("min(record_no) AS kept_record_no"),
        )
        .groupBy("prospect_id")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("sum(record_count) AS record_count"),
            expr("min(kept_record_no) AS kept_record_no"),
            expr("count(*) > 1 AS conflicting"),
        )
        .filter("row_count > 1")
    )


def find_profile_mismatches(
    crm_leads: DataFrame, lead_profiles: DataFrame
) -> DataFrame:
    """Return one row per mismatch between a prospect's first CRM record and first profile."""
    crm_df = facts.first_records(crm_leads, facts.LEAD_KEY).select(
        "prospect_id",
        "max_stage_reached",
        expr("record_no AS crm_record_no"),
        expr("lead_number AS crm_number"),
        default_if_empty(normalize("utm_source"), UNKNOWN_SOURCE).alias("crm_source"),
    )
    profiles_df = facts.first_records(lead_profiles, facts.LEAD_KEY).select(
        "prospect_id",
        "converted",
        expr("record_no AS profile_record_no"),
        expr("lead_number AS profile_number"),
        default_if_empty(normalize("lead_source"), UNKNOWN_SOURCE).alias(
            "profile_source"
        ),
    )
    in_both = "crm_record_no IS NOT NULL AND profile_record_no IS NOT NULL"
    conditions = {
        "no_profile": "profile_record_no IS NULL",
        "no_crm": "crm_record_no IS NULL",
        "lead_number": "crm_number <> profile_number",
        "label": f"{in_both} AND NOT converted <=> int(max_stage_reached <=> {ENROLLED_STAGE})",
        "source": "crm_source <> profile_source",
    }
    joined_df = crm_df.join(profiles_df, "prospect_id", "full")
    return explode_findings(joined_df, conditions, "issue").select(
        "prospect_id", "issue", "crm_record_no", "profile_record_no"
    )


def explode_findings(
    df: DataFrame, conditions: Mapping[str, str], output_col: str
) -> DataFrame:
    """Emit each row once per matching SQL condition, with the condition name in ``output_col``."""
    label_exprs = ", ".join(
        f"if({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return df.selectExpr("*", f"explode(array({label_exprs})) AS {output_col}").filter(
        f"{output_col} IS NOT NULL"
    )


def _find_violations(
    df: DataFrame, conditions: Mapping[str, str], *output_cols: str
) -> DataFrame:
    # Deduplicate last so that only violating rows are shuffled.
    violations_df = explode_findings(df, conditions, "violation")
    return violations_df.select("record_no", "violation", *output_cols).distinct()
