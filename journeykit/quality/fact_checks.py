"""Cross-record consistency checks on loaded facts. Each check returns the violating rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from journeykit.functions.numbers import round_money
from journeykit.functions.text import UNMAPPED_CAMPAIGN, UNPAID_CAMPAIGN
from journeykit.operators.dedupe import keep_last
from journeykit.warehouse.star import StarSchema


def leads_without_touch(star: StarSchema) -> DataFrame:
    """Return leads with no touches. Their revenue cannot be attributed by any model."""
    leads = star.leads(
        "created_date_key", "channel_name", "converted_flag", "commission_inr"
    )
    touch_prospects_df = star.prospect_touches().select("prospect_id").distinct()
    return leads.join(touch_prospects_df, "prospect_id", "left_anti")


def with_raw_touch_count(leads: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Add each lead's raw touch row count, to distinguish missing touches from rejected ones."""
    raw_counts_df = touchpoints.groupBy("prospect_id").agg(
        expr("count(*) AS raw_touch_rows")
    )
    return leads.join(raw_counts_df, "prospect_id", "left").fillna(
        {"raw_touch_rows": 0}
    )


def enrolled_before_created(star: StarSchema) -> DataFrame:
    """Return leads whose enrollment date precedes their creation date."""
    leads = star.leads(
        "created_date_key",
        "enrollment_date_key",
        "created_day",
        "enrollment_day",
        "commission_inr",
    )
    return leads.filter("enrollment_day < created_day").selectExpr(
        "prospect_id",
        "created_date_key",
        "enrollment_date_key",
        "datediff(created_day, enrollment_day) AS days_early",
        "commission_inr",
    )


def first_touch_not_earliest(star: StarSchema) -> DataFrame:
    """Return journeys containing a touch dated before the one with ``touch_seq = 1``."""
    # Pre-aggregate by day to limit each journey to one row per calendar date.
    daily_df = (
        star.prospect_touches("touch_date_key")
        .groupBy("prospect_id", "touch_date_key")
        .agg(expr("count(*) AS touches"), expr("bool_or(touch_seq = 1) AS has_first"))
    )
    first_day_expr = (
        "max(if(has_first, touch_date_key, NULL)) OVER (PARTITION BY prospect_id)"
    )
    return (
        daily_df.selectExpr("*", f"{first_day_expr} AS first_day")
        .groupBy("prospect_id")
        .agg(
            expr("max(first_day) AS first_touch_date_key"),
            expr("min(touch_date_key) AS earliest_date_key"),
            expr("sum(if(touch_date_key < first_day, touches, 0)) AS earlier_touches"),
            expr("sum(touches) AS total_touches"),
        )
        .filter("earlier_touches > 0")
        .join(star.leads(), "prospect_id")
    )


def find_last_touch_mismatches(star: StarSchema) -> DataFrame:
    """Return leads whose channel, campaign or date differs from their last touch.

    The last touch creates the lead, so these values should match.
    """
    touches = star.prospect_touches(
        "channel_name", "campaign_id", "touch_day"
    ).withColumnsRenamed(
        {"channel_name": "touch_channel", "campaign_id": "touch_campaign"}
    )
    return (
        star.leads("channel_name", "campaign_id", "created_day")
        .join(keep_last(touches, ["prospect_id"], order="touch_seq"), "prospect_id")
        .selectExpr(
            "prospect_id",
            "touch_seq",
            "channel_name AS lead_channel",
            "touch_channel",
            "channel_name <> touch_channel AS channel_differs",
            "NOT campaign_id <=> touch_campaign AS campaign_differs",
            "created_day <> touch_day AS day_differs",
        )
        .filter("channel_differs OR campaign_differs OR day_differs")
    )


def compute_campaign_coverage(star: StarSchema) -> DataFrame:
    """Count leads per channel by campaign state: resolved, unmapped, none or unknown."""
    state = expr(f"""CASE WHEN campaign_id IS NULL THEN 'unknown'
                 WHEN campaign_id = '{UNMAPPED_CAMPAIGN}' THEN 'unmapped'
                 WHEN campaign_id = '{UNPAID_CAMPAIGN}' THEN 'none'
                 ELSE 'resolved' END""")
    leads = star.leads("channel_name", "campaign_id", "commission_inr").withColumn(
        "state", state
    )
    counts_df = (
        star.campaigns.attach(leads, "channel_name AS campaign_channel")
        .groupBy("channel_name")
        .agg(
            expr("count(*) AS leads"),
            *[
                expr(f"count_if(state = '{name}') AS {name}_leads")
                for name in ("resolved", "unmapped", "none", "unknown")
            ],
            expr("""count_if(state = 'resolved' AND campaign_channel <> channel_name)
                   AS other_channel_leads"""),
            round_money(
                "sum(commission_inr) FILTER (WHERE state IN ('unmapped', 'unknown'))"
            ).alias("unresolved_revenue_inr"),
        )
    )
    return star.channels.attach(counts_df, "is_paid").select(
        "channel_name", "is_paid", *counts_df.columns[1:]
    )
