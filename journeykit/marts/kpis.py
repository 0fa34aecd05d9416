"""Channel cost and revenue KPIs, with each lead attributed to the channel that created it.

Ratios are computed from sums, never averaged, and are null when the denominator is zero. Cost per
lead is therefore 0 for leads without spend and null for spend without leads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from journeykit.functions.dates import date_key
from journeykit.functions.numbers import round_money, percent, ratio
from journeykit.warehouse.star import StarSchema

SPEND_COLUMNS = ("spend_day", "channel_name", "impressions", "clicks", "spend_inr")
LEAD_COLUMNS = ("created_day", "channel_name", "converted_flag", "commission_inr")
MEASURES = (
    "impressions",
    "clicks",
    "spend_inr",
    "leads_generated",
    "enrollments",
    "revenue_inr",
)


def union_leads_and_spend(leads_df: DataFrame, spend_df: DataFrame) -> DataFrame:
    """Union leads and spend into one table of additive measures with a shared ``full_date``.

    Aggregating this union avoids a full outer join of two aggregates.
    """
    column_mapping = {"converted_flag": "enrollments", "commission_inr": "revenue_inr"}
    lead_measures_df = leads_df.withColumn(
        "leads_generated", lit(1)
    ).withColumnsRenamed({"created_day": "full_date", **column_mapping})
    return spend_df.withColumnRenamed("spend_day", "full_date").unionByName(
        lead_measures_df, allowMissingColumns=True
    )


def measure_totals(weight: str = "1") -> list[Column]:
    """Build expressions that sum each measure multiplied by ``weight``, defaulting to 0."""
    return [
        (
            round_money(f"sum({weight} * {name})").alias(name)
            if name.endswith("_inr")
            else expr(f"coalesce(sum({weight} * {name}), 0) AS {name}")
        )
        for name in MEASURES
    ]


def unit_costs() -> list[Column]:
    """Build cost per lead, cost per enrollment and ROAS expressions from summed measures."""
    return [
        ratio("spend_inr", "leads_generated", 2).alias("cpl_inr"),
        ratio("spend_inr", "enrollments", 2).alias("cac_inr"),
        ratio("revenue_inr", "spend_inr", 4).alias("roas"),
    ]


def daily_channel_kpis(star: StarSchema) -> DataFrame:
    """Compute KPIs for each day and channel with spend or leads.

    Enrollments are attributed to the lead creation date.
    """
    return _aggregate_by_channel(star, "full_date").select(
        date_key("full_date").alias("date_key"),
        "full_date",
        expr("trunc(full_date, 'week') AS week_start_date"),
        expr("trunc(full_date, 'month') AS month_start_date"),
        "channel_name",
        "channel_group",
        "is_paid",
        *MEASURES,
        *unit_costs(),
    )


def period_channel_kpis(star: StarSchema) -> DataFrame:
    """Compute weekly and monthly KPIs at the channel, channel group and overall levels."""
    periods = """stack(2, 'week', trunc(full_date, 'week'), 'month', trunc(full_date, 'month'))
                 AS (period_type, period_start)"""
    scopes = """stack(3, 'channel', channel_name, 'group', channel_group, 'all', 'all')
                AS (scope_type, scope_name)"""
    return (
        _aggregate_by_channel(star, "full_date")
        .selectExpr("*", periods)
        .selectExpr("*", scopes)
        .groupBy("period_type", "period_start", "scope_type", "scope_name")
        .agg(*measure_totals())
        .select("*", *unit_costs())
    )


def paid_channel_performance(star: StarSchema) -> DataFrame:
    """Compute totals and blended KPIs across all dates for each paid channel."""
    paid_df = _aggregate_by_channel(star).filter("is_paid = 1")
    return paid_df.selectExpr(
        "channel_name",
        "channel_group",
        "impressions AS total_impressions",
        "clicks AS total_clicks",
        "spend_inr AS total_spend",
        "leads_generated AS total_leads",
        "enrollments AS total_enrollments",
        "revenue_inr AS total_revenue",
    ).withColumns(
        {
            "blended_cpl": ratio("total_spend", "total_leads", 2),
            "blended_cac": ratio("total_spend", "total_enrollments", 2),
            "blended_roas": ratio("total_revenue", "total_spend", 2),
        }
    )


def executive_totals(star: StarSchema) -> DataFrame:
    """Return the summary metrics as exactly one row, even for empty input."""
    touch_counts_df = (
        star.prospect_touches().groupBy("prospect_id").agg(expr("count(*) AS touches"))
    )
    leads_df = star.leads("converted_flag", "commission_inr").join(
        touch_counts_df, "prospect_id", "left"
    )
    return (
        star.spend("impressions", "clicks", "spend_inr")
        .unionByName(leads_df, allowMissingColumns=True)
        .agg(
            round_money("sum(spend_inr)").alias("total_spend_inr"),
            expr("coalesce(sum(impressions), 0) AS total_impressions"),
            expr("coalesce(sum(clicks), 0) AS total_clicks"),
            expr("count(prospect_id) AS leads"),
            expr("coalesce(sum(converted_flag), 0) AS enrollments"),
            round_money("sum(commission_inr)").alias("revenue_inr"),
            expr("coalesce(sum(touches), 0) AS touches"),
        )
        .withColumn("avg_touches_per_lead", ratio("touches", "leads", 2))
    )


def channel_mix(star: StarSchema) -> DataFrame:
    """Compute leads, enrollments and conversion rate per channel as a post-load sanity check."""
    mix_df = (
        star.leads("channel_name", "converted_flag")
        .groupBy("channel_name")
        .agg(expr("count(*) AS leads"), expr("sum(converted_flag) AS enrollments"))
    )
    return star.channels.attach(mix_df, "is_paid").select(
        "channel_name",
        "is_paid",
        "leads",
        "enrollments",
        percent("enrollments", "leads", 1).alias("conv_rate_pct"),
    )


def _aggregate_by_channel(star: StarSchema, *extra_group_cols: str) -> DataFrame:
    measures_df = union_leads_and_spend(
        star.leads(*LEAD_COLUMNS), star.spend(*SPEND_COLUMNS)
    )
    totals_df = measures_df.groupBy("channel_name", *extra_group_cols).agg(
        *measure_totals()
    )
    return star.channels.attach(totals_df, "channel_group", "is_paid")
