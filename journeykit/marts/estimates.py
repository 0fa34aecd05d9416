"""Approximate distinct counts and quantiles that shuffle mergeable sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr, lit, posexplode

from journeykit.functions.dates import Calendar
from journeykit.operators.quantiles import approximate_quantiles
from journeykit.warehouse.channels import ChannelRules
from journeykit.warehouse.facts import with_touch_date
from journeykit.warehouse.star import StarSchema

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
REACH_SKETCH_BITS = 14
LAG_QUANTILES_PCT = (25, 50, 75, 90, 99)


def channel_reach(
    touchpoints_df: DataFrame, rules: ChannelRules, calendar: Calendar
) -> DataFrame:
    """Estimate distinct prospects, including non-leads, per channel by week, month and year.

    Sketches are built once per channel, week and month, so weeks split at month boundaries. They
    are then merged to produce all three period types.
    """
    touches_df = with_touch_date(
        touchpoints_df.filter("prospect_id IS NOT NULL"), calendar
    ).selectExpr(
        "*", "trunc(touch_day, 'week') AS week", "trunc(touch_day, 'month') AS month"
    )
    # Hash the id first because the sketch ignores empty strings.
    sketches_df = (
        rules.with_channel(touches_df)
        .groupBy("channel_name", "week", "month")
        .agg(
            expr("count(*) AS touch_rows"),
            expr(
                f"hll_sketch_agg(xxhash64(prospect_id), {REACH_SKETCH_BITS}) AS sketch"
            ),
        )
    )
    periods = """stack(3, 'week', week, 'month', month, 'year', trunc(month, 'year'))
                 AS (period_type, period_start)"""
    return (
        sketches_df.selectExpr("*", periods)
        .filter("period_start IS NOT NULL")
        .groupBy("channel_name", "period_type", "period_start")
        .agg(
            expr("sum(touch_rows) AS touch_rows"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS reach"),
        )
    )


def enrollment_quantiles(
    star: StarSchema, quantiles_pct: Sequence[int] = LAG_QUANTILES_PCT
) -> DataFrame:
    """Estimate quantiles of enrollment lag and of commission independently for each channel."""
    probabilities = [pct / 100 for pct in quantiles_pct]
    return (
        star.leads("channel_name", "created_day", "enrollment_day", "commission_inr")
        .filter("enrollment_day IS NOT NULL")
        .withColumn("lag_days", datediff("enrollment_day", "created_day"))
        .groupBy("channel_name")
        .agg(
            expr("count(*) AS enrollments"),
            approximate_quantiles("lag_days", probabilities).alias("lags"),
            approximate_quantiles("commission_inr", probabilities).alias("commissions"),
        )
        .select(
            "*", posexplode(lit(list(quantiles_pct))).alias("place", "quantile_pct")
        )
        .selectExpr(
            "channel_name",
            "quantile_pct",
            "enrollments",
            "lags[place] AS lag_days",
            "commissions[place] AS commission_inr",
        )
    )
