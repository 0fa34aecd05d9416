"""Journey analysis: conversion paths, channel assists and chronological resequencing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, row_number

from journeykit.attribution.credit import OUTCOME_COLUMNS, aggregate_lead_channels
from journeykit.functions.dates import date_key
from journeykit.functions.numbers import round_money, percent
from journeykit.operators.ordering import with_preceding_aggregates
from journeykit.warehouse.star import StarSchema

# Journeys with more touches than this come from shared devices or bots, not from one person.
MAX_PATH_LENGTH = 99
OVERLONG_PATH = "(overlong)"
EMPTY_PATH = "(no touch)"


def journey_paths(star: StarSchema) -> DataFrame:
    """Aggregate leads and outcomes by channel path, collapsing consecutive duplicate channels."""
    touches = star.prospect_touches("channel_name")
    lengths = touches.groupBy("prospect_id").agg(expr("count(*) AS journey_touches"))

    # Paths are only built for journeys up to MAX_PATH_LENGTH, so later touches are only needed for
    # the count. Spark also applies the row_number limit before the shuffle, which prevents a very
    # long journey from skewing a single task.
    row_num = row_number().over(Window.partitionBy("prospect_id").orderBy("touch_seq"))
    sequences = (
        touches.withColumn("place", row_num)
        .filter(f"place <= {MAX_PATH_LENGTH}")
        .groupBy("prospect_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, channel_name))).channel_name AS steps"
            )
        )
    )
    path = expr(f"""CASE WHEN journey_touches IS NULL THEN '{EMPTY_PATH}'
                 WHEN journey_touches > {MAX_PATH_LENGTH} THEN '{OVERLONG_PATH}'
                 ELSE array_join(filter(steps, (step, i) -> NOT step <=> get(steps, i - 1)), ' > ')
            END AS journey_path""")
    return (
        star.leads(*OUTCOME_COLUMNS)
        .join(lengths, "prospect_id", "left")
        .join(sequences, "prospect_id", "left")
        .groupBy(path)
        .agg(
            expr("count(*) AS leads"),
            expr("coalesce(sum(journey_touches), 0) AS touches"),
            expr("sum(converted_flag) AS enrollments"),
            round_money("sum(commission_inr)").alias("revenue_inr"),
        )
        .withColumn("conversion_rate_pct", percent("enrollments", "leads"))
    )


def channel_assists(star: StarSchema) -> DataFrame:
    """Aggregate leads and outcomes by assisting channel and last-touch channel."""
    lead_channels = aggregate_lead_channels(
        star.prospect_touches("channel_name"), star.leads(*OUTCOME_COLUMNS)
    )
    return (
        lead_channels.selectExpr(
            "*",
            "channel_name AS assist_channel",
            "max_by(channel_name, closes) OVER (PARTITION BY prospect_id) AS closing_channel",
        )
        .filter("touches > closes")
        .groupBy("assist_channel", "closing_channel")
        .agg(
            expr("count(*) AS leads"),
            expr("sum(opens) AS opened_leads"),
            expr("sum(touches - closes) AS assist_touches"),
            expr("sum(converted_flag) AS enrollments"),
            round_money("sum(commission_inr)").alias("revenue_inr"),
        )
    )


def resequence_journeys(star: StarSchema) -> DataFrame:
    """Renumber each journey's touches from 1 by date and add the days since the previous touch.

    Ties are broken by the original ``touch_seq``.
    """
    ordered_touches = with_preceding_aggregates(
        star.touches("touch_day"),
        "prospect_id",
        ["touch_day", "touch_seq"],
        earlier_touches=(F.sum, lit(1)),
        previous_day=(F.max, "touch_day"),
    )
    return ordered_touches.select(
        "prospect_id",
        "touch_seq",
        date_key("touch_day").alias("touch_date_key"),
        expr("coalesce(earlier_touches, 0) + 1 AS new_seq"),
        expr("datediff(touch_day, previous_day) AS days_since_previous"),
    )
