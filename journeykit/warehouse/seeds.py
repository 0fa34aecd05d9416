"""Seed data for the funnel stage and date dimensions, which have no source extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    element_at,
    expr,
    get,
    lit,
    month,
    quarter,
    trunc,
    weekday,
    year,
)

from journeykit.functions.dates import Calendar, date_key

# Funnel stages in order, numbered from 1. Reaching a stage implies passing all earlier ones.
STAGES = ("Lead Captured", "Contacted", "Qualified", "Applied", "Enrolled")
ENROLLED_STAGE = len(STAGES)

DAY_NAMES = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")


def build_dim_stage(spark: SparkSession) -> DataFrame:
    """Build the stage dimension, with one row per funnel stage."""
    stage_key = col("id").cast("int")
    return spark.range(1, len(STAGES) + 1, numPartitions=1).select(
        stage_key.alias("stage_key"),
        element_at(lit(list(STAGES)), stage_key).alias("stage_name"),
    )


def days(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension, with one row per calendar day. Weeks start on Monday."""
    dates = spark.range(calendar.days, numPartitions=1).select(
        date_add(lit(calendar.first_day), col("id").cast("int")).alias("full_date")
    )
    return dates.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        get(lit(list(DAY_NAMES)), weekday("full_date")).alias("day_name"),
        expr("int(weekday(full_date) >= 5) AS is_weekend"),
        trunc("full_date", "week").alias("week_start_date"),
        trunc("full_date", "month").alias("month_start_date"),
        month("full_date").alias("month_num"),
        quarter("full_date").alias("quarter_num"),
        year("full_date").alias("year_num"),
    )
