"""Attribution and journey reports over a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from journeykit.attribution import journeys, markov, reports
from journeykit.warehouse.star import open_star_schema


def touch_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each touch's weight within its journey under the four attribution models."""
    return reports.touch_weights(open_star_schema(spark, data_dir))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's revenue and cost under the four attribution models."""
    return reports.channel_attribution(open_star_schema(spark, data_dir))


def paid_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ROAS and CAC across models for paid channels, ranked by descending spend."""
    return reports.paid_model_comparison(channel_attribution(spark, data_dir))


def attributed_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's attributed revenue across the four models."""
    return reports.attributed_revenue_by_channel(open_star_schema(spark, data_dir))


def channel_credit_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credit by channel and model, with the revenue difference from last touch."""
    return reports.channel_credit_by_model(open_star_schema(spark, data_dir))


def paid_linear_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the channels that have spend, with unrounded linear credit."""
    return reports.paid_linear_summary(open_star_schema(spark, data_dir))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's attributed revenue with its spend."""
    return reports.campaign_attribution(open_star_schema(spark, data_dir))


def cohort_course_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by attributed revenue for each monthly cohort and course."""
    return reports.cohort_course_attribution(open_star_schema(spark, data_dir))


def journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lead counts and conversion rates by channel path."""
    return journeys.journey_paths(open_star_schema(spark, data_dir))


def channel_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report assisted leads by assisting channel and last-touch channel."""
    return journeys.channel_assists(open_star_schema(spark, data_dir))


def resequence_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber each journey's touches consecutively in date order."""
    return journeys.resequence_journeys(open_star_schema(spark, data_dir))


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between channels, including journey starts and ends."""
    return markov.channel_transitions(open_star_schema(spark, data_dir))


def markov_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute enrollments to channels by their Markov removal effect."""
    return markov.removal_attribution(open_star_schema(spark, data_dir))
