"""Lazily evaluated mart queries over a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from journeykit.marts import campaigns, cohorts, commissions, estimates, funnel, kpis
from journeykit.warehouse.star import open_star_schema


def daily_channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend, leads, enrollments and revenue by day and channel."""
    return kpis.daily_channel_kpis(open_star_schema(spark, data_dir))


def period_channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly and monthly channel KPIs at three drill-down levels."""
    return kpis.period_channel_kpis(open_star_schema(spark, data_dir))


def paid_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost per lead, cost per enrollment and ROAS for each paid channel."""
    return kpis.paid_channel_performance(open_star_schema(spark, data_dir))


def executive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend, impressions, clicks, leads, revenue and touches in one row."""
    return kpis.executive_totals(open_star_schema(spark, data_dir))


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lead and enrollment counts per channel."""
    return kpis.channel_mix(open_star_schema(spark, data_dir))


def funnel_stage_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stage-to-stage funnel conversion per channel and course."""
    return funnel.funnel_stage_conversion(open_star_schema(spark, data_dir))


def funnel_by_channel_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funnel stage counts per channel group."""
    return funnel.funnel_by_channel_group(open_star_schema(spark, data_dir))


def weekly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lead-to-enrollment conversion by weekly cohort, flagging cohorts still maturing."""
    return cohorts.weekly_cohorts(open_star_schema(spark, data_dir))


def cohort_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each weekly cohort's enrollments within 30, 60 and 90 days."""
    return cohorts.cohort_velocity(open_star_schema(spark, data_dir))


def cohort_maturity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matured and maturing weekly cohorts."""
    return cohorts.cohort_maturity_report(weekly_cohorts(spark, data_dir))


def campaign_day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report touches and spend for every campaign day to identify missing exports."""
    return campaigns.campaign_day_spine(open_star_schema(spark, data_dir))


def live_campaigns_per_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each paid touch's campaign tag against the campaigns live on that date."""
    return campaigns.live_campaigns_per_touch(open_star_schema(spark, data_dir))


def campaign_plan_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual campaign cost and performance with planned values."""
    star = open_star_schema(spark, data_dir)
    return campaigns.campaign_plan_variance(star, star.extracts["campaign_plans"])


def commission_vs_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every earned commission with the list commission of its course."""
    star = open_star_schema(spark, data_dir)
    return commissions.commission_vs_list(star, star.extracts["commission_rates"])


def approx_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct prospects reached by each channel per week, month and year."""
    star = open_star_schema(spark, data_dir)
    return estimates.channel_reach(
        star.extracts["touchpoints"], star.rules, star.calendar
    )


def approx_enrollment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate enrollment lag and commission quantiles per channel."""
    return estimates.enrollment_quantiles(open_star_schema(spark, data_dir))
