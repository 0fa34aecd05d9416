"""Weekly cohort analysis of lead-to-enrollment conversion.

Leads are grouped by creation year and week, so a week spanning New Year forms two cohorts. For
reproducibility, cohort age is measured from its Monday to the latest lead in the warehouse rather
than the current date. Enrollments dated before lead creation are included with a negative lag.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr

from journeykit.functions.numbers import round_money, percent, ratio
from journeykit.warehouse.star import StarSchema

MATURITY_DAYS = 60
HORIZON_DAYS = (30, 60, 90)


def weekly_cohorts(star: StarSchema, maturity_days: int = MATURITY_DAYS) -> DataFrame:
    """Compute conversion rate, average enrollment lag, revenue and maturity status per cohort."""
    cohorts_df = _aggregate_cohorts(
        star,
        expr("sum(lag_days) AS total_lag_days"),
        round_money("sum(commission_inr)").alias("cohort_commission_inr"),
    )
    return cohorts_df.select(
        "year_num",
        "week_start_date",
        expr(
            f"if(age_days >= {maturity_days}, 'MATURED', 'MATURING') AS cohort_status"
        ),
        "cohort_leads",
        "enrollments",
        percent("enrollments", "cohort_leads").alias("conversion_rate_pct"),
        ratio("total_lag_days", "enrollments", 1).alias("avg_days_to_enroll"),
        "cohort_commission_inr",
        ratio("cohort_commission_inr", "cohort_leads", 2).alias("rev_per_lead_inr"),
    )


def cohort_velocity(
    star: StarSchema, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Count each cohort's enrollments within each horizon and report its longest elapsed horizon."""
    cohorts_df = _aggregate_cohorts(
        star,
        *[
            expr(f"count_if(lag_days <= {days}) AS enrolled_{days}")
            for days in horizons
        ],
    )
    elapsed_horizons_sql = ", ".join(
        f"if(age_days >= {days}, {days}, 0)" for days in horizons
    )
    return cohorts_df.select(
        "*",
        *[
            percent(f"enrolled_{days}", "cohort_leads").alias(f"pct_{days}")
            for days in horizons
        ],
        expr(f"greatest(0, {elapsed_horizons_sql}) AS matured_days"),
    ).drop("age_days")


def cohort_maturity_report(
    cohorts_df: DataFrame, weight_by_enrollments: bool = False
) -> DataFrame:
    """Aggregate the output of :func:`weekly_cohorts` by maturity status.

    The average lag weights weeks equally unless ``weight_by_enrollments`` is set.
    """
    weight = "enrollments" if weight_by_enrollments else "int(enrollments > 0)"
    weighted_lag_sum = f"sum({weight} * CAST(avg_days_to_enroll AS DECIMAL(9, 1)))"
    return cohorts_df.groupBy("cohort_status").agg(
        expr("count(*) AS total_weeks"),
        expr("sum(cohort_leads) AS total_leads"),
        expr("sum(enrollments) AS total_enrollments"),
        percent("sum(enrollments)", "sum(cohort_leads)").alias(
            "blended_conversion_pct"
        ),
        ratio(weighted_lag_sum, f"sum({weight})", 1).alias("avg_days_to_enroll"),
        round_money("sum(cohort_commission_inr)").alias("total_commission_inr"),
        ratio("sum(cohort_commission_inr)", "sum(cohort_leads)", 2).alias(
            "avg_rev_per_lead"
        ),
    )


def _aggregate_cohorts(star: StarSchema, *aggregates: Column) -> DataFrame:
    leads_df = star.leads(
        "created_day", "enrollment_day", "converted_flag", "commission_inr"
    )
    cohorts_df = (
        leads_df.selectExpr(
            "*",
            "year(created_day) AS year_num",
            "trunc(created_day, 'week') AS week_start_date",
            "datediff(enrollment_day, created_day) AS lag_days",
        )
        .groupBy("year_num", "week_start_date")
        .agg(
            expr("count(*) AS cohort_leads"),
            expr("sum(converted_flag) AS enrollments"),
            expr("max(created_day) AS newest_day"),
            *aggregates,
        )
    )
    # With one row per week, this unpartitioned window is cheap and avoids a second scan of leads.
    latest_lead_date = F.max("newest_day").over(Window.partitionBy())
    return cohorts_df.withColumn(
        "age_days", datediff(latest_lead_date, "week_start_date")
    ).drop("newest_day")
