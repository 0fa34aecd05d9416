"""Attribution reports for the four models by touch, channel, campaign and course."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, row_number, trunc

from journeykit.attribution.credit import (
    CREDIT_METRICS,
    MODELS,
    OUTCOME_COLUMNS,
    WEIGHT_SCALE,
    aggregate_lead_channels,
    round_credit,
    sum_credit,
    with_weights,
)
from journeykit.functions.numbers import round_money, safe_divide, ratio
from journeykit.operators.segments import with_journey_position
from journeykit.warehouse.star import StarSchema


def touch_weights(star: StarSchema) -> DataFrame:
    """Return each touch with its attribution weight under each model, to six decimal places."""
    columns = ("touch_date_key", "channel_name", "campaign_id")
    touches = _build_touch_level_rows(star.prospect_touches(*columns), star.leads())
    return with_weights(touches).selectExpr(
        "prospect_id",
        "touch_seq",
        *columns,
        "total_touches",
        *[
            f"{model}_weight / {WEIGHT_SCALE} AS weight_{name}"
            for model, name in MODELS.items()
        ],
    )


def channel_attribution(
    star: StarSchema, include_spend_only: bool = False
) -> DataFrame:
    """Compute attributed enrollments, revenue, CAC and ROAS per channel under each model.

    CAC and ROAS are null for channels with no spend rows. Channels with spend but no touches are
    included only if ``include_spend_only`` is set.
    """
    joined = _with_spend(
        _aggregate_channel_credit(star), star, "channel_name", include_spend_only
    )
    metric_cols = []
    for model in MODELS:
        metric_cols += [
            round_credit(model, "enrollments"),
            round_credit(model, "revenue"),
            ratio("spend_inr", f"{model}_enrollments", 2).alias(f"{model}_cac"),
            ratio(f"{model}_revenue", "spend_inr", 3).alias(f"{model}_roas"),
        ]
    return star.channels.attach(joined, "channel_group", "is_paid").select(
        "channel_name",
        "channel_group",
        "is_paid",
        round_money("spend_inr").alias("total_spend_inr"),
        *metric_cols,
    )


def paid_model_comparison(attribution: DataFrame) -> DataFrame:
    """Select ROAS and CAC for the paid channels in :func:`channel_attribution`, ranked by spend."""
    rank_window = Window.orderBy(desc("total_spend_inr"), "channel_name")
    return attribution.filter("is_paid = 1").select(
        "channel_name",
        row_number().over(rank_window).alias("spend_rank"),
        "total_spend_inr",
        *[f"{model}_{metric}" for metric in ("roas", "cac") for model in MODELS],
    )


def attributed_revenue_by_channel(star: StarSchema) -> DataFrame:
    """Return each channel's attributed revenue per model and the max-min spread across models."""
    revenue_cols = ", ".join(f"{model}_revenue" for model in MODELS)
    return (
        _aggregate_channel_credit(star)
        .select("channel_name", *[round_credit(model, "revenue") for model in MODELS])
        .withColumn(
            "model_spread_inr",
            round_money(f"greatest({revenue_cols}) - least({revenue_cols})"),
        )
    )


def channel_credit_by_model(star: StarSchema) -> DataFrame:
    """Unpivot credit to one row per channel and model, with the revenue delta from last touch."""
    rounded = _aggregate_channel_credit(star).select(
        "channel_name",
        *[round_credit(model, metric) for model in MODELS for metric in CREDIT_METRICS],
    )
    stack_args = ", ".join(
        f"'{name}', {model}_leads, {model}_enrollments, {model}_revenue"
        for model, name in MODELS.items()
    )
    return (
        rounded.selectExpr(
            "channel_name",
            "lt_revenue",
            f"""stack({len(MODELS)}, {stack_args})
                AS (model_name, credited_leads, credited_enrollments, credited_revenue_inr)""",
        )
        .withColumn("shift_inr", round_money("credited_revenue_inr - lt_revenue"))
        .drop("lt_revenue")
    )


def paid_linear_summary(star: StarSchema) -> DataFrame:
    """Summarise channels with spend, leaving linear credit unrounded so no revenue is lost."""
    converted_leads = star.leads(*OUTCOME_COLUMNS).filter("converted_flag = 1")
    credit = (
        aggregate_lead_channels(star.prospect_touches("channel_name"), converted_leads)
        .groupBy("channel_name")
        .agg(
            expr("sum(opens) AS first_touch_enr"),
            expr("sum(closes) AS last_touch_enr"),
            expr("sum(touches / total_touches) AS linear_enr"),
            expr(
                "sum(touches / total_touches * double(commission_inr)) AS linear_revenue"
            ),
        )
    )
    return credit.join(
        _aggregate_spend(star, "channel_name"), "channel_name"
    ).withColumns(
        {
            "cost_per_enr_last": safe_divide("spend_inr", "last_touch_enr"),
            "cost_per_enr_linear": safe_divide("spend_inr", "linear_enr"),
            "roas_linear": safe_divide("linear_revenue", "spend_inr"),
        }
    )


def campaign_attribution(star: StarSchema) -> DataFrame:
    """Compute credit and ROAS per campaign. Credit for unknown campaigns is not redistributed."""
    # A journey can span any number of campaigns, so pre-aggregating by lead and campaign would not
    # bound its row count.
    touches = _build_touch_level_rows(
        star.prospect_touches("campaign_id"), star.leads(*OUTCOME_COLUMNS)
    )
    credit = sum_credit(touches, ["campaign_id"], expr("count(*) AS touches"))
    joined = _with_spend(credit, star, "campaign_id", include_spend_only=True)
    metric_cols = []
    for model in MODELS:
        metric_cols += [
            round_credit(model, "enrollments"),
            round_credit(model, "revenue"),
            ratio(f"{model}_revenue", "spend_inr", 3).alias(f"{model}_roas"),
        ]
    return star.campaigns.attach(joined, "channel_name", how="inner").select(
        "campaign_id",
        "channel_name",
        "touches",
        round_money("spend_inr").alias("spend_inr"),
        *metric_cols,
    )


def cohort_course_attribution(star: StarSchema) -> DataFrame:
    """Attribute revenue by cohort month, course and channel, ranked by position-based revenue."""
    leads = star.leads("created_day", "specialization", *OUTCOME_COLUMNS).withColumn(
        "cohort_month", trunc("created_day", "month")
    )
    group_cols = ["cohort_month", "specialization", "channel_name"]
    credit = sum_credit(
        aggregate_lead_channels(star.prospect_touches("channel_name"), leads),
        group_cols,
        expr("count(*) AS leads_touched"),
        expr("sum(converted_flag) AS enrollments_touched"),
    )
    rank_window = Window.partitionBy(*group_cols[:2]).orderBy(
        desc("pb_revenue"), "channel_name"
    )
    return credit.select(
        *group_cols,
        "leads_touched",
        "enrollments_touched",
        *[round_credit(model, "revenue") for model in MODELS],
    ).withColumn("pb_rank", row_number().over(rank_window))


def _build_touch_level_rows(touches: DataFrame, leads: DataFrame) -> DataFrame:
    return with_journey_position(touches, leads).withColumn("touches", lit(1))


def _aggregate_channel_credit(star: StarSchema) -> DataFrame:
    key = star.journey_key
    extra_cols = () if key == "prospect_id" else (key,)
    touches = star.prospect_touches(*extra_cols, "channel_name")
    lead_channels = aggregate_lead_channels(
        touches, star.leads(*extra_cols, *OUTCOME_COLUMNS), key
    )
    return sum_credit(lead_channels, ["channel_name"])


def _with_spend(
    credit: DataFrame, star: StarSchema, key: str, include_spend_only: bool
) -> DataFrame:
    """Join ``spend_inr``, which is null for keys with no spend. Spend-only keys get zero credit."""
    joined = credit.join(
        _aggregate_spend(star, key), key, "full" if include_spend_only else "left"
    )
    return joined.selectExpr(
        key,
        "spend_inr",
        *[f"coalesce({name}, 0) AS {name}" for name in credit.columns[1:]],
    )


def _aggregate_spend(star: StarSchema, key: str) -> DataFrame:
    return (
        star.spend(key, "spend_inr")
        .groupBy(key)
        .agg(round_money("sum(spend_inr)").alias("spend_inr"))
    )
