"""Campaign reports covering flight dates, daily activity and variance from plan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from journeykit.functions.numbers import null_if_not_finite, round_money, safe_divide
from journeykit.operators.lookup import Lookup
from journeykit.warehouse.facts import first_records
from journeykit.warehouse.star import StarSchema


def campaign_day_spine(star: StarSchema) -> DataFrame:
    """Build a date spine with one row per campaign and flight date, including days without spend."""
    spine_df = _get_flight_dates(star).selectExpr(
        "campaign_id", "explode(sequence(first_day, last_day)) AS day", "channel_name"
    )
    return spine_df.join(
        _aggregate_campaign_days(star), ["campaign_id", "day"], "left"
    ).selectExpr(
        "campaign_id",
        "day AS flight_date",
        "channel_name",
        "coalesce(touches, 0) AS touches",
        "spend_inr IS NOT NULL AS has_spend",
        "coalesce(clicks, 0) AS clicks",
        "CAST(coalesce(spend_inr, 0) AS DECIMAL(12, 2)) AS spend_inr",
    )


def live_campaigns_per_touch(star: StarSchema) -> DataFrame:
    """Count live campaigns on each paid touch's channel and day, and flag whether its own was live.

    Campaigns are pre-aggregated by channel and day to avoid a many-to-many join with touches.
    The size of that lookup is bounded regardless of the number of touches or campaigns.
    """
    daily_counts_df = (
        _get_flight_dates(star)
        .groupBy("channel_name", "first_day", "last_day")
        .agg(expr("count(*) AS campaigns"), expr("min(campaign_id) AS any_id"))
        .selectExpr("*", "explode(sequence(first_day, last_day)) AS touch_day")
        .groupBy("channel_name", "touch_day")
        .agg(expr("sum(campaigns) AS live_campaigns"), expr("min(any_id) AS any_id"))
    )
    max_bytes = star.channels.max_bytes * star.calendar.days
    live_lookup = Lookup(daily_counts_df, ("channel_name", "touch_day"), max_bytes)

    touches_df = star.touches(
        "touch_date_key", "touch_day", "channel_name", "campaign_id"
    )
    paid_df = star.channels.attach(touches_df, "is_paid").filter("is_paid = 1")
    enriched_df = star.campaigns.attach(
        paid_df, "channel_name AS own_channel", "start_date", "end_date"
    )
    own_is_live = f"own_channel = channel_name AND touch_day BETWEEN start_date AND {_end_date_sql(star)}"
    return live_lookup.attach(enriched_df, "live_campaigns", "any_id").selectExpr(
        "prospect_id",
        "touch_seq",
        "touch_date_key",
        "channel_name",
        "campaign_id",
        "coalesce(live_campaigns, 0) AS live_campaigns",
        f"coalesce({own_is_live}, false) AS own_is_live",
        "if(live_campaigns = 1, any_id, NULL) AS sole_campaign_id",
    )


def campaign_plan_variance(star: StarSchema, campaign_plans_df: DataFrame) -> DataFrame:
    """Compute actual-to-plan ratios for CPC, CTR and touch rate. A ratio of 1 means on plan.

    Plan dates are day offsets from the calendar start. Plans extending outside it are excluded.
    """
    calendar = star.calendar
    in_calendar = f"BETWEEN 0 AND {calendar.days - 1}"
    plans_df = (
        first_records(campaign_plans_df, ("campaign_id",))
        .fillna({"end_offset_days": calendar.lead_window_days - 1})
        .filter(f"start_offset_days {in_calendar} AND end_offset_days {in_calendar}")
        .select(
            "campaign_id",
            expr(
                f"date_add(DATE '{calendar.first_day}', start_offset_days) AS planned_start"
            ),
            expr(
                f"date_add(DATE '{calendar.first_day}', end_offset_days) AS planned_end"
            ),
            *[
                null_if_not_finite(rate).alias(rate)
                for rate in ("cpc_inr", "ctr", "ident_rate")
            ],
        )
    )
    in_plan_filter = "FILTER (WHERE day BETWEEN planned_start AND planned_end)"
    off_plan_filter = "FILTER (WHERE day NOT BETWEEN planned_start AND planned_end)"
    actuals_df = (
        plans_df.join(_aggregate_campaign_days(star), "campaign_id", "left")
        .groupBy(*plans_df.columns)
        .agg(
            expr(f"coalesce(sum(impressions) {in_plan_filter}, 0) AS impressions"),
            expr(f"coalesce(sum(clicks) {in_plan_filter}, 0) AS clicks"),
            round_money(f"sum(spend_inr) {in_plan_filter}").alias("spend_inr"),
            expr(f"coalesce(sum(touches) {in_plan_filter}, 0) AS touches"),
            round_money(f"sum(spend_inr) {off_plan_filter}").alias(
                "off_plan_spend_inr"
            ),
        )
    )
    ratio_specs = {
        "cpc_ratio": ("spend_inr", "clicks", "cpc_inr"),
        "ctr_ratio": ("clicks", "impressions", "ctr"),
        "ident_ratio": ("touches", "clicks", "ident_rate"),
    }
    return actuals_df.withColumns(
        {
            name: safe_divide(numerator, denominator)
            / expr(f"if({plan_col} > 0, {plan_col}, NULL)")
            for name, (numerator, denominator, plan_col) in ratio_specs.items()
        }
    ).drop("cpc_inr", "ctr", "ident_rate")


def _end_date_sql(star: StarSchema) -> str:
    return f"coalesce(end_date, DATE '{star.calendar.lead_window_end}')"


def _get_flight_dates(star: StarSchema) -> DataFrame:
    """Clamp each campaign's date range to the calendar, dropping campaigns with no overlap."""
    return star.campaigns.rows.selectExpr(
        "*",
        f"greatest(start_date, DATE '{star.calendar.first_day}') AS first_day",
        f"least({_end_date_sql(star)}, DATE '{star.calendar.last_day}') AS last_day",
    ).filter("start_date IS NOT NULL AND first_day <= last_day")


def _aggregate_campaign_days(star: StarSchema) -> DataFrame:
    """Aggregate touches and spend by campaign and ``day``. Spend columns are null if not exported."""
    touches_df = star.touches("campaign_id", "touch_day").withColumnRenamed(
        "touch_day", "day"
    )
    spend_df = star.spend(
        "campaign_id", "spend_day", "impressions", "clicks", "spend_inr"
    )
    return (
        spend_df.withColumnRenamed("spend_day", "day")
        .unionByName(touches_df, allowMissingColumns=True)
        .groupBy("campaign_id", "day")
        .agg(
            expr("count(touch_seq) AS touches"),
            expr("sum(impressions) AS impressions"),
            expr("sum(clicks) AS clicks"),
            expr("sum(spend_inr) AS spend_inr"),
        )
    )
