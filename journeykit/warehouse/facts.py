"""Transformations and validation rules that build facts from CRM, touch and spend records.

Shared by batch and streaming loads. Each ``validate`` function adds a ``reason`` column with the
rejection reason, or null if the record is valid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from journeykit.functions.dates import Calendar, date_key
from journeykit.functions.numbers import null_if_not_finite
from journeykit.functions.text import campaign_tag, course_name
from journeykit.operators.dedupe import keep_first, keep_first_wide
from journeykit.operators.lookup import Lookup
from journeykit.operators.segments import (
    SEGMENT_KEY,
    repartition_by_segment,
    with_segment,
)
from journeykit.sources.schemas import NATURAL_KEYS
from journeykit.warehouse.seeds import ENROLLED_STAGE

LEAD_KEY = NATURAL_KEYS["crm_leads"]
TOUCH_KEY = NATURAL_KEYS["touchpoints"]
SPEND_KEY = NATURAL_KEYS["ad_spend"]

BEHAVIOUR_COLUMNS = (
    "specialization",
    "lead_origin",
    "current_occupation",
    "city",
    "last_activity",
    "total_visits",
    "time_on_site_sec",
    "page_views_per_visit",
)

# Named SQL conditions that detect internally inconsistent records.
INVALID_STAGE_CONDITION = (
    f"max_stage_reached IS NULL OR max_stage_reached NOT BETWEEN 1 AND {ENROLLED_STAGE}"
)
_ENROLLED = f"max_stage_reached = {ENROLLED_STAGE}"
_NOT_ENROLLED = f"max_stage_reached BETWEEN 1 AND {ENROLLED_STAGE - 1}"
ENROLLMENT_VIOLATIONS = {
    "missing_date": f"{_ENROLLED} AND enrollment_day IS NULL",
    "missing_commission": f"{_ENROLLED} AND commission_inr IS NULL",
    "unexpected_date": f"{_NOT_ENROLLED} AND enrollment_day IS NOT NULL",
    "unexpected_commission": f"{_NOT_ENROLLED} AND commission_inr IS NOT NULL",
}
MEASURE_VIOLATIONS = {
    "null_measure": "impressions IS NULL OR ad_clicks IS NULL OR cost_inr IS NULL",
    "negative_measure": "impressions < 0 OR ad_clicks < 0 OR cost_inr < 0",
    "clicks_over_impressions": "ad_clicks > impressions",
}


def first_records(
    records: DataFrame, key: tuple[str, ...], *extra: Column
) -> DataFrame:
    """Return the earliest record per fully non-null key, even if it later fails validation."""
    keyed_records = records.filter(" AND ".join(f"{name} IS NOT NULL" for name in key))
    return keep_first(keyed_records, key, *extra)


def deduplicate_touches(records: DataFrame, *extra: Column) -> DataFrame:
    """Apply :func:`first_records` to touches, partitioned by ``segment`` for downstream reuse."""
    repartitioned = repartition_by_segment(with_segment(records))
    return first_records(repartitioned, (*SEGMENT_KEY, "touch_seq"), *extra)


def accepted(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated.filter("reason IS NULL").drop("reason")


def with_lead_dates(crm_leads: DataFrame, calendar: Calendar) -> DataFrame:
    """Add parsed ``created_day`` and ``enrollment_day``, null if not a valid calendar date."""
    return crm_leads.withColumns(
        {
            "created_day": calendar.parse("lead_created_date"),
            "enrollment_day": calendar.parse("enrollment_date"),
        }
    )


def validate_leads(crm_leads: DataFrame) -> DataFrame:
    """Validate CRM records with parsed dates.

    Enrolled leads must have an enrollment date and a commission; all others must have neither.
    """
    reason = expr(
        f"""CASE WHEN created_day IS NULL THEN 'bad_date'
                 WHEN {INVALID_STAGE_CONDITION} THEN 'bad_stage'
                 WHEN {" OR ".join(ENROLLMENT_VIOLATIONS.values())} THEN 'enrollment_rule' END"""
    )
    return crm_leads.withColumns(
        {
            "reason": reason,
            # Use record_no as the surrogate key: it is unique and stable, needs no sequence and,
            # unlike a hash, cannot collide among billions of leads.
            "lead_key": col("record_no"),
            "created_date_key": date_key("created_day"),
            "enrollment_date_key": date_key("enrollment_day"),
            "max_stage_key": col("max_stage_reached"),
            "converted_flag": expr(f"int({_ENROLLED})"),
        }
    )


def clean_behaviour(profiles: DataFrame) -> DataFrame:
    """Convert raw profile columns into a lead's behaviour columns."""
    return profiles.withColumns(
        {
            "specialization": course_name("specialization"),
            "time_on_site_sec": expr("coalesce(total_time_spent_on_website, 0)"),
            "page_views_per_visit": null_if_not_finite("page_views_per_visit"),
        }
    )


def with_behaviour(leads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the behaviour columns from each lead's earliest profile, if it has one."""
    first_profiles = keep_first_wide(profiles.dropna(subset=LEAD_KEY), LEAD_KEY)
    behaviour = first_profiles.drop("record_no", "lead_number")
    return clean_behaviour(leads.join(behaviour, "prospect_id", "left"))


def with_campaign(df: DataFrame, campaigns: Lookup, *columns: str) -> DataFrame:
    """Add ``campaign_id`` and ``columns`` by looking up ``utm_campaign``, null if unmatched."""
    tagged = df.withColumn("campaign_id", campaign_tag("utm_campaign"))
    return (
        campaigns.attach(tagged, "campaign_id AS known_id", *columns)
        .drop("campaign_id")
        .withColumnRenamed("known_id", "campaign_id")
    )


def with_touch_date(touchpoints: DataFrame, calendar: Calendar) -> DataFrame:
    """Add parsed ``touch_day``, null if not a valid calendar date."""
    return touchpoints.withColumn("touch_day", calendar.parse("touch_date"))


def validate_touches(touches: DataFrame) -> DataFrame:
    """Validate touches with parsed dates. ``has_lead`` must be null if no loaded lead matches."""
    reason = "CASE WHEN touch_day IS NULL THEN 'bad_date' WHEN has_lead IS NULL THEN 'orphan' END"
    return touches.withColumn("reason", expr(reason))


def validate_spend(
    ad_spend: DataFrame, campaigns: Lookup, calendar: Calendar
) -> DataFrame:
    """Validate spend records. The channel comes from the campaign, not the record's platform."""
    parsed = ad_spend.withColumn("spend_day", calendar.parse("spend_date"))
    reason = expr(
        f"""CASE WHEN spend_day IS NULL THEN 'bad_date'
                 WHEN channel_name IS NULL THEN 'unknown_campaign'
                 WHEN {" OR ".join(MEASURE_VIOLATIONS.values())} THEN 'bad_measure' END"""
    )
    return campaigns.attach(parsed, "channel_name").withColumns(
        {
            "reason": reason,
            "date_key": date_key("spend_day"),
            "clicks": col("ad_clicks"),
            "spend_inr": col("cost_inr"),
        }
    )
