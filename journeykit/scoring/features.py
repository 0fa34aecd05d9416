"""Feature and label preparation for the conversion models.

``last_activity`` and the last-touch channel can be recorded after the outcome is known. Where this
target leakage occurs, test metrics overstate ranking performance on new leads.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from journeykit.functions.numbers import null_if_not_finite
from journeykit.functions.text import UNKNOWN_SOURCE
from journeykit.operators.dedupe import drop_copies
from journeykit.runtime import snapshot
from journeykit.sources.schemas import TEXT, require_columns
from journeykit.warehouse.channels import ChannelRules
from journeykit.warehouse.facts import clean_behaviour
from journeykit.warehouse.star import StarSchema

ID_COLUMNS = ("prospect_id", "record_no", "lead_number")
NUMERIC_FEATURES = ("total_visits", "time_on_site_sec", "page_views_per_visit")
CATEGORICAL_FEATURES = (
    "lead_origin",
    "current_occupation",
    "city",
    "last_activity",
    "channel_name",
    "specialization",
)
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
LABEL = "converted_flag"

UNKNOWN_CATEGORY = "Unknown"
Z_LIMIT = 2.0


def build_scoring_dataset(star: StarSchema, *extra_columns: str) -> DataFrame:
    """Return the IDs, features, label and any ``extra_columns`` for every loaded lead."""
    return _prepare_features(
        star.leads(*ID_COLUMNS[1:], *FEATURES, LABEL, *extra_columns)
    )


def build_uploaded_lead_features(
    uploaded_leads_df: DataFrame, rules: ChannelRules
) -> DataFrame:
    """Derive the same features for uploaded leads that a warehouse load would produce."""
    source = coalesce("lead_source", lit(UNKNOWN_SOURCE))
    return _prepare_features(
        rules.with_channel(clean_behaviour(uploaded_leads_df), source)
    )


def clean_profiles(profiles_df: DataFrame) -> DataFrame:
    """Add ``time_on_site_sec`` and replace empty strings and NaN with null, keeping all rows."""
    text_columns = [
        field.name for field in profiles_df.schema if field.dataType == TEXT
    ]
    return profiles_df.withColumns(
        {
            **{name: expr(f"nullif({name}, '')") for name in text_columns},
            "page_views_per_visit": null_if_not_finite("page_views_per_visit"),
            "time_on_site_sec": expr("coalesce(total_time_spent_on_website, 0)"),
        }
    )


def build_fallback_dataset(profiles_df: DataFrame) -> DataFrame:
    """Build features directly from labelled profiles, using the lead source as the channel.

    Missing or unparseable numbers become 0. Missing feature columns are added with default values.
    """
    require_columns("The lead file", profiles_df.columns, (*ID_COLUMNS, "converted"))
    if "total_time_spent_on_website" in profiles_df.columns:
        profiles_df = profiles_df.withColumn(
            "time_on_site_sec", col("total_time_spent_on_website")
        )
    renamed_df = profiles_df.withColumnsRenamed(
        {"lead_source": "channel_name", "converted": LABEL}
    )
    defaults = dict.fromkeys(NUMERIC_FEATURES, 0.0) | dict.fromkeys(
        CATEGORICAL_FEATURES, UNKNOWN_CATEGORY
    )
    features_df = renamed_df.withColumns(
        {
            name: lit(value)
            for name, value in defaults.items()
            if name not in renamed_df.columns
        }
    )
    del defaults["city"], defaults["specialization"]
    return (
        drop_copies(features_df.filter(f"{LABEL} IN (0, 1)"))
        .withColumns(
            {
                name: null_if_not_finite(f"try_cast({name} AS DOUBLE)")
                for name in NUMERIC_FEATURES
            }
        )
        .fillna(defaults)
        .select("record_no", "prospect_id", "lead_number", *FEATURES, LABEL)
    )


def build_dataset_or_fallback(
    star: StarSchema, read_profiles: Callable[[], DataFrame]
) -> DataFrame:
    """Build the scoring dataset, falling back to the lead file only if no leads are loaded."""
    scoring_df = snapshot(build_scoring_dataset(star))
    return (
        build_fallback_dataset(read_profiles()) if scoring_df.isEmpty() else scoring_df
    )


def compute_engagement_zscores(
    profiles_df: DataFrame, limit: float = Z_LIMIT
) -> DataFrame:
    """Compute raw and clipped z-scores of time on site for each profile."""
    time_on_site_df = profiles_df.selectExpr(
        "record_no",
        "prospect_id",
        "coalesce(total_time_spent_on_website, 0) AS time_on_site_sec",
    )
    deduplicated_df = drop_copies(time_on_site_df)
    moments = deduplicated_df.selectExpr(
        "struct(avg(time_on_site_sec) AS mean, stddev_pop(time_on_site_sec) AS deviation)"
    ).scalar()
    zscore_sql = (
        "(time_on_site_sec - moments.mean) / coalesce(nullif(moments.deviation, 0), 1)"
    )
    return deduplicated_df.withColumn("moments", moments).selectExpr(
        *deduplicated_df.columns,
        f"{zscore_sql} AS time_z",
        f"greatest(-{limit}D, least({limit}D, {zscore_sql})) AS clipped_z",
    )


def _prepare_features(leads_df: DataFrame) -> DataFrame:
    numeric_casts = {name: expr(f"double({name})") for name in NUMERIC_FEATURES}
    return leads_df.withColumns(numeric_casts).fillna(
        UNKNOWN_CATEGORY, CATEGORICAL_FEATURES
    )
