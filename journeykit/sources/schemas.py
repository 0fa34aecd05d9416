"""Declared schemas of the raw extracts. Types are never inferred from data."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
COMMISSION = DecimalType(10, 2)
COST = DecimalType(12, 2)
MONEY = DecimalType(18, 2)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return ``base`` with ``columns`` appended."""
    return StructType([*base, *schema(**columns)])


def only(base: StructType, *names: str) -> StructType:
    """Select the named fields from ``base``, in the order given."""
    return StructType([base[name] for name in names])


def drop_fields(base: StructType, *names: str) -> StructType:
    """Return ``base`` without the named fields."""
    return StructType([field for field in base if field.name not in names])


def require_columns(
    input_name: str, present: Iterable[str], required: Iterable[str]
) -> None:
    """Raise :class:`MissingColumnsError` listing all required columns that are not present."""
    present = set(present)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks the columns: {', '.join(missing)}"
        )


EXTRACT_SCHEMAS = {
    "crm_leads": schema(
        record_no=LONG,
        prospect_id=TEXT,
        lead_number=LONG,
        lead_created_date=TEXT,
        utm_source=TEXT,
        utm_medium=TEXT,
        utm_campaign=TEXT,
        max_stage_reached=INT,
        enrollment_date=TEXT,
        commission_inr=COMMISSION,
        received_at=TIMESTAMP,
    ),
    "lead_profiles": schema(
        record_no=LONG,
        prospect_id=TEXT,
        lead_number=LONG,
        lead_origin=TEXT,
        lead_source=TEXT,
        converted=INT,
        total_visits=LONG,
        total_time_spent_on_website=LONG,
        page_views_per_visit=DOUBLE,
        last_activity=TEXT,
        specialization=TEXT,
        current_occupation=TEXT,
        city=TEXT,
    ),
    "touchpoints": schema(
        record_no=LONG,
        prospect_id=TEXT,
        touch_seq=INT,
        touch_date=TEXT,
        utm_source=TEXT,
        utm_medium=TEXT,
        utm_campaign=TEXT,
        received_at=TIMESTAMP,
    ),
    "ad_spend": schema(
        record_no=LONG,
        spend_date=TEXT,
        campaign_id=TEXT,
        platform=TEXT,
        impressions=LONG,
        ad_clicks=LONG,
        cost_inr=COST,
        received_at=TIMESTAMP,
    ),
    "campaign_master": schema(
        record_no=LONG,
        campaign_id=TEXT,
        campaign_name=TEXT,
        platform=TEXT,
        objective=TEXT,
        start_date=TEXT,
        end_date=TEXT,
    ),
    "campaign_plans": schema(
        record_no=LONG,
        campaign_id=TEXT,
        campaign_name=TEXT,
        platform=TEXT,
        objective=TEXT,
        start_offset_days=INT,
        end_offset_days=INT,
        cpc_inr=DOUBLE,
        ctr=DOUBLE,
        ident_rate=DOUBLE,
    ),
    "stored_campaigns": schema(
        campaign_key=LONG,
        campaign_id=TEXT,
        campaign_name=TEXT,
        channel_name=TEXT,
        objective=TEXT,
        start_date=DATE,
        end_date=DATE,
    ),
    "lead_file_lines": schema(
        record_no=LONG, file_name=TEXT, line_no=LONG, line_text=TEXT
    ),
    "channel_map": schema(
        record_no=LONG,
        source_raw=TEXT,
        channel_name=TEXT,
        channel_group=TEXT,
        utm_medium=TEXT,
        is_paid=INT,
    ),
    "commission_rates": schema(
        record_no=LONG, specialization=TEXT, list_commission_inr=COMMISSION
    ),
}

# Columns that an extract may omit; they are then read as null.
OPTIONAL_COLUMNS = (
    "received_at",
    "lead_origin",
    "total_visits",
    "page_views_per_visit",
    "last_activity",
    "current_occupation",
    "city",
)

# The columns expected to uniquely identify a row of each extract.
NATURAL_KEYS = {
    "crm_leads": ("prospect_id",),
    "lead_profiles": ("prospect_id",),
    "touchpoints": ("prospect_id", "touch_seq"),
    "ad_spend": ("campaign_id", "spend_date"),
    "campaign_master": ("campaign_id",),
    "channel_map": ("source_raw",),
}

# Maps lead file header names to lead_profiles columns.
LEAD_FILE_HEADERS = {
    "Prospect ID": "prospect_id",
    "Lead Number": "lead_number",
    "Lead Origin": "lead_origin",
    "Lead Source": "lead_source",
    "Converted": "converted",
    "TotalVisits": "total_visits",
    "Total Time Spent on Website": "total_time_spent_on_website",
    "Page Views Per Visit": "page_views_per_visit",
    "Last Activity": "last_activity",
    "Specialization": "specialization",
    "What is your current occupation": "current_occupation",
    "City": "city",
}

# Maps alternative CSV header names to column names, per extract.
HEADER_ALIASES = {
    "lead_profiles": LEAD_FILE_HEADERS,
    "ad_spend": {"date": "spend_date", "clicks": "ad_clicks"},
}
