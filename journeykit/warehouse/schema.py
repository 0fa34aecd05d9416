"""Table schemas and constraints for the stored star schema.

Fact tables hold both the surrogate and natural keys of their dimensions. Parquet compresses the
repeated values well, and reports can read names and dates without a join.
"""

from journeykit.operators.constraints import (
    CheckConstraint,
    TableColumns,
    KeyConstraint,
)
from journeykit.sources.schemas import (
    COMMISSION,
    COST,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    schema,
    drop_fields,
)
from journeykit.warehouse.seeds import ENROLLED_STAGE

DIMENSION_SCHEMAS = {
    "dim_date": schema(
        date_key=INT,
        full_date=DATE,
        day_name=TEXT,
        is_weekend=INT,
        week_start_date=DATE,
        month_start_date=DATE,
        month_num=INT,
        quarter_num=INT,
        year_num=INT,
    ),
    "dim_stage": schema(stage_key=INT, stage_name=TEXT),
    "dim_channel": schema(
        channel_key=LONG,
        channel_name=TEXT,
        channel_group=TEXT,
        is_paid=INT,
        first_source=TEXT,
    ),
    "dim_course": schema(course_key=LONG, specialization=TEXT),
    "dim_campaign": schema(
        campaign_key=LONG,
        campaign_id=TEXT,
        campaign_name=TEXT,
        channel_key=LONG,
        channel_name=TEXT,
        objective=TEXT,
        start_date=DATE,
        end_date=DATE,
    ),
}

FACT_SCHEMAS = {
    # One row per lead. Channel and campaign come from the touch that created the lead.
    "fact_leads": schema(
        lead_key=LONG,
        prospect_id=TEXT,
        record_no=LONG,
        lead_number=LONG,
        created_date_key=INT,
        created_day=DATE,
        source_channel_key=LONG,
        channel_name=TEXT,
        campaign_key=LONG,
        campaign_id=TEXT,
        course_key=LONG,
        specialization=TEXT,
        lead_origin=TEXT,
        current_occupation=TEXT,
        city=TEXT,
        last_activity=TEXT,
        total_visits=LONG,
        time_on_site_sec=LONG,
        page_views_per_visit=DOUBLE,
        max_stage_key=INT,
        converted_flag=INT,
        enrollment_date_key=INT,
        enrollment_day=DATE,
        commission_inr=COMMISSION,
    ),
    # One row per lead and touch sequence number.
    "fact_touchpoints": schema(
        touchpoint_key=LONG,
        lead_key=LONG,
        prospect_id=TEXT,
        touch_seq=INT,
        touch_date_key=INT,
        touch_day=DATE,
        channel_key=LONG,
        channel_name=TEXT,
        campaign_key=LONG,
        campaign_id=TEXT,
    ),
    # One row per campaign and day.
    "fact_spend": schema(
        date_key=INT,
        spend_day=DATE,
        campaign_key=LONG,
        campaign_id=TEXT,
        channel_name=TEXT,
        impressions=LONG,
        clicks=LONG,
        spend_inr=COST,
    ),
}

TABLE_SCHEMAS = DIMENSION_SCHEMAS | FACT_SCHEMAS

# For each fact table, the date column used for monthly partitioning and the monetary measure.
FACT_DATE_COLUMNS = {
    "fact_leads": "created_day",
    "fact_touchpoints": "touch_day",
    "fact_spend": "spend_day",
}
FACT_AMOUNTS = {
    "fact_leads": "commission_inr",
    "fact_touchpoints": "0",
    "fact_spend": "spend_inr",
}

# Lead and touch columns, excluding natural keys and foreign keys looked up from stored tables.
LEAD_COLUMNS = drop_fields(
    FACT_SCHEMAS["fact_leads"],
    "prospect_id",
    "source_channel_key",
    "campaign_key",
    "course_key",
).names
TOUCH_COLUMNS = drop_fields(
    FACT_SCHEMAS["fact_touchpoints"],
    "prospect_id",
    "touch_seq",
    "lead_key",
    "channel_key",
    "campaign_key",
).names

# The first key of each table is its primary key.
UNIQUE_KEYS = {
    "dim_date": [("date_key",), ("full_date",)],
    "dim_stage": [("stage_key",)],
    "dim_channel": [("channel_key",), ("channel_name",)],
    "dim_course": [("course_key",), ("specialization",)],
    "dim_campaign": [("campaign_key",), ("campaign_id",)],
    "fact_leads": [("lead_key",), ("prospect_id",)],
    "fact_touchpoints": [("touchpoint_key",), ("lead_key", "touch_seq")],
    "fact_spend": [("date_key", "campaign_key")],
}

# Per table, maps each foreign key column to the table whose primary key it references.
FOREIGN_KEYS = {
    "dim_campaign": {"channel_key": "dim_channel"},
    "fact_leads": {
        "created_date_key": "dim_date",
        "enrollment_date_key": "dim_date",
        "source_channel_key": "dim_channel",
        "campaign_key": "dim_campaign",
        "course_key": "dim_course",
        "max_stage_key": "dim_stage",
    },
    "fact_touchpoints": {
        "lead_key": "fact_leads",
        "touch_date_key": "dim_date",
        "channel_key": "dim_channel",
        "campaign_key": "dim_campaign",
    },
    "fact_spend": {"date_key": "dim_date", "campaign_key": "dim_campaign"},
}

# All other columns are NOT NULL.
NULLABLE_COLUMNS = {
    "dim_channel": {"first_source"},
    "dim_campaign": {"objective", "start_date", "end_date"},
    "fact_leads": {
        "lead_number",
        "campaign_key",
        "campaign_id",
        "lead_origin",
        "current_occupation",
        "city",
        "last_activity",
        "total_visits",
        "page_views_per_visit",
        "enrollment_date_key",
        "enrollment_day",
        "commission_inr",
    },
    "fact_touchpoints": {"campaign_key", "campaign_id"},
}


def _get_referencing_columns(parent_table: str) -> tuple[TableColumns, ...]:
    return tuple(
        TableColumns(table, (column,))
        for table, foreign_keys in FOREIGN_KEYS.items()
        for column in foreign_keys
        if foreign_keys[column] == parent_table
    )


def _build_not_null_check(table: str) -> CheckConstraint:
    required = [
        name
        for name in TABLE_SCHEMAS[table].names
        if name not in NULLABLE_COLUMNS.get(table, ())
    ]
    return CheckConstraint(
        table, "required columns", " AND ".join(f"{c} IS NOT NULL" for c in required)
    )


KEY_CONSTRAINTS = [
    KeyConstraint(
        TableColumns(table, columns),
        _get_referencing_columns(table) if columns == keys[0] else (),
    )
    for table, keys in UNIQUE_KEYS.items()
    for columns in keys
]

CHECK_CONSTRAINTS = [
    *map(_build_not_null_check, TABLE_SCHEMAS),
    CheckConstraint("dim_date", "weekend flag", "is_weekend IN (0, 1)"),
    CheckConstraint("dim_channel", "paid flag", "is_paid IN (0, 1)"),
    CheckConstraint(
        "fact_leads",
        "converted",
        f"converted_flag = int(max_stage_key = {ENROLLED_STAGE})",
    ),
    CheckConstraint(
        "fact_leads",
        "enrollment day",
        "converted_flag = int(enrollment_date_key IS NOT NULL)",
    ),
    CheckConstraint(
        "fact_leads", "commission", "converted_flag = int(commission_inr IS NOT NULL)"
    ),
    CheckConstraint(
        "fact_spend",
        "no negative measure",
        "least(impressions, clicks, spend_inr) >= 0",
    ),
    CheckConstraint("fact_spend", "clicks within impressions", "clicks <= impressions"),
]
