"""Builders for small synthetic extracts. Rows specify only the columns relevant to a test."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from journeykit.sources.schemas import EXTRACT_SCHEMAS


def make_rule(source, channel, group="Paid", paid=1, **more) -> dict:
    return dict(
        source_raw=source,
        channel_name=channel,
        channel_group=group,
        is_paid=paid,
        **more,
    )


RULES = [
    make_rule("Search", "Search"),
    make_rule("social", "Social"),
    make_rule("mail", "Mail", "Owned", 0),
    make_rule("other", "Other", "Other", 0),
]


def make_lead(prospect, source="search", stage=1, created="2026-01-05", **more) -> dict:
    return {
        "prospect_id": prospect,
        "utm_source": source,
        "max_stage_reached": stage,
        "lead_created_date": created,
        **more,
    }


def enrolled(prospect, commission="100", on="2026-01-20", **more) -> dict:
    return make_lead(
        prospect,
        stage=5,
        enrollment_date=on,
        commission_inr=Decimal(commission),
        **more,
    )


def make_touch(prospect, seq, source="search", day="2026-01-05", **more) -> dict:
    return dict(
        prospect_id=prospect, touch_seq=seq, utm_source=source, touch_date=day, **more
    )


def make_journey(prospect, *sources) -> list[dict]:
    return [
        make_touch(prospect, seq, source) for seq, source in enumerate(sources, start=1)
    ]


def campaign(campaign_id, platform="Search", name="A campaign", **more) -> dict:
    return dict(campaign_id=campaign_id, platform=platform, campaign_name=name, **more)


def spend(
    campaign_id, cost, day="2026-01-05", impressions=100, clicks=10, **more
) -> dict:
    return {
        "campaign_id": campaign_id,
        "cost_inr": None if cost is None else Decimal(cost),
        "spend_date": day,
        "impressions": impressions,
        "ad_clicks": clicks,
        **more,
    }


def with_record_metadata(rows: list[dict]) -> list[dict]:
    """Add a sequential ``record_no`` and a default ``received_at`` to rows that lack them."""
    received_at = datetime(2026, 1, 6)
    return [
        {"record_no": i, "received_at": received_at, **row}
        for i, row in enumerate(rows, 1)
    ]


def write_rows(path: Path, extract: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            with_record_metadata(rows), to_arrow_schema(EXTRACT_SCHEMAS[extract])
        ),
        path,
    )


def write_extracts(folder: Path, **rows: list[dict]) -> str:
    """Write all extracts to ``folder``. Unspecified extracts are written with no rows."""
    for name in EXTRACT_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, rows.get(name, []))
    return str(folder)


def collect_by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict of values (tuples for multiple columns) by ``key``, which must be unique."""
    collected = rows.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in collected
    }
    assert len(values_by_key) == len(collected), f"{key} is not unique"
    return values_by_key
