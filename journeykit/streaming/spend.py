"""Streaming upsert of ad spend, where restatements overwrite earlier values."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from journeykit.functions.numbers import round_money
from journeykit.operators.dedupe import drop_copies
from journeykit.runtime import run_concurrently
from journeykit.sources.keyed_tables import DEFAULT_BUCKETS, KeyedTable
from journeykit.sources.schemas import (
    COST,
    EXTRACT_SCHEMAS,
    INT,
    LONG,
    TEXT,
    extend_schema,
    schema,
)
from journeykit.streaming.job import StreamJob
from journeykit.warehouse import facts
from journeykit.warehouse.star import ExtractStar

# Structs compare field by field, so min and max are ordered by the leading record_no.
_MEASURES_SCHEMA = schema(record_no=LONG, impressions=LONG, clicks=LONG, spend_inr=COST)
_CAMPAIGN_DAY_SCHEMA = schema(
    date_key=INT, campaign_id=TEXT, original=_MEASURES_SCHEMA, latest=_MEASURES_SCHEMA
)
_REJECTED_SCHEMA = extend_schema(EXTRACT_SCHEMAS["ad_spend"], reason=TEXT)


class SpendUpsert(StreamJob):
    """Tracks the latest valid record per campaign and day, and its spend delta from the original."""

    inputs = ("ad_spend",)

    def __init__(self, static: ExtractStar, path: str, buckets: int = DEFAULT_BUCKETS):
        super().__init__(static, path)
        keyed_table = partial(KeyedTable, self.spark, buckets=buckets)
        self.days = keyed_table(
            f"{path}/campaign_days",
            _CAMPAIGN_DAY_SCHEMA,
            _merge_campaign_days,
            ["date_key"],
        )
        self.quarantine = keyed_table(
            f"{path}/quarantine", _REJECTED_SCHEMA, drop_copies, ["record_no"]
        )

    def apply(self, batch: Mapping[str, DataFrame], batch_no: int) -> None:
        static = self.static
        validated = facts.validate_spend(
            batch["ad_spend"], static.campaigns, static.calendar
        )
        measures = struct(*_MEASURES_SCHEMA.names)
        valid = facts.accepted(validated).withColumns(
            {"original": measures, "latest": measures}
        )
        run_concurrently(
            self.spark,
            lambda: self.days.upsert(valid, batch_no),
            lambda: self.quarantine.upsert(
                validated.filter("reason IS NOT NULL"), batch_no
            ),
        )

    def read(self) -> DataFrame:
        spend_delta = round_money("latest.spend_inr - original.spend_inr").alias(
            "restated_inr"
        )
        return self.days.read().select(
            "date_key", "campaign_id", "latest.*", spend_delta
        )


def _merge_campaign_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date_key", "campaign_id").agg(
        expr("min(original) AS original"), expr("max(latest) AS latest")
    )
