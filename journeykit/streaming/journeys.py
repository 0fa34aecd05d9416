"""Streaming journey state: per-channel touch aggregates (legs) and a summary of each journey."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, inline, lit, struct, when
from pyspark.sql.types import ArrayType

from journeykit.attribution.credit import lead_channel_aggregates
from journeykit.operators.dedupe import keep_last
from journeykit.operators.segments import SEGMENT_KEY, with_segment
from journeykit.runtime import run_concurrently
from journeykit.sources.keyed_tables import DEFAULT_BUCKETS, KeyedTable
from journeykit.sources.schemas import DATE, INT, LONG, TEXT, schema
from journeykit.streaming.first_records import FirstRecordTable
from journeykit.streaming.job import StreamJob
from journeykit.warehouse import facts
from journeykit.warehouse.star import ExtractStar

_TOUCH_SCHEMA = schema(
    prospect_id=TEXT,
    segment=INT,
    touch_seq=INT,
    record_no=LONG,
    touch_day=DATE,
    channel_name=TEXT,
)
_LEG_SCHEMA = schema(
    channel_name=TEXT,
    touches=LONG,
    first_seq=INT,
    last_seq=INT,
    earliest_day=DATE,
    latest_day=DATE,
)
_SEGMENT_SCHEMA = schema(
    prospect_id=TEXT, segment=INT, legs=ArrayType(_LEG_SCHEMA), batch_no=LONG
)
_SUMMARY_SCHEMA = schema(
    prospect_id=TEXT,
    total_touches=LONG,
    paid_touches=LONG,
    first_channel=TEXT,
    last_channel=TEXT,
    earliest_day=DATE,
    latest_day=DATE,
    batch_no=LONG,
)


class JourneyLegs:
    """Maintains every journey's touches and their aggregates per segment and channel.

    A superseded touch may have been the first, last or earliest, and min/max aggregates cannot be
    retracted. Each batch therefore recomputes the affected segments from their stored touches.
    Other segments are not reshuffled, however long the journey grows.
    """

    def __init__(self, static: ExtractStar, path: str, buckets: int):
        self._static = static
        self._spark = static.extracts.spark
        self.touches = FirstRecordTable(
            self._spark,
            f"{path}/touches",
            _TOUCH_SCHEMA,
            facts.TOUCH_KEY,
            buckets,
            SEGMENT_KEY,
        )
        keep_latest = partial(keep_last, key=SEGMENT_KEY, order="batch_no")
        self.segments = KeyedTable(
            self._spark,
            f"{path}/segments",
            _SEGMENT_SCHEMA,
            keep_latest,
            facts.LEAD_KEY,
            buckets,
        )

    def apply(self, touchpoints: DataFrame, batch_no: int) -> None:
        """Upsert a batch of raw touches and recompute the affected segments."""
        dated = facts.with_touch_date(with_segment(touchpoints), self._static.calendar)
        incoming = self._static.rules.with_channel(dated).select(*_TOUCH_SCHEMA.names)
        run_concurrently(
            self._spark,
            lambda: self.segments.upsert(self._restated(incoming, batch_no), batch_no),
            lambda: self.touches.upsert(incoming, batch_no),
        )

    def of(self, prospects: DataFrame, as_of: int) -> DataFrame:
        """Return the legs of ``prospects`` after batch ``as_of``, one per channel and segment."""
        return self.segments.read(as_of, matching=prospects).select(
            "prospect_id", inline("legs")
        )

    def _restated(self, incoming: DataFrame, batch_no: int) -> DataFrame:
        existing = self.touches.read(
            batch_no - 1, matching=incoming.select(*SEGMENT_KEY)
        )
        # Keep undated records until the last aggregation, so that a segment that loses its only
        # touch is rewritten as empty.
        return (
            facts.deduplicate_touches(existing.union(incoming))
            .groupBy(
                *SEGMENT_KEY, "channel_name", expr("touch_day IS NOT NULL AS is_dated")
            )
            .agg(
                *lead_channel_aggregates(),
                expr("min(touch_day) AS earliest_day"),
                expr("max(touch_day) AS latest_day"),
            )
            .groupBy(*SEGMENT_KEY)
            .agg(
                collect_list(when(col("is_dated"), struct(*_LEG_SCHEMA.names))).alias(
                    "legs"
                )
            )
            .withColumn("batch_no", lit(batch_no))
        )


class JourneyState(StreamJob):
    """Maintains a summary of every prospect's touches, even if the prospect is not yet a lead."""

    inputs = ("touchpoints",)

    def __init__(self, static: ExtractStar, path: str, buckets: int = DEFAULT_BUCKETS):
        super().__init__(static, path)
        self.legs = JourneyLegs(static, path, buckets)
        keep_latest = partial(keep_last, key=facts.LEAD_KEY, order="batch_no")
        self.summaries = KeyedTable(
            self.spark,
            f"{path}/summaries",
            _SUMMARY_SCHEMA,
            keep_latest,
            facts.LEAD_KEY,
            buckets,
        )

    def apply(self, batch: Mapping[str, DataFrame], batch_no: int) -> None:
        self.legs.apply(batch["touchpoints"], batch_no)
        prospects = (
            batch["touchpoints"].select("prospect_id").filter("prospect_id IS NOT NULL")
        )
        legs = self.static.channels.attach(self.legs.of(prospects, batch_no), "is_paid")
        # Union in the prospect IDs so a prospect with no touches left gets a zero-count summary.
        summaries = (
            legs.unionByName(prospects, allowMissingColumns=True)
            .groupBy("prospect_id")
            .agg(
                expr("coalesce(sum(touches), 0) AS total_touches"),
                expr("coalesce(sum(touches * is_paid), 0) AS paid_touches"),
                expr("min_by(channel_name, first_seq) AS first_channel"),
                expr("max_by(channel_name, last_seq) AS last_channel"),
                expr("min(earliest_day) AS earliest_day"),
                expr("max(latest_day) AS latest_day"),
            )
        )
        self.summaries.upsert(summaries.withColumn("batch_no", lit(batch_no)), batch_no)

    def read(self) -> DataFrame:
        return self.summaries.read().filter("total_touches > 0").drop("batch_no")
