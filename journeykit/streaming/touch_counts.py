"""Streaming touch counts per campaign tag and day."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from journeykit.functions.text import campaign_tag
from journeykit.operators.dedupe import drop_copies
from journeykit.runtime import run_concurrently
from journeykit.sources.keyed_tables import DEFAULT_BUCKETS, KeyedTable
from journeykit.sources.schemas import DATE, LONG, TEXT, schema
from journeykit.streaming.job import StreamJob
from journeykit.warehouse.facts import with_touch_date
from journeykit.warehouse.star import ExtractStar

# A touch is late if it is received more than this many calendar days after its event date.
GRACE_DAYS = 1

_COUNTS_SCHEMA = schema(
    campaign_tag=TEXT, touch_day=DATE, touches=LONG, late_touches=LONG
)
_SEEN_RECORDS_SCHEMA = schema(record_no=LONG)


class CampaignTouchCounts(StreamJob):
    """Counts each touch record with a valid date exactly once, even if it is redelivered."""

    inputs = ("touchpoints",)

    def __init__(self, static: ExtractStar, path: str, buckets: int = DEFAULT_BUCKETS):
        super().__init__(static, path)
        keyed_table = partial(KeyedTable, self.spark, buckets=buckets)
        self.counts = keyed_table(
            f"{path}/counts", _COUNTS_SCHEMA, _merge_counts, ["touch_day"]
        )
        self.counted = keyed_table(
            f"{path}/counted", _SEEN_RECORDS_SCHEMA, drop_copies, ["record_no"]
        )

    def apply(self, batch: Mapping[str, DataFrame], batch_no: int) -> None:
        is_late = f"datediff(date(received_at), touch_day) > {GRACE_DAYS}"
        touches = (
            with_touch_date(batch["touchpoints"], self.static.calendar)
            .filter("touch_day IS NOT NULL")
            .select(
                "record_no",
                campaign_tag("utm_campaign").alias("campaign_tag"),
                "touch_day",
                expr(f"if({is_late}, 1, 0) AS late_touches"),
            )
        )
        redelivered = self.counted.read(
            batch_no - 1, matching=touches.select("record_no")
        )
        new_touches = touches.distinct().join(redelivered, "record_no", "left_anti")
        run_concurrently(
            self.spark,
            lambda: self.counts.upsert(
                new_touches.withColumn("touches", lit(1)), batch_no
            ),
            lambda: self.counted.upsert(touches, batch_no),
        )

    def read(self) -> DataFrame:
        return self.counts.read()


def _merge_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("campaign_tag", "touch_day").agg(
        expr("sum(touches) AS touches"), expr("sum(late_touches) AS late_touches")
    )
