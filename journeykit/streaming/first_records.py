"""Streaming deduplication that keeps the lowest ``record_no`` per key, matching the batch load."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from journeykit.sources.keyed_tables import KeyedTable
from journeykit.warehouse.facts import first_records


class FirstRecordTable(KeyedTable):
    """A keyed table that keeps the lowest ``record_no`` per key, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: tuple[str, ...],
        buckets: int,
        bucket_by: Sequence[str] | None = None,
    ):
        deduplicate = partial(first_records, key=key)
        super().__init__(spark, path, schema, deduplicate, bucket_by or key, buckets)
        self.key = key

    def rivals(self, batch: DataFrame, batch_no: int) -> DataFrame:
        """Return the existing records for the keys in ``batch``, as of the previous batch."""
        return self.read(batch_no - 1, matching=batch.select(*self.key))

    def changes(self, batch: DataFrame, batch_no: int) -> DataFrame:
        """Return the before (``sign`` -1) and after (``sign`` 1) records for each key in ``batch``.

        To update a stored total incrementally, add ``sum(sign * value)`` over these rows.
        """
        existing = self.rivals(batch, batch_no).withColumn(
            "sign", expr("explode(array(-1, 1))")
        )
        incoming = batch.select(*self.schema.names, lit(1).alias("sign"))
        return first_records(existing.union(incoming), (*self.key, "sign"))
