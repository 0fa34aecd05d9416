"""Lookup joins and semi joins that only broadcast tables known to be small."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
SALT_BUCKETS = 16
FILTER_WORDS = 1 << 20

# The size of a column-pruned scan is only an estimate, so leave a wide safety margin.
FEW_KEYS_BYTES = BROADCAST_LIMIT_BYTES // 8


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate without running a job. For a file scan, this is the file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per ``key`` and a stored size of at most ``max_bytes``."""

    rows: DataFrame
    key: tuple[str, ...]
    max_bytes: int

    @classmethod
    def of(
        cls, rows: DataFrame, *key: str, bounded_by: DataFrame | None = None
    ) -> "Lookup":
        """Create a lookup sized from ``rows`` or, if given, their source file scan ``bounded_by``."""
        return cls(
            rows, key, estimate_size_bytes(rows if bounded_by is None else bounded_by)
        )

    def attach(
        self, facts_df: DataFrame, *columns: str, how: str = "left"
    ) -> DataFrame:
        """Join this table's ``columns`` (names or SQL expressions) to ``facts_df`` on the key.

        Tables within the broadcast limit are broadcast. Larger tables use a salted join to spread
        hot keys across tasks. Both sides are then read directly from a shuffle, so adaptive query
        execution can split any remaining skewed partitions.
        """
        lookup_df = self.rows.selectExpr(*self.key, *columns)
        if self.max_bytes <= BROADCAST_LIMIT_BYTES:
            return facts_df.join(broadcast(lookup_df), list(self.key), how)
        salted_df = facts_df.withColumn("_salt", spark_partition_id() % SALT_BUCKETS)
        replicated_df = lookup_df.withColumn(
            "_salt", expr(f"explode(sequence(0, {SALT_BUCKETS - 1}))")
        )
        return salted_df.join(replicated_df, [*self.key, "_salt"], how).drop("_salt")


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``rows`` to ``keys_df`` on all columns of ``keys_df``."""
    distinct_keys_df = keys_df.distinct()
    if estimate_size_bytes(keys_df) <= FEW_KEYS_BYTES:
        distinct_keys_df = broadcast(distinct_keys_df)
    return rows.join(distinct_keys_df, keys_df.columns, "left_semi").select(
        *rows.columns
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, always: str = "false"
) -> DataFrame:
    """Return ``rows`` that match ``keys_df`` or satisfy ``always``, allowing false positives.

    ``rows`` is never shuffled, regardless of the key count: the keys are broadcast as a Bloom
    filter of bounded size, where each key sets three bits in one word. A false-positive key
    keeps all of its rows.
    """
    hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_exprs = (
        f"pmod({hash_sql}, {FILTER_WORDS}) AS _word",
        f"{' | '.join(bit_exprs)} AS _bits",
    )
    bloom_df = (
        keys_df.selectExpr(*bloom_exprs)
        .groupBy("_word")
        .agg(expr("bit_or(_bits) AS _set"))
    )
    joined_df = rows.selectExpr("*", *bloom_exprs).join(
        broadcast(bloom_df), "_word", "left"
    )
    return joined_df.filter(f"(_set & _bits) = _bits OR {always}").select(*rows.columns)
