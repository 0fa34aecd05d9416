"""Joins for skewed data dominated by a few hot keys, such as a boilerplate page's fingerprint."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

HOT_KEY_THRESHOLD = 1_000
MAX_HOT_KEYS = 10_000


def skew_aware_join(rows: DataFrame, lookup: DataFrame, *key: str) -> DataFrame:
    """Inner-join ``rows`` to a narrow ``lookup`` table that has one row per ``key``.

    The lookup's ``count`` column holds the number of rows per key and is dropped from the result.
    Up to ``MAX_HOT_KEYS`` of the most frequent keys use a broadcast join, so their rows stay in
    their input partitions. The remaining keys use a shuffle join; each has at most
    ``HOT_KEY_THRESHOLD`` rows or ``1 / MAX_HOT_KEYS`` of all rows, whichever is larger. Both inputs
    are read twice, so materialise them first.
    """
    join_keys = list(key)
    hot_lookup = (
        lookup.filter(col("count") > HOT_KEY_THRESHOLD)
        .orderBy(desc("count"), *join_keys)
        .limit(MAX_HOT_KEYS)
    )
    cold_rows = rows.join(
        broadcast(hot_lookup.select(join_keys)), join_keys, "left_anti"
    )
    return (
        rows.join(broadcast(hot_lookup), join_keys)
        .unionByName(cold_rows.join(lookup, join_keys))
        .drop("count")
    )
