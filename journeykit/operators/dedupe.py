"""Deterministic deduplication by full row or by key.

Every extract numbers its records in ``record_no``; rows with the same number are exact duplicates.
All of these operators reduce a hot key to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, expr, row_number

RECORD_NO = "record_no"


def drop_copies(rows: DataFrame) -> DataFrame:
    """Remove exact duplicate rows."""
    return rows.distinct()


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return one row per record, with its occurrence count in ``copies``."""
    agg_exprs = [
        expr(f"any_value(`{name}`) AS `{name}`")
        for name in rows.columns
        if name != RECORD_NO
    ]
    return rows.groupBy(RECORD_NO).agg(*agg_exprs, expr("count(*) AS copies"))


def keep_first(
    rows: DataFrame, key: Sequence[str], *extra: Column, order: str = RECORD_NO
) -> DataFrame:
    """Return the row with the lowest ``order`` per key, plus any ``extra`` per-key aggregates."""
    return _deduplicate_by_key("min", rows, key, order, extra)


def keep_first_wide(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate text-heavy rows like :func:`keep_first`, without per-column aggregation buffers."""
    # Spark pushes the rank limit down to each task, ahead of the shuffle.
    row_num = row_number().over(
        Window.partitionBy(*key).orderBy(asc_nulls_last(RECORD_NO))
    )
    return rows.withColumn("_nth", row_num).filter("_nth = 1").drop("_nth")


def keep_last(
    rows: DataFrame, key: Sequence[str], *extra: Column, order: str = RECORD_NO
) -> DataFrame:
    """Return the row with the highest ``order`` per key, plus any ``extra`` per-key aggregates."""
    return _deduplicate_by_key("max", rows, key, order, extra)


def _deduplicate_by_key(
    min_or_max: str,
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    extra: Sequence[Column],
) -> DataFrame:
    # Aggregate each column separately, not as one struct, so column pruning reaches the scan.
    # Values cannot mix across rows, because rows with the same key and order are exact duplicates.
    agg_exprs = [
        expr(f"{min_or_max}_by(`{name}`, `{order}`) AS `{name}`")
        for name in rows.columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*agg_exprs, *extra)
