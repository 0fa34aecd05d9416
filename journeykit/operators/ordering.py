"""Distributed row numbers and running aggregates for windows too large for one task.

Spark processes each window partition in a single task. These operators instead range-partition
the data, compute within each partition (``_slice``), and propagate a one-row summary to later
partitions. The partition count equals the shuffle partition count, regardless of the row count.

Partitions are snapshotted before being read twice because recomputing them is non-deterministic:
range bounds are sampled, and file splits depend on the number of executors at the time.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from journeykit.operators.lookup import Lookup
from journeykit.runtime import create_local_df, snapshot

SortOrder = Sequence[Column | str]


def add_row_numbers(
    df: DataFrame, order: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with 1-based row numbers, and its row count. ``order`` must have no ties."""
    numbered_df, group_counts = add_row_numbers_by_group(df, [], order, output_col)
    return numbered_df, group_counts[()]


def add_row_numbers_by_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, output_col: str
) -> tuple[DataFrame, Counter]:
    """Like :func:`add_row_numbers`, but number and count rows within each of a few large groups."""
    sorted_df = _with_partition_id(df.orderBy(*group_cols, *order))
    numbered_df, group_counts = _number_partitioned_rows(
        sorted_df, group_cols, output_col
    )
    return numbered_df.select(*df.columns, output_col), group_counts


def add_file_row_numbers(
    scan_df: DataFrame, output_col: str, per_file: bool = False
) -> DataFrame:
    """Add ``file_name`` and 1-based row numbers in storage order to a file scan.

    Numbering continues across files in file name order, or restarts in each if ``per_file`` is set.
    """
    split_cols = {"file_name": input_file_name(), "_split": input_file_block_start()}
    snapshot_df = snapshot(
        scan_df.withColumns({**split_cols, "_id": monotonically_increasing_id()})
    )
    # These stats have one row per file split, so keep them distributed instead of collecting them.
    stats_df = snapshot_df.groupBy(*split_cols).agg(
        F.min("_id").alias("first"), count("*").alias("size")
    )
    stats_df = stats_df.withColumn("group", col("file_name") if per_file else lit(""))
    cumulative_df = with_preceding_aggregates(
        stats_df, "group", list(split_cols), earlier=(F.sum, "size")
    )
    offsets_df = snapshot(
        cumulative_df.selectExpr(
            *split_cols, "coalesce(earlier, 0) + 1 - first AS _shift"
        )
    )
    joined_df = Lookup.of(offsets_df, *split_cols).attach(
        snapshot_df, "_shift", how="inner"
    )
    return joined_df.select(
        *scan_df.columns, "file_name", expr("_id + _shift").alias(output_col)
    )


def with_preceding_aggregates(
    df: DataFrame,
    group_col: str,
    order: SortOrder,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group (null for the first row).

    Specify each aggregate as ``name=(F.sum, column)`` or ``name=(F.max, column)``. ``group_col``
    must not contain nulls, and ``order`` must have no ties within a group. Groups can be any size.
    """
    partitioned_df = snapshot(
        _with_partition_id(df.repartitionByRange(group_col, *order))
    )
    frame = (Window.unboundedPreceding, -1)

    # Only a partition's last group can span into the next, leaving at most two rows per partition.
    last_groups_df = (
        partitioned_df.groupBy("_slice")
        .agg(F.max(group_col).alias(group_col))
        .select(group_col)
    )
    partial_aggs_df = (
        partitioned_df.join(broadcast(last_groups_df), group_col, "left_semi")
        .groupBy(group_col, "_slice")
        .agg(
            *[
                agg_func(column).alias(name)
                for name, (agg_func, column) in aggregates.items()
            ]
        )
    )
    cross_partition_window = (
        Window.partitionBy(group_col).orderBy("_slice").rowsBetween(*frame)
    )
    prefix_aggs = struct(
        *[
            agg_func(name).over(cross_partition_window).alias(name)
            for name, (agg_func, _) in aggregates.items()
        ]
    )
    prefix_aggs_df = partial_aggs_df.select(
        group_col, "_slice", prefix_aggs.alias("_carried")
    )

    local_window = (
        Window.partitionBy(group_col, "_slice").orderBy(*order).rowsBetween(*frame)
    )
    combined_aggs = {
        name: _COMBINE_FUNCTIONS[agg_func](
            col("_carried")[name], agg_func(column).over(local_window)
        )
        for name, (agg_func, column) in aggregates.items()
    }
    return (
        partitioned_df.join(broadcast(prefix_aggs_df), [group_col, "_slice"], "left")
        .withColumns(combined_aggs)
        .drop("_slice", "_carried")
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


_COMBINE_FUNCTIONS = {F.sum: _null_safe_add, F.max: greatest}


def _with_partition_id(df: DataFrame) -> DataFrame:
    return df.withColumn("_slice", spark_partition_id())


def _number_partitioned_rows(
    partitioned_df: DataFrame, group_cols: Sequence[str], output_col: str
) -> tuple[DataFrame, Counter]:
    """Number each group's rows, which must be sorted and contiguous within each partition."""
    snapshot_df = snapshot(
        partitioned_df.withColumn("_id", monotonically_increasing_id())
    )
    key_cols = [*group_cols, "_slice"]
    stats_df = snapshot_df.groupBy(*key_cols).agg(
        expr("min(_id) AS _shift"), expr("count(*) AS size")
    )
    offsets, group_counts = [], Counter()
    for *key_values, first_id, row_count in sorted(stats_df.collect()):
        group_key = tuple(key_values[: len(group_cols)])
        offsets.append((*key_values, group_counts[group_key] + 1 - first_id))
        group_counts[group_key] += row_count
    offsets_df = create_local_df(
        partitioned_df.sparkSession, offsets, stats_df.schema[:-1]
    )
    numbered_df = snapshot_df.join(broadcast(offsets_df), key_cols).withColumn(
        output_col, expr("_id + _shift")
    )
    return numbered_df, group_counts
