"""Helpers for repartitioning input and materialising intermediate results in corpus jobs."""

from pyspark.sql import DataFrame

from journeykit.operators.lookup import estimate_size_bytes
from journeykit.runtime import snapshot

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SMALL_INPUT_LIMIT_BYTES = 64 << 20
TARGET_PARTITION_BYTES = 512 << 10


def stage(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to shared storage and clean up the upstream shuffle files.

    Spark would otherwise keep them until its next garbage collection, so a multi-step job would
    need disk space for all of its steps at once.
    """
    conf = rows.sparkSession.conf
    original_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return snapshot(rows, codec=None)
    finally:
        if original_value != "true":
            conf.set(SHUFFLE_CLEANUP, original_value)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores.

    Small inputs often have a single row group, which would be read by just one task.
    """
    size = estimate_size_bytes(df)
    n_parts = min(
        size // TARGET_PARTITION_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_parts)
        if n_parts > 1 and size <= SMALL_INPUT_LIMIT_BYTES
        else df
    )
