"""Spark session utilities: shared scratch storage, small local DataFrames and concurrency."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from tempfile import TemporaryDirectory
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from journeykit.sources.files import resolve_hadoop_path
from journeykit.sources.tables import COMPACT_CODEC

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_snapshot_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_snapshots: ContextVar[list[DataFrame]] = ContextVar("scoped_snapshots")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory that is accessible to all executors and survives executor loss.

    On a cluster, set it with ``spark.checkpoint.dir``. The setting is optional only in local mode,
    which falls back to a temporary directory that is deleted when Python exits.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="journeykit-", ignore_cleanup_errors=True)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared directory for checkpoints unless a checkpoint directory is already set.

    This lets ``checkpoint()`` and iterative ML algorithms truncate their lineage.
    """
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def snapshot(df: DataFrame, codec: str | None = COMPACT_CODEC) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and read it back.

    Unlike a cache, the result survives executor loss. Unlike a checkpoint, it supports column
    pruning and gives the optimizer accurate size statistics. If ``codec`` is None, the session's
    compression codec is used.
    """
    path = new_scratch_folder(df.sparkSession, "snapshot")
    df.write.parquet(path, compression=codec)
    snapshot_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _snapshot_folders[snapshot_df] = path
    _scoped_snapshots.get([]).append(snapshot_df)
    return snapshot_df


def release_snapshots(*snapshots: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`snapshot`, ignoring any others."""
    for snapshot_df in snapshots:
        if path := _snapshot_folders.pop(snapshot_df, None):
            hadoop_path, fs = resolve_hadoop_path(snapshot_df.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def releasing_snapshots() -> Iterator[None]:
    """On exit, release all snapshots made in the block, including via :func:`run_concurrently`."""
    token = _scoped_snapshots.set(snapshots := [])
    try:
        yield
    finally:
        _scoped_snapshots.reset(token)
        release_snapshots(*snapshots)


def run_with_snapshot_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Run ``build``, release its intermediate snapshots and return its result snapshot."""
    with releasing_snapshots():
        result_df = build()
        _scoped_snapshots.get().remove(result_df)
    _scoped_snapshots.get([]).append(result_df)
    return result_df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so short jobs do not leave executors idle.

    Returns results in input order. If an action fails, its exception is raised after all finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
