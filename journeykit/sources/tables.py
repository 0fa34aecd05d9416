"""Versioned tables with atomic overwrites and appends on plain file storage.

Every write goes to a new version folder under the table's path and is committed only once Spark
writes its ``_SUCCESS`` marker. Readers never see a partial write, a job can read the table it is
overwriting, and nothing is ever deleted. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StructType

from journeykit.sources.files import glob_descending
from journeykit.sources.schemas import DATE, extend_schema

MONTH_COLUMN = "month_start_date"

# Spark's default codec only compresses repeated sequences, so IDs and other random text don't shrink.
COMPACT_CODEC = "zstd"

_FULL, _ADDED = "full", "added"


class _TableWrite(NamedTuple):
    version: int
    kind: str
    folder: str


class Table:
    """A versioned Parquet table made up of its latest full write and any later appends."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema.toNullable()
        self.partition_by = partition_by

    @classmethod
    def store(cls, df: DataFrame, path: str) -> DataFrame:
        """Overwrite the table at ``path`` with ``df`` and read it back."""
        table = cls(df.sparkSession, path, df.schema)
        table.replace(df)
        return table.read()

    @property
    def version(self) -> int:
        """The latest committed version, or 0 before the first write."""
        return next((commit.version for commit in self._writes()), 0)

    def folders(self, as_of: int | None = None) -> list[str]:
        """List the folders that make up the table at version ``as_of`` (default: latest)."""
        folders = []
        for commit in self._writes():
            if as_of is None or commit.version <= as_of:
                folders.append(commit.folder)
                if commit.kind == _FULL:
                    break
        return folders

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read version ``as_of`` (default: latest). A table that was never written is empty."""
        folders = self.folders(as_of)
        reader = self._configure(self.spark.read.schema(self.schema))
        if not folders:
            # limit(0) marks the relation as empty, so the optimizer prunes its joins and unions.
            return reader.load([]).limit(0)
        # Partition discovery supports only one root folder at a time.
        scans = map(reader.load, folders if self.partition_by else [folders])
        return reduce(DataFrame.union, scans)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``. See :meth:`append` for ``version``."""
        self._write(df, _FULL, version)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df``. Pass ``version`` for idempotent retries: repeating the latest is a no-op."""
        self._write(df, _ADDED, version)

    def _write(self, df: DataFrame, kind: str, version: int | None) -> None:
        latest = self.version
        if version == latest:
            return
        if version is not None and version < latest:
            raise ValueError(
                f"Cannot write version {version} of {self.path}: it is at {latest}."
            )
        # The random suffix stops a retry from colliding with a killed attempt's partial output.
        folder = (
            f"{self.path}/v{version or latest + 1:09d}-{kind}-{uuid.uuid4().hex[:8]}"
        )
        writer = self._configure(df.select(*self.schema.names).to(self.schema).write)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            folder
        )

    def _writes(self) -> Iterator[_TableWrite]:
        for marker in glob_descending(self.spark, f"{self.path}/v[0-9]*-*-*/_SUCCESS"):
            folder = marker.removesuffix("/_SUCCESS")
            version, kind, _ = folder.rpartition("/v")[2].split("-")
            yield _TableWrite(int(version), kind, folder)

    def _configure(self, reader_or_writer: DataFrameReader | DataFrameWriter):
        return reader_or_writer.format("parquet").option("compression", COMPACT_CODEC)


class JsonTable(Table):
    """A table stored as JSON Lines, for logs that should be human-readable."""

    def _configure(self, reader_or_writer: DataFrameReader | DataFrameWriter):
        return reader_or_writer.format("json")


class MonthlyTable(Table):
    """A table partitioned by month on the date column named by ``day``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, day: str):
        super().__init__(
            spark, path, extend_schema(schema, **{MONTH_COLUMN: DATE}), [MONTH_COLUMN]
        )
        self.day = day

    def read(self, as_of: int | None = None) -> DataFrame:
        return super().read(as_of).drop(MONTH_COLUMN)

    def between(self, start: date, end: date, as_of: int | None = None) -> DataFrame:
        """Read an inclusive date range with partition pruning, keeping the month column."""
        pruned = (
            super()
            .read(as_of)
            .filter(col(MONTH_COLUMN).between(start.replace(day=1), end))
        )
        return pruned.filter(col(self.day).between(start, end))

    def _write(self, df: DataFrame, kind: str, version: int | None) -> None:
        super()._write(
            df.withColumn(MONTH_COLUMN, trunc(self.day, "month")), kind, version
        )
