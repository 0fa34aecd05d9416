"""CSV extracts at stable paths, for consumption by external tools.

An extract is a directory of CSV files with headers, named ``part-000000.csv`` and so on. New data
is fully written to a staging directory, then renamed over these files. If there are fewer part
files than before, the leftover ones are truncated to their header. Part files are therefore never
deleted, and other files in the directory are not modified.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from journeykit.sources import files
from journeykit.sources.csv_files import CSV_OPTIONS


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging directory path under ``parent`` and delete it recursively on exit."""
    staging_dir = f"{parent}/_draft-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        hadoop_path, fs = files.resolve_hadoop_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


class CsvExtract:
    """A CSV extract that stores nulls as empty fields and empty strings as ``""``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema.toNullable()

    @classmethod
    def store(cls, df: DataFrame, path: str) -> DataFrame:
        """Overwrite the extract at ``path`` with ``df`` and read it back."""
        extract = cls(df.sparkSession, path, df.schema)
        with draft_folder(extract.spark, path) as staging_dir:
            write_csv(df, staging_dir)
            extract.take_over(staging_dir)
        return extract.read()

    def parts(self) -> list[str]:
        """Return the sorted paths of the extract's part files."""
        return sorted(
            files.glob_descending(self.spark, f"{self.path}/part-{'[0-9]' * 6}.csv")
        )

    def header(self) -> list[str]:
        """Return the column names from the first part file's header."""
        return files.read_first_line(self.spark, self._part(0)).split(",")

    def read(self) -> DataFrame:
        """Read all CSV files in the extract directory."""
        if not files.exists(self.spark, self._part(0)):
            raise FileNotFoundError(f"No extract has been written to {self.path}")
        # Empty fields always parse as null. Override nullValue so that a quoted "" does not.
        reader = self.spark.read.options(
            **CSV_OPTIONS, nullValue=uuid.uuid4().hex, mode="FAILFAST"
        )
        return reader.csv(self.path, self.schema, pathGlobFilter="*.csv")

    def take_over(self, staging_dir: str) -> None:
        """Replace the extract's contents with the staged CSV files, preserving their order.

        ``staging_dir`` must be on the same file system as the extract.
        """
        staged_parts = sorted(
            files.glob_descending(self.spark, f"{staging_dir}/part-*.csv"),
            key=_part_sort_key,
        )
        for index, part in enumerate(staged_parts):
            files.replace_file(self.spark, part, self._part(index))
        for stale_part in self.parts()[len(staged_parts) :]:
            files.write_line_atomic(self.spark, stale_part, ",".join(self.header()))

    def _part(self, index: int) -> str:
        return f"{self.path}/part-{index:06d}.csv"


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory in the CSV format used by extracts."""
    df.write.options(**CSV_OPTIONS).csv(output_dir)


def _part_sort_key(part: str) -> tuple[int, str]:
    return len(part), part
