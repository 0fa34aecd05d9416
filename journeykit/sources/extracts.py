"""Access to raw extracts by name, conformed to their declared schemas."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, struct

from journeykit.operators.lookup import Lookup
from journeykit.operators.ordering import add_file_row_numbers
from journeykit.runtime import run_concurrently, snapshot
from journeykit.sources.csv_files import read_csv
from journeykit.sources.files import exists
from journeykit.sources.schemas import (
    EXTRACT_SCHEMAS,
    HEADER_ALIASES,
    OPTIONAL_COLUMNS,
    require_columns,
)


class Extracts:
    """Lazily loaded extract DataFrames, accessed by name, e.g. ``extracts["crm_leads"]``."""

    def __init__(self, spark: SparkSession, read_extract: Callable[[str], DataFrame]):
        self.spark = spark
        self._open = cache(read_extract)

    @staticmethod
    def from_frames(spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Extracts":
        """Create extracts from existing DataFrames, such as catalog or JDBC tables."""

        def conform_to_schema(name: str) -> DataFrame:
            require_columns(name, frames[name].columns, _required_columns(name))
            return frames[name].to(EXTRACT_SCHEMAS[name])

        return Extracts(spark, conform_to_schema)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def verify(self, names: Iterable[str]) -> None:
        """Fail fast if an extract or a required column is missing."""
        run_concurrently(self.spark, *[partial(self._verify, name) for name in names])

    def _verify(self, name: str) -> None:
        self._open(name)

    def received_before(self, cutoff_date: date) -> "Extracts":
        """Filter the extracts to rows received before the start of ``cutoff_date``.

        Extracts without a ``received_at`` column are not filtered.
        """

        def filter_by_cutoff(name: str) -> DataFrame:
            df = self[name]
            if "received_at" not in df.columns:
                return df
            return df.filter(f"received_at < TIMESTAMP_NTZ '{cutoff_date}'")

        return Extracts(self.spark, filter_by_cutoff)


class ExtractFolder(Extracts):
    """Extracts in one directory as ``<name>.parquet`` or ``<name>.csv`` files or subdirectories.

    For ``one_record_per_line`` see :func:`~journeykit.sources.csv_files.read_csv`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, one_record_per_line: bool = False
    ):
        super().__init__(spark, self._read)
        self.folder = folder
        self.one_record_per_line = one_record_per_line

    def _locate(self, name: str) -> str:
        for path in (f"{self.folder}/{name}.parquet", f"{self.folder}/{name}.csv"):
            if exists(self.spark, path):
                return path
        raise FileNotFoundError(
            f"{self.folder} holds neither {name}.parquet nor {name}.csv"
        )

    def _verify(self, name: str) -> None:
        path = self._locate(name)
        if path.endswith(".parquet"):
            require_columns(
                path, self.spark.read.parquet(path).columns, _required_columns(name)
            )
        self._open(name)

    def _read(self, name: str) -> DataFrame:
        path = self._locate(name)
        target_schema = EXTRACT_SCHEMAS[name]
        if path.endswith(".parquet"):
            return self.spark.read.schema(target_schema).parquet(path)
        optional = ("record_no", *OPTIONAL_COLUMNS)
        aliases = HEADER_ALIASES.get(name)
        df = read_csv(
            self.spark, path, target_schema, optional, aliases, self.one_record_per_line
        )
        if "record_no" in target_schema.names and "record_no" not in df.columns:
            df = _add_record_numbers(df)
        # Jobs scan an extract several times, so materialize it to avoid reparsing the CSV.
        return snapshot(df.to(target_schema))


def _required_columns(name: str) -> list[str]:
    return [
        column
        for column in EXTRACT_SCHEMAS[name].names
        if column not in OPTIONAL_COLUMNS
    ]


def _add_record_numbers(df: DataFrame) -> DataFrame:
    """Add ``record_no`` in file order. Exact duplicates share their first occurrence's number."""
    numbered_df = add_file_row_numbers(df, "place").withColumn(
        "content", struct(*df.columns)
    )
    duplicates_df = snapshot(
        numbered_df.groupBy("content")
        .agg(expr("min(place) AS first_place"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    joined_df = Lookup.of(duplicates_df, "content").attach(numbered_df, "first_place")
    return joined_df.withColumn("record_no", coalesce("first_place", "place"))
