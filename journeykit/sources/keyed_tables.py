"""Tables with one row per key that support upserts, partitioned by a hash bucket of the key."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from journeykit.operators.lookup import semi_join
from journeykit.sources.files import glob_descending
from journeykit.sources.schemas import INT, TEXT, extend_schema
from journeykit.sources.tables import Table

DEFAULT_BUCKETS = 8

# Each task writes one file per bucket. A second shuffle only pays off above this many buckets.
FILES_PER_TASK = 16


class KeyedTable:
    """A Parquet table where each batch reads and writes only the buckets containing its keys.

    ``merge`` reduces rows to one per key, for example by keeping the latest or by summing.
    ``bucket_by`` is the key or a subset of its columns. The table is merge-on-read: an upsert
    appends its own merged rows to their buckets, and compacts any affected bucket that already
    has ``max_folders`` folders.

    The number of ``buckets`` cannot be changed later. Aim for at most 1 GB per bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        bucket_by: Sequence[str],
        buckets: int = DEFAULT_BUCKETS,
        max_folders: int = 32,
    ):
        self.spark = spark
        self.schema = schema.toNullable()
        self.max_folders = max_folders
        self._merge = merge
        self._buckets = buckets
        self._bucket_name = f"bucket_of_{buckets}"
        key = [col(name).cast(schema[name].dataType) for name in bucket_by]
        self._bucket = (
            pmod(xxhash64(*key), lit(buckets)).cast(INT).alias(self._bucket_name)
        )
        partitions = {self._bucket_name: INT, "extent": TEXT}
        self._writes = Table(
            spark, path, extend_schema(schema, **partitions), list(partitions)
        )
        latest_path = next(
            glob_descending(spark, f"{path}/v*/{{bucket_of_,part-}}*"), None
        )
        if latest_path and f"/{self._bucket_name}=" not in latest_path:
            raise ValueError(f"{latest_path} is not one of {buckets} buckets.")

    @property
    def version(self) -> int:
        """The latest committed version, or 0 before the first upsert."""
        return self._writes.version

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at version ``as_of``, optionally filtered to the keys in ``matching``."""
        folders = self._folders(self._writes.folders(as_of), matching)
        df = self._scan(folders.values())
        if matching is not None:
            df = semi_join(df, matching)
        if any(len(bucket_folders) > 1 for bucket_folders in folders.values()):
            df = self._merge(df)
        return df.select(*self.schema.names)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Merge ``df`` into the table. See :meth:`Table.append` for ``version``."""
        df = df.select(*self.schema.names)
        commits = self._writes.folders()
        folders = self._folders(commits, df) if len(commits) >= self.max_folders else {}
        to_compact = [
            bucket for bucket in folders if len(folders[bucket]) >= self.max_folders
        ]
        if to_compact:
            df = self._scan(folders[bucket] for bucket in to_compact).union(df)
        extent = when(col(self._bucket_name).isin(to_compact), "whole").otherwise(
            "added"
        )
        merged = self._merge(df).select("*", self._bucket).withColumn("extent", extent)
        if self._buckets > FILES_PER_TASK:
            merged = merged.hint("rebalance", self._bucket_name)
        self._writes.append(merged, version)

    def _folders(
        self, commits: list[str], keys: DataFrame | None
    ) -> dict[int, list[str]]:
        """Map each bucket that ``keys`` hash to onto its folders, back to its last compaction."""
        if not commits:
            return {}
        buckets = ["*"]
        if keys is not None:
            buckets = [
                str(bucket)
                for (bucket,) in keys.select(self._bucket).distinct().collect()
            ]
        pattern = f"{self._writes.path}/v*/{self._bucket_name}={{{','.join(buckets)}}}/extent=*"
        committed = set(commits)
        folders = defaultdict(list)
        compacted = set()
        for folder in glob_descending(self.spark, pattern):
            version_folder, partition, extent = folder.rsplit("/", 2)
            if version_folder in committed and partition not in compacted:
                folders[int(partition.partition("=")[2])].append(folder)
                if extent == "extent=whole":
                    compacted.add(partition)
        return folders

    def _scan(self, folders: Iterable[list[str]]) -> DataFrame:
        paths = [folder for bucket_folders in folders for folder in bucket_folders]
        df = self.spark.read.schema(self.schema).format("parquet").load(paths)
        return df if paths else df.limit(0)
