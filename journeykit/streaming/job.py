"""The file source, query startup and exactly-once writes shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from journeykit.runtime import release_snapshots, snapshot
from journeykit.sources.schemas import EXTRACT_SCHEMAS
from journeykit.warehouse.star import ExtractStar


def read_extract_stream(
    spark: SparkSession, folder: str, extract: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, at most ``max_files`` per batch."""
    reader = spark.readStream.schema(EXTRACT_SCHEMAS[extract]).option(
        "recursiveFileLookup", True
    )
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


class StreamJob(ABC):
    """Incrementally updates the tables under ``path`` from the extract streams in ``inputs``.

    ``static`` supplies the calendar, the channel rules and the campaigns, as of the job's start.

    Batch n reads version n - 1 of the tables and writes version n. If Spark replays a batch after a
    restart, it computes the same rows, and tables that already committed them skip the write.
    """

    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, static: ExtractStar, path: str):
        self.spark = static.extracts.spark
        self.static = static
        self.path = path

    @abstractmethod
    def apply(self, batch: Mapping[str, DataFrame], batch_no: int) -> None:
        """Merge the new rows of each input into the tables. Batches are numbered from 1."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the latest batch."""

    def start(
        self, streams: Mapping[str, DataFrame], interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval`` if set, or run until caught up."""
        # A single query over all inputs gives the tables a single writer. Each source tracks its
        # own offsets, so any of them may run ahead.
        tagged_streams = [
            streams[name].to(EXTRACT_SCHEMAS[name]).select(struct("*").alias(name))
            for name in self.inputs
        ]
        combined = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_streams
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            combined.writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(**trigger)
            .start()
        )

    def deliveries(
        self, landing_dir: str, max_files: int | None = None
    ) -> dict[str, DataFrame]:
        """Return the job's input streams, each read from ``<landing_dir>/<extract>``."""
        return {
            name: read_extract_stream(
                self.spark, f"{landing_dir}/{name}", name, max_files
            )
            for name in self.inputs
        }

    def catch_up(self, landing_dir: str, max_files: int | None = None) -> None:
        """Process the files that have landed since the last run, then return."""
        self.start(self.deliveries(landing_dir, max_files)).awaitTermination()

    def _on_batch(self, df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the source is read once and joins can be planned by its size.
        batch_df = snapshot(df)
        batch = {
            name: batch_df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in self.inputs
        }
        try:
            self.apply(batch, batch_id + 1)
        finally:
            release_snapshots(batch_df)
