"""CSV extracts for downstream tools, written to a working folder and published as one set.

Every extract has a fixed path in both folders. Multiple paths cannot be replaced atomically, so
``published/_manifest.json`` records whether the set is consistent. Its ``complete_run`` is null
while a run replaces extracts, and stays null if that run fails. For a consistent read, check the
manifest before and after reading the extracts, and use them only if both checks show the same run.
"""

import json
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from journeykit.runtime import run_concurrently
from journeykit.sources import files
from journeykit.sources.csv_extracts import CsvExtract, draft_folder, write_csv

PROCESSED = "processed"
PUBLISHED = "published"
MANIFEST = "_manifest.json"

# Up to this size, copying an extract's files directly is faster than starting a Spark job.
DIRECT_COPY_BYTES = 32 * 1024 * 1024


class _WrittenExtract(NamedTuple):
    file_name: str
    schema: StructType
    order: Sequence[Column | str]


class Publisher:
    """Writes one run's extracts to ``processed`` and later promotes them to ``published``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self._manifest = f"{output_dir}/{PUBLISHED}/{MANIFEST}"
        self._to_publish: dict[str, _WrittenExtract] = {}

    def write(
        self,
        name: str,
        rows: DataFrame,
        order: Sequence[Column | str] = (),
        to_publish: bool = True,
        file_name: str | None = None,
    ) -> DataFrame:
        """Overwrite a processed extract, by default ``<name>.csv``, and read it back.

        Passing ``order`` writes a single sorted file, so use it only for fixed-size reports.
        """
        metadata = _WrittenExtract(file_name or f"{name}.csv", rows.schema, order)
        stored = CsvExtract.store(
            _sort_in_single_partition(rows, order),
            self._extract(PROCESSED, metadata).path,
        )
        if to_publish:
            self._to_publish[name] = metadata
        return stored

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the processed extract ``<name>.csv``, which may come from an earlier run."""
        return self._extract(
            PROCESSED, _WrittenExtract(f"{name}.csv", schema, ())
        ).read()

    def publish(self) -> None:
        """Publish the extracts written so far, then mark the run complete in the manifest.

        All extracts are staged before any is replaced, so the set is only briefly inconsistent.
        """
        run_no = self.manifest()["latest_run"] + 1
        paths = {
            name: self._to_publish[name].file_name for name in sorted(self._to_publish)
        }
        with draft_folder(self.spark, self.output_dir) as staging_dir:
            copy_tasks = [
                partial(self._copy, name, f"{staging_dir}/{name}") for name in paths
            ]
            run_concurrently(self.spark, *copy_tasks)
            self._mark(latest_run=run_no, complete_run=None, extracts={})
            for name in paths:
                self.replace_published(name, f"{staging_dir}/{name}")
        self._mark(latest_run=run_no, complete_run=run_no, extracts=paths)

    def replace_published(self, name: str, staging_path: str) -> None:
        """Replace one published extract with its staged copy, as part of :meth:`publish`."""
        self._extract(PUBLISHED, self._to_publish[name]).take_over(staging_path)

    def manifest(self) -> dict:
        """Return ``latest_run``, ``complete_run`` and that run's ``extracts`` (paths by name)."""
        if not files.exists(self.spark, self._manifest):
            return {"latest_run": 0, "complete_run": None, "extracts": {}}
        return json.loads(files.read_first_line(self.spark, self._manifest))

    def extracts(self, folder: str) -> dict[str, CsvExtract]:
        """Return the extracts marked for publishing, in the processed or published ``folder``."""
        return {
            name: self._extract(folder, metadata)
            for name, metadata in self._to_publish.items()
        }

    def _copy(self, name: str, staging_path: str) -> None:
        metadata = self._to_publish[name]
        processed = self._extract(PROCESSED, metadata)
        if files.get_size_bytes(self.spark, processed.path) <= DIRECT_COPY_BYTES:
            files.copy(self.spark, processed.path, staging_path)
        else:
            write_csv(
                _sort_in_single_partition(processed.read(), metadata.order),
                staging_path,
            )

    def _mark(self, **manifest) -> None:
        files.write_line_atomic(self.spark, self._manifest, json.dumps(manifest))

    def _extract(self, folder: str, metadata: _WrittenExtract) -> CsvExtract:
        path = f"{self.output_dir}/{folder}/{metadata.file_name}"
        return CsvExtract(self.spark, path, metadata.schema)


def _sort_in_single_partition(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    return rows.repartition(1).sortWithinPartitions(*order) if order else rows
