"""Run exports and the full refresh on an extract folder, each writing to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from journeykit.plans import exports
from journeykit.runtime import new_scratch_folder
from journeykit.sources.extracts import ExtractFolder
from journeykit.sources.publishing import PROCESSED, PUBLISHED, Publisher
from journeykit.warehouse.star import open_star_schema
from journeykit.warehouse.store import create_scratch_warehouse


def export_bi_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and publish the four marts as CSV, and return a summary of each output folder."""
    publisher = Publisher(spark, new_scratch_folder(spark, "output"))
    exports.export_marts(
        exports.compute_marts(open_star_schema(spark, data_dir), spark), publisher
    )
    publisher.publish()
    return exports.summarize_exports(publisher, PROCESSED, PUBLISHED).drop(
        "column_count"
    )


def export_lead_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all loaded leads as CSV in creation order and return them with their row positions."""
    folder = new_scratch_folder(spark, "timeline")
    return exports.export_lead_timeline(open_star_schema(spark, data_dir), folder)
