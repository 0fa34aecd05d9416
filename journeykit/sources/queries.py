"""Ingestion queries over a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from journeykit.runtime import new_scratch_folder
from journeykit.sources.extracts import ExtractFolder
from journeykit.sources.lead_files import LeadFiles


def check_lead_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded lead file has the required columns."""
    return LeadFiles(ExtractFolder(spark, data_dir)["lead_file_lines"]).header_report()


def ingest_lead_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded lead files into one typed table, quarantining invalid files and lines."""
    uploads = LeadFiles(ExtractFolder(spark, data_dir)["lead_file_lines"])
    return uploads.ingest(new_scratch_folder(spark, "uploads"))
