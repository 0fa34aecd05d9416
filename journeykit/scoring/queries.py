"""Lead scoring queries over a directory of extracts. Each query trains any models it needs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeykit.runtime import new_scratch_folder, snapshot
from journeykit.scoring import features
from journeykit.scoring.explain import explain_scores
from journeykit.scoring.features import LABEL, NUMERIC_FEATURES
from journeykit.sources.extracts import ExtractFolder
from journeykit.sources.lead_files import LeadFiles
from journeykit.sources.publishing import Publisher
from journeykit.sources.tables import Table
from journeykit.warehouse.star import open_star_schema
from journeykit.warehouse.store import create_scratch_warehouse

# Queries without a model score leads by time on site, the baseline a model must outperform.
BASELINE_SCORE_COLUMN = "time_on_site_sec"
ENGAGED_SECONDS = 600

ENCODING_FIT_CUTOFF = date(2026, 6, 1)


def scoring_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine features and the label for every loaded lead."""
    return features.build_scoring_dataset(open_star_schema(spark, data_dir))


def scoring_fallback_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead file features that scoring falls back to before the first load."""
    extracts = ExtractFolder(spark, data_dir)
    return features.build_dataset_or_fallback(
        create_scratch_warehouse(spark), lambda: extracts["lead_profiles"]
    )


def engagement_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of time on site, with clipping to limit the effect of outliers."""
    return features.compute_engagement_zscores(
        ExtractFolder(spark, data_dir)["lead_profiles"]
    )


def _create_publisher(spark: SparkSession) -> Publisher:
    return Publisher(spark, new_scratch_folder(spark, "scoring"))
