"""Comparison of earned commissions with the price list."""

from pyspark.sql import DataFrame

from journeykit.functions.text import normalize
from journeykit.operators.dedupe import keep_first
from journeykit.operators.lookup import Lookup
from journeykit.warehouse.star import StarSchema

# Fallback list commission, in rupees, for courses missing from the price list.
DEFAULT_COMMISSION = 12_000


def commission_vs_list(
    star: StarSchema, rates_df: DataFrame, default: int = DEFAULT_COMMISSION
) -> DataFrame:
    """Compare each enrollment's commission, rounded to the nearest hundred, with the list value."""
    valid_rates_df = rates_df.filter("list_commission_inr IS NOT NULL").withColumn(
        "course", normalize("specialization")
    )
    price_list = Lookup.of(
        keep_first(valid_rates_df, ["course"]), "course", bounded_by=rates_df
    )
    enrollments_df = (
        star.leads("specialization", "commission_inr", "converted_flag")
        .filter("converted_flag = 1")
        .withColumn("course", normalize("specialization"))
    )
    return (
        price_list.attach(enrollments_df, "list_commission_inr AS listed")
        .selectExpr(
            "prospect_id",
            "specialization",
            "commission_inr",
            "CAST(bround(commission_inr, -2) AS DECIMAL(12, 2)) AS rounded_commission_inr",
            f"CAST(coalesce(listed, {default}) AS DECIMAL(10, 2)) AS list_commission_inr",
            "listed IS NULL AS used_default",
        )
        .selectExpr(
            "*",
            "CAST(rounded_commission_inr - list_commission_inr AS DECIMAL(12, 2)) AS gap_inr",
        )
    )
