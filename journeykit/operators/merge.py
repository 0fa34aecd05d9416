"""Merge incoming rows into a dimension table with stable surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from journeykit.operators.ordering import add_row_numbers


def build_new_members(
    target_df: DataFrame, source_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Return the source rows missing from ``target_df``, with new surrogate keys.

    Keys are assigned in natural key order, starting after the target's maximum surrogate key.
    """
    new_df = source_df.join(target_df, natural_key, "left_anti")
    numbered_df, _ = add_row_numbers(new_df, [natural_key], "_place")
    max_key = target_df.agg(coalesce(F.max(surrogate_key), lit(0))).scalar()
    return numbered_df.withColumn(surrogate_key, col("_place") + max_key).select(
        *target_df.columns
    )


def merge_dimension(
    target_df: DataFrame,
    source_df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    update: bool = False,
) -> DataFrame:
    """Return the full merged dimension with ``prior_key`` and ``merge_action`` columns.

    New members are marked 'inserted'. By default, existing rows are left as is and marked 'kept'.
    With ``update``, the merge is an upsert (SCD Type 1): existing rows take the source attributes
    and are marked 'updated', 'unchanged' or, if missing from the source, 'absent'.
    Existing surrogate keys never change, so the merge is idempotent.
    """
    if update:
        attributes = [
            name
            for name in target_df.columns
            if name not in (natural_key, surrogate_key)
        ]
        existing_df = _update_attributes(target_df, source_df, natural_key, attributes)
    else:
        existing_df = target_df.withColumn("merge_action", lit("kept"))
    inserted_df = build_new_members(target_df, source_df, natural_key, surrogate_key)
    return existing_df.withColumn("prior_key", col(surrogate_key)).unionByName(
        inserted_df.withColumn("merge_action", lit("inserted")),
        allowMissingColumns=True,
    )


def _update_attributes(
    target_df: DataFrame, source_df: DataFrame, natural_key: str, attributes: list[str]
) -> DataFrame:
    old = struct(*attributes)
    new = col("_incoming")
    action = (
        when(new.isNull(), "absent").when(new == old, "unchanged").otherwise("updated")
    )
    updates_df = source_df.select(natural_key, struct(*attributes).alias("_incoming"))
    return (
        target_df.join(updates_df, natural_key, "left")
        .withColumn("merge_action", action)
        .withColumns({name: coalesce(new, old)[name] for name in attributes})
        .drop("_incoming")
    )
