"""Identify the records rejected by a load and their rejection reasons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from journeykit.operators.dedupe import RECORD_NO, count_duplicates
from journeykit.operators.lookup import prefilter_by_keys
from journeykit.runtime import snapshot

LAST_RECORD_NO = "last_record_no"


def last_record_no() -> Column:
    """Return the per-key max record number aggregate used by :func:`find_rejected_from_stored`."""
    return F.max(RECORD_NO).alias(LAST_RECORD_NO)


def find_rejected_records(
    raw_df: DataFrame, key: Sequence[str], validation_df: DataFrame
) -> DataFrame:
    """Return the distinct rejected records of ``raw_df`` with ``copies`` and ``reason`` columns.

    ``validation_df`` holds the first record per key, with a null ``reason`` if it is loaded. Other
    records are rejected as 'missing_key' or 'repeated_key'. The join key is the record number,
    which is unique on both sides, so neither hot keys nor duplicate rows can skew the join.
    """
    reason = expr(f"""CASE WHEN {_null_key_condition(key)} THEN 'missing_key'
                 WHEN is_first IS NULL THEN 'repeated_key'
                 ELSE reason END""")
    first_records_df = validation_df.selectExpr(RECORD_NO, "reason", "true AS is_first")
    return (
        count_duplicates(raw_df)
        .join(first_records_df, RECORD_NO, "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .drop("is_first")
    )


def find_rejected_from_stored(
    raw_df: DataFrame, key: Sequence[str], validation_df: DataFrame
) -> DataFrame:
    """Like :func:`find_rejected_records`, but for materialized validation results.

    ``validation_df`` must include each key's ``last_record_no``. Only rejected or duplicate keys
    are looked up in ``raw_df``, and only the matching records are shuffled to count duplicates.
    """
    flagged_keys_df = validation_df.filter(
        f"reason IS NOT NULL OR {LAST_RECORD_NO} > {RECORD_NO}"
    )
    flagged_keys_df = snapshot(flagged_keys_df.select(*key))
    candidates_df = prefilter_by_keys(
        raw_df, flagged_keys_df, always=_null_key_condition(key)
    )
    return find_rejected_records(
        candidates_df, key, prefilter_by_keys(validation_df, flagged_keys_df)
    ).select(*raw_df.columns, "copies", "reason")


def _null_key_condition(key: Sequence[str]) -> str:
    return " OR ".join(f"{name} IS NULL" for name in key)
