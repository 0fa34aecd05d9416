"""Tests for skew-aware joins, using a plain join as the reference."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from journeykit.llm import hot_keys
from tests.llm.corpus import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame and a lookup table with row counts per key.

    The data has two hot keys of 3,000 rows each, plus low-frequency and null keys.
    """
    key_expr = (
        "CASE WHEN id % 3 < 2 THEN id % 3 WHEN id > 30 THEN 2 + id % 500 END AS key"
    )
    df = spark.range(0, 9000, numPartitions=6).selectExpr("id", key_expr)
    return df, df.groupBy("key").count().withColumn("value", col("key") * 7)


@pytest.mark.parametrize("max_hot_keys", [1, 10])
def test_matches_plain_join_regardless_of_hot_key_limit(
    skewed, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", max_hot_keys)
    df, lookup_df = skewed
    expected = df.join(lookup_df.drop("count"), "key").collect()
    assert_same_rows(hot_keys.skew_aware_join(df, lookup_df, "key").collect(), expected)


def test_hot_keys_stay_distributed_across_partitions(skewed, many_partitions):
    key_partitions = (
        hot_keys.skew_aware_join(*skewed, "key")
        .select("key", spark_partition_id())
        .collect()
    )
    assert max(Counter(key_partitions).values()) == 500
