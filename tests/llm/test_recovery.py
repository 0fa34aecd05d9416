"""Tests that corpus jobs return complete, identical results despite repeated shuffle output loss."""

import os

import corpus_pipeline
from journeykit.llm import queries
from journeykit.llm.substring_dedup import remove_repeated_substrings
from journeykit.runtime import get_shared_folder
from tests.llm.corpus import assert_same_rows
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.lost_executors import losing_shuffle_output


def test_pipeline_recovers_from_shuffle_loss_and_cleans_up_intermediate_data(
    spark, small_dir
):
    expected = corpus_pipeline.run(spark, small_dir).collect()
    entries_before = set(os.listdir(get_shared_folder(spark)))
    with losing_shuffle_output(spark):
        actual = corpus_pipeline.run(spark, small_dir).collect()
    assert_same_rows(actual, expected)
    assert len(set(os.listdir(get_shared_folder(spark))) - entries_before) == 1


def test_substring_removal_recovers_from_shuffle_loss(
    spark, small_dir, many_partitions
):
    docs_df = queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    with losing_shuffle_output(spark):
        actual = remove_repeated_substrings(docs_df.repartition("doc_id")).collect()
    expected = {
        doc_id: kept_bytes
        for doc_id, _, _, kept_bytes in reference_substring_dedup(docs_df.collect(), 50)
    }
    assert {row.doc_id: bytes(row.kept) for row in actual} == expected
