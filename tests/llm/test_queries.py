"""Tests for the built-in queries on the sample tables against plain Python reference results."""

import os
from collections import Counter

import numpy as np
import pytest

from journeykit.llm import queries
from journeykit.runtime import get_shared_folder
from tests.llm.test_token_counts import library_encoder


def test_each_source_is_sampled_to_within_one_document_of_its_token_budget(
    spark, small_dir
):
    docs = queries.read_table(spark, small_dir, "documents").collect()
    encode = library_encoder(queries.TRAINING_TOKENIZER)
    token_counts = {d.doc_id: len(encode(d.text)) + 1 for d in docs}
    input_tokens = Counter()
    sampled_tokens = Counter()
    samples = queries.mixture_draws(spark, small_dir).collect()
    for totals, rows in ((input_tokens, docs), (sampled_tokens, samples)):
        for row in rows:
            totals[row.source] += token_counts[row.doc_id]
    assert 0 < samples[0].exponent < 1 and all(
        row.n_tokens == token_counts[row.doc_id] for row in samples
    )

    weights = {
        source: tokens ** samples[0].exponent for source, tokens in input_tokens.items()
    }
    for source, weight in weights.items():
        budget = round(input_tokens.total() * weight / sum(weights.values()))
        max_doc_tokens = max(
            token_counts[doc.doc_id] for doc in docs if doc.source == source
        )
        assert 0 <= budget - sampled_tokens[source] < max_doc_tokens


def test_embedding_search_meets_recall_target_and_cleans_up_index(spark, small_dir):
    rows = queries.read_table(spark, small_dir, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    entries_before = set(os.listdir(get_shared_folder(spark)))
    actual = queries.embedding_neighbours(spark, small_dir).collect()
    assert len(set(os.listdir(get_shared_folder(spark))) - entries_before) == 1

    expected = set()
    for query_id in (i for i in vectors if i % queries.QUERY_SAMPLE_INTERVAL == 0):
        ranked = sorted(
            (-vectors[query_id] @ v, i) for i, v in vectors.items() if i != query_id
        )
        expected |= {(query_id, i) for _, i in ranked[:20]}
    assert len(actual) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in actual} & expected) >= 0.9 * len(
        expected
    )
    for row in actual:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
