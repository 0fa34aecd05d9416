"""Tests for weakly supervised toxicity scoring. Abusive phrases and "zork" words are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from journeykit.llm.label_models import CorrelatedVoters
from journeykit.llm.lexicons import find_terms
from journeykit.llm.toxicity import score_toxicity
from tests.llm.corpus import SYLLABLES, documents, create_df, prose, with_edge_case_rows

LABELS_SCHEMA = "doc_id long, label int"


def abusive(seed: int) -> str:
    rng = random.Random(seed)
    words = (
        ["idiot", "stupid", "scum", "moron"]
        if seed % 2
        else [f"zork{s}" for s in SYLLABLES]
    )
    return f"{prose(seed)} {', '.join(rng.sample(words, 3))}"


def test_find_terms_matches_whole_words_and_wildcard_prefixes(spark):
    docs_df = documents(spark, [(1, "Scum! scumbag zork ZORKA zorka, zorkö unzorka")])
    (matched_terms,) = docs_df.select(
        find_terms(col("text"), ["scum", "zork*"])
    ).first()
    assert matched_terms == ["scum", "zork*", "zork*"]


def test_label_model_estimates_accuracies_without_double_counting_correlated_votes():
    rng = np.random.default_rng(0)
    true_labels = rng.random(20_000) < 0.2
    votes = rng.random((len(true_labels), 4)) < np.where(
        true_labels[:, None], 0.8, [0.01, 0.05, 0.05, 0.2]
    )
    labels = np.where(np.arange(len(true_labels)) < 1000, true_labels, -1)
    rows, counts = np.unique(
        np.c_[votes, votes[:, 3], labels], axis=0, return_counts=True
    )
    model = CorrelatedVoters.fit(
        rows[:, :5], counts, np.where(rows[:, 5] < 0, np.nan, rows[:, 5])
    )
    assert model.prevalence == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx([0.95, 0.8, 0.8, 0.5, 0.5], abs=0.04)
    assert model.parents[4] == 3 or model.parents[3] == 4
    assert model.posterior(np.array([[0, 1, 0, 1, 1]]))[0] == pytest.approx(
        0.4, abs=0.1
    )


def test_detects_unlabelled_toxicity_including_out_of_lexicon_terms(spark):
    rows = with_edge_case_rows(
        [abusive(i) if i % 5 == 0 else prose(i) for i in range(400)]
    )
    labels = [
        *[(i, int(i % 5 == 0)) for i in range(200)],
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    scored_df, model = score_toxicity(
        documents(spark, rows), create_df(spark, labels, LABELS_SCHEMA)
    )
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == set(
        range(0, 400, 5)
    )
    assert model.weights["zork*"] > 0


def test_learns_from_labelling_functions_without_labels(spark):
    rows = list(enumerate([*map(abusive, range(1, 21, 2)), *map(prose, range(60))]))
    scored_df, _ = score_toxicity(
        documents(spark, rows), create_df(spark, [], LABELS_SCHEMA)
    )
    assert {row.doc_id for row in scored_df.collect() if row.score >= 0.5} == set(
        range(10)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, prose(1)), (2, prose(2))]])
def test_corpus_without_toxic_terms_is_not_flagged(spark, rows):
    scored_df, _ = score_toxicity(
        documents(spark, rows), create_df(spark, [], LABELS_SCHEMA)
    )
    assert [row.score < 0.5 for row in scored_df.collect()] == [True] * len(rows)
