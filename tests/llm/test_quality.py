"""Tests for the quality rules and classifier on prose mixed with low-quality documents."""

import re

import numpy as np
import pytest

from journeykit.llm.quality_classifier import (
    drop_low_quality,
    estimate_prior,
    minimise_risk,
    score_quality,
)
from journeykit.llm.quality_rules import apply_quality_rules
from journeykit.llm.robust_covariance import TrimmingConfig, fit_groups
from tests.llm.corpus import (
    documents,
    create_df,
    junk,
    prose,
    assert_same_rows,
    with_edge_case_rows,
)


def reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [words[i : i + 5] for i in range(len(words) - 4)]
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_counts_match_reference(spark):
    texts = [prose(1), "a b c d e " * 2, "x\n\n \nx\nx \n \nx", "la " * 6]
    rows = with_edge_case_rows([*texts, prose(2, 40) + " v w x y z" * 2])
    results = apply_quality_rules(documents(spark, rows)).collect()
    assert_same_rows(
        [row[:7] for row in results], [(i, *reference_counts(text)) for i, text in rows]
    )
    assert not any(row.kept or row.distance for row in results if row.base_failed)


def test_outlier_baseline_is_per_language_and_robust_to_duplicates(spark):
    def make_long_word_text(seed: int) -> str:
        return prose(seed, syllables=(7, 8, 9))

    inliers = [
        *[(prose(i), "en", "web") for i in range(80)],
        *[(make_long_word_text(i), None, None) for i in range(40)],
        (prose(100), "en", "tiny"),
        (prose(101, 12), "en", "web"),
    ]
    outliers = [
        *[(junk(i), "en", "web") for i in range(12)],
        *[(junk(0), "en", "web")] * 300,
        (make_long_word_text(200), "en", "web"),
        (junk(1), "en", "tiny"),
    ]
    docs_df = documents(spark, [(i, *row) for i, row in enumerate(inliers + outliers)])
    kept_ids = {
        row.doc_id for row in apply_quality_rules(docs_df).collect() if row.kept
    }
    assert kept_ids == set(range(len(inliers)))


def test_covariance_estimate_is_robust_to_outlier_cluster(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    points = [*rng.multivariate_normal([0, 0], covariance, 3000)]
    points += [*rng.normal([6, -6], 0.1, (600, 2))]
    points_df = create_df(
        spark, [("g", *point) for point in points], "group string, x double, y double"
    )
    (estimate,) = fit_groups(points_df, TrimmingConfig(["x", "y"])).collect()
    assert estimate.centre == pytest.approx([0, 0], abs=0.15)
    assert estimate.covariance == pytest.approx(covariance.ravel(), rel=0.5)
    assert estimate.covariance[1] / estimate.covariance[0] == pytest.approx(
        0.8, abs=0.1
    )


def test_prior_estimates_positive_fraction_of_unlabelled_data():
    assert estimate_prior(
        np.array([0, 500, 500]), np.array([300, 350, 350])
    ) == pytest.approx(0.7)


def test_risk_minimisation_separates_classes_without_negative_labels():
    positives = np.array([[1.0, 0.0]])
    unlabelled = np.array([[1.0, 0.0], [1.0, 1.0]])
    positive_logit, negative_logit = unlabelled @ minimise_risk(
        positives, unlabelled, np.array([0.7, 0.3]), prior=0.7
    )
    assert positive_logit > 2 and negative_logit < -2


def test_classifier_separates_unlabelled_prose_from_low_quality_text(spark):
    rows = with_edge_case_rows([*map(prose, range(150)), *map(junk, range(50))])
    trusted_df = create_df(spark, zip([*range(60), 0, None, 10**6]), "doc_id long")
    scored_rows = score_quality(
        documents(spark, rows), trusted_df, max_trusted=50
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert min(scores[i] for i in range(150)) > 0.7
    assert max(scores[i] for i in range(150, 200)) < 0.2
    assert scores[200] == scores[201] == 0
    assert scored_rows[0].prior == pytest.approx(0.75, abs=0.04)

    filtered_df = drop_low_quality(
        documents(spark, rows), trusted_df, 0.3, max_trusted=50
    )
    assert_same_rows(
        filtered_df.collect(),
        documents(spark, [r for r in rows if scores[r[0]] >= 0.3]).collect(),
    )


def test_classifier_returns_default_scores_without_trusted_documents(spark):
    docs_df = documents(spark, [(1, prose(1)), (2, None)])
    scored_df = score_quality(docs_df, create_df(spark, [], "doc_id long"))
    assert_same_rows(
        scored_df.select("doc_id", "score").collect(), [(1, 0.5), (2, 0.0)]
    )


def test_empty_input_returns_no_quality_results(spark):
    empty_df = documents(spark, [])
    assert (
        apply_quality_rules(empty_df).isEmpty()
        and score_quality(empty_df, empty_df).isEmpty()
    )
