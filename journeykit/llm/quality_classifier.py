"""A document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives, and the unlabelled corpus mixes high- and low-quality text.
Given the class prior (the fraction of high-quality text), the loss on negatives can be estimated
without negative labels: it is the loss on the corpus minus the prior-weighted loss on positives.
Training minimises this unbiased risk while keeping that difference non-negative to prevent
overfitting (Kiryo et al., 2017). The prior is estimated first, from the fraction of the corpus that
scores as high as the trusted documents (best-bin estimation: Garg et al., 2021).

The whole corpus is used as unlabelled data. Documents are hash-partitioned into shards, a linear
model is fitted per shard, and the weights are averaged.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from journeykit.llm.batches import flatten_lists
from journeykit.llm.logistic import sigmoid
from journeykit.llm.staging import repartition_small_input, stage
from journeykit.llm.text_statistics import reliability, style_measures, text_counts
from journeykit.runtime import release_snapshots

SHARD_ROWS = 50_000
SCORE_BINS = 1_000
MIN_DEVIATION = 0.02
INLIER_Z_SCORE = 3.0
WEIGHT_DECAY = 1e-4
STEPS, STEP_SIZE = 600, 0.1
PRIOR_RANGE = (0.01, 0.99)


@dataclass(frozen=True)
class QualityModel:
    """A linear model on the size and direction of each style measure's deviation from trusted text.

    ``prior`` is the estimated fraction of high-quality text in the training corpus.
    """

    centres: list[float]
    deviations: list[float]
    weights: list[float]
    prior: float

    def score(self, counts: Column) -> Column:
        """Return the probability that a text is high quality, or 0 if it has no words."""
        terms = zip(self.weights, self.features(counts), strict=True)
        margin = sum(weight * feature for weight, feature in terms)
        return when(counts["n_words"] > 0, 1 / (1 + exp(-margin))).otherwise(0.0)

    def features(self, counts: Column) -> list[Column]:
        """Return an intercept and each measure's log excess above and below the inlier range."""
        features = [lit(1.0)]
        shrinkage = sqrt(reliability(counts))
        measure_stats = zip(
            style_measures(counts).values(), self.centres, self.deviations, strict=True
        )
        for measure, centre, deviation in measure_stats:
            z_score = (measure - centre) / deviation * shrinkage
            features += [
                log1p(greatest(signed_z - INLIER_Z_SCORE, lit(0.0)))
                for signed_z in (z_score, -z_score)
            ]
        return features


def score_quality(
    docs: DataFrame, trusted_ids: DataFrame, max_trusted: int = 20_000
) -> DataFrame:
    """Return ``doc_id``, ``score`` and the corpus-level ``prior`` for each row of ``docs``.

    ``trusted_ids`` holds the ``doc_id`` of known high-quality documents. Up to ``max_trusted`` of
    them are sampled by hash as positives. A row's score depends only on its text. Null and empty
    texts score 0, duplicate rows get the same score, and null IDs pass through. If no trusted
    document contains words, training is skipped and all other texts score 0.5.
    """
    doc_counts = _compute_text_counts(docs)
    model = fit_quality_model(doc_counts, trusted_ids, max_trusted)
    score = model.score(col("counts"))
    return doc_counts.select(
        "doc_id", score.alias("score"), lit(model.prior).alias("prior")
    )


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, threshold: float, max_trusted: int = 20_000
) -> DataFrame:
    """Keep rows scoring at least ``threshold`` in :func:`score_quality`, with all their columns."""
    model = fit_quality_model(_compute_text_counts(docs), trusted_ids, max_trusted)
    # Recomputing the counts is cheaper than shuffling the texts to join them with their scores.
    counts = text_counts(col("text")).alias("counts")
    docs_with_counts = repartition_small_input(docs).select(
        struct("*").alias("row"), counts
    )
    return docs_with_counts.filter(model.score(col("counts")) >= threshold).select(
        "row.*"
    )


def fit_quality_model(
    doc_counts: DataFrame, trusted_ids: DataFrame, max_trusted: int
) -> QualityModel:
    """Fit a model on ``doc_counts``, the ``doc_id`` and text ``counts`` of the whole corpus."""
    counts = col("counts")
    corpus = doc_counts.filter(counts.n_words > 0)
    trusted_docs = corpus.join(trusted_ids.select("doc_id"), "doc_id", "left_semi")
    trusted_docs = stage(
        trusted_docs.orderBy(xxhash64("doc_id"), "counts").limit(max_trusted)
    )

    measures = list(style_measures(counts).values())
    style_matrix = _to_feature_matrix(trusted_docs, measures)
    if not len(style_matrix):
        num_measures = len(measures)
        return QualityModel(
            [0.0] * num_measures,
            [1.0] * num_measures,
            [0.0] * (1 + 2 * num_measures),
            prior=0.5,
        )
    low, centres, high = np.quantile(style_matrix, [0.16, 0.5, 0.84], axis=0)
    deviations = np.maximum((high - low) / 2, MIN_DEVIATION)
    model = QualityModel(centres.tolist(), deviations.tolist(), weights=[], prior=0.5)
    positives = _to_feature_matrix(trusted_docs, model.features(counts))

    shard = pmod(xxhash64("doc_id", "counts"), lit(1 + corpus.count() // SHARD_ROWS))
    features = array(*model.features(counts))
    unlabelled = stage(
        corpus.groupBy(shard.alias("shard"), features.alias("features")).count()
    )
    ranker = replace(model, weights=_fit_shards(unlabelled, positives, prior=None))
    score_bin = floor(ranker.score(counts) * SCORE_BINS)
    prior = estimate_prior(
        _compute_histogram(trusted_docs, score_bin),
        _compute_histogram(corpus, score_bin),
    )
    model = replace(
        model, weights=_fit_shards(unlabelled, positives, prior), prior=prior
    )
    release_snapshots(trusted_docs, unlabelled)
    return model


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the class prior from the score histograms of positive and unlabelled data.

    At any score threshold, the ratio of unlabelled to positive tail mass is an upper bound on the
    prior, and is exact if no negative scores above the threshold. Returns the ratio with the lowest
    upper confidence bound.
    """
    histograms = (positive_counts, unlabelled_counts)
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in histograms
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    uncertainty = sum(np.sqrt(2 / counts.sum()) for counts in histograms)
    best_bin = np.argmin((unlabelled_tail + uncertainty) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], *PRIOR_RANGE)
    )


def minimise_risk(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    sample_weights: np.ndarray,
    prior: float | None,
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU logistic risk, using Adam.

    ``sample_weights`` applies to the unlabelled rows. If ``prior`` is None, all unlabelled rows are
    treated as negatives, which gives scores that are usable for ranking but uncalibrated.
    """
    positive_weight, positive_fraction = (1.0, 0.0) if prior is None else (prior, prior)
    weights, momentum, variance = np.zeros((3, positives.shape[1]))
    for step in range(1, STEPS + 1):
        positive_logits = positives @ weights
        unlabelled_logits = unlabelled @ weights
        negative_risk = sample_weights @ np.logaddexp(0, unlabelled_logits)
        negative_risk -= positive_fraction * np.logaddexp(0, positive_logits).mean()
        negative_loss_grad = sigmoid(positive_logits) @ positives / len(positives)
        gradient = positive_weight * (negative_loss_grad - positives.mean(axis=0))
        if negative_risk > 0:
            gradient += (sample_weights * sigmoid(unlabelled_logits)) @ unlabelled
            gradient -= positive_fraction * negative_loss_grad
        gradient += WEIGHT_DECAY * weights
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-9)
        )
        weights = weights - STEP_SIZE * (1 - step / STEPS) * direction
    return weights


def _compute_text_counts(docs: DataFrame) -> DataFrame:
    texts = repartition_small_input(docs.select("doc_id", "text"))
    return stage(texts.select("doc_id", text_counts(col("text")).alias("counts")))


def _fit_shards(
    unlabelled: DataFrame, positives: np.ndarray, prior: float | None
) -> list[float]:
    def fit_shard(shard: pa.Table) -> pa.Table:
        features = flatten_lists(shard["features"])[0].reshape(shard.num_rows, -1)
        order = np.lexsort(features.T)
        row_counts = shard["count"].to_numpy()[order]
        weights = minimise_risk(
            positives, features[order], row_counts / row_counts.sum(), prior
        )
        indices = np.arange(len(weights))
        shard_size = np.full(len(weights), row_counts.sum())
        return pa.table({"place": indices, "weight": weights, "rows": shard_size})

    shard_weights = unlabelled.groupBy("shard").applyInArrow(
        fit_shard, "place long, weight double, rows long"
    )
    avg_weights = shard_weights.groupBy("place").agg(
        expr("sum(weight * rows) / sum(rows)")
    )
    return [weight for _, weight in sorted(avg_weights.collect())]


def _to_feature_matrix(df: DataFrame, columns: list[Column]) -> np.ndarray:
    values = sorted(row[0] for row in df.select(array(*columns)).collect())
    return np.array(values).reshape(-1, len(columns))


def _compute_histogram(df: DataFrame, score_bin: Column) -> np.ndarray:
    counts = np.zeros(SCORE_BINS + 1)
    for bin_index, count in df.groupBy(score_bin.alias("bin")).count().collect():
        counts[bin_index] = count
    return counts
