"""Minimum covariance determinant (MCD) estimation for many groups in parallel.

A group's MCD estimate is the mean and covariance of the fixed-size subset of its points whose
covariance has the smallest determinant. It is approximated with concentration steps (C-steps;
Rousseeuw and Van Driessen, 1999): select the points nearest to the current estimate, then refit.

Each C-step is a single aggregation over all points. Moments are summed by group and narrow
distance bin, so selecting the nearest subset does not require sorting the points, and a group of
any size is reduced to a few hundred rows before it reaches its task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, floor, lit, log2, median, rint

from journeykit.llm.batches import flatten_lists
from journeykit.llm.staging import stage
from journeykit.operators.lookup import Lookup
from journeykit.runtime import release_snapshots

BANDS_PER_DOUBLING = 8
TOLERANCE = 0.05
MAX_STEPS = 30

_ESTIMATE_SCHEMA = (
    "group string, centre array<double>, covariance array<double>, precision array<double>, "
    "log_determinant double, progress double, "
    "prior_centre array<double>, prior_covariance array<double>"
)


@dataclass(frozen=True)
class TrimmingConfig:
    """Settings for MCD estimation over the feature columns in ``measures``.

    ``support`` is the fraction of each group treated as inliers. ``min_deviation`` is squared and
    added to the diagonal, so the covariance stays invertible when a measure is constant for most
    points. A prior has the weight of ``prior_points`` points, which matters only for small groups.
    """

    measures: Sequence[str]
    support: float = 0.6
    min_deviation: float = 0.03
    prior_points: int = 50

    def concentrate(self, bins: pa.Table, previous: pa.Table) -> pa.Table:
        """Run one C-step for a group, using moments binned by distance to its previous estimate."""
        n_dims = len(self.measures)
        moments = flatten_lists(bins.sort_by("band")["moments"])[0].reshape(
            bins.num_rows, -1
        )
        counts = moments[:, 0]
        n_inliers = self.support * counts.sum()
        bin_weights = np.clip((n_inliers - np.cumsum(counts)) / counts + 1, 0, 1)
        means = np.zeros((n_dims + 1, n_dims + 1))
        means[np.triu_indices(n_dims + 1)] = bin_weights @ moments / n_inliers
        means += np.triu(means, 1).T

        centre = means[0, 1:]
        scatter = means[1:, 1:] - np.outer(centre, centre)
        covariance = self._consistency() * scatter + self.min_deviation**2 * np.eye(
            n_dims
        )
        (previous_row,) = previous.to_pylist()
        if previous_row["prior_centre"] is not None:
            weight = n_inliers / (n_inliers + self.prior_points)
            prior_covariance = np.reshape(
                previous_row["prior_covariance"], (n_dims, n_dims)
            )
            centre = weight * centre + (1 - weight) * np.array(
                previous_row["prior_centre"]
            )
            covariance = weight * covariance + (1 - weight) * prior_covariance
        log_determinant = np.linalg.slogdet(covariance).logabsdet
        return pa.table(
            {
                "centre": [centre],
                "covariance": [covariance.ravel()],
                "precision": [np.linalg.inv(covariance).ravel()],
                "log_determinant": [log_determinant],
                "progress": [previous_row["log_determinant"] - log_determinant],
                **{
                    name: previous[name]
                    for name in ("group", "prior_centre", "prior_covariance")
                },
            }
        )

    def _consistency(self) -> float:
        """Return the consistency factor that corrects the covariance of trimmed normal data."""
        n_dims = len(self.measures)
        return self.support / _chi_square_cdf(
            chi_square_quantile(self.support, n_dims), n_dims + 2
        )


def fit_groups(
    points: DataFrame, config: TrimmingConfig, priors: DataFrame | None = None
) -> DataFrame:
    """Estimate ``centre`` and flattened ``covariance`` and ``precision`` per non-null ``group``.

    Estimates are initialised from ``priors`` (one such row per group) if given, otherwise from the
    group medians. Iteration stops when no group's log-determinant drops by more than ``TOLERANCE``.
    """
    if priors is None:
        initial = _compute_medians(points, config)
    else:
        initial = priors.withColumns(
            {"prior_centre": col("centre"), "prior_covariance": col("covariance")}
        )
    estimates = stage(initial.withColumn("log_determinant", lit(float("inf"))))

    distance_bin = floor(log2(1 + col("squared_distance")) * BANDS_PER_DOUBLING).alias(
        "band"
    )
    pairs = combinations_with_replacement(["1D", *config.measures], 2)
    moments = expr(
        f"array({', '.join(f'sum({a} * {b})' for a, b in pairs)}) AS moments"
    )

    def run_c_step(bins: pa.Table, previous: pa.Table) -> pa.Table:
        return config.concentrate(bins, previous)

    for _ in range(MAX_STEPS):
        distances = with_distance(points, estimates, config.measures)
        binned = distances.groupBy("group", distance_bin).agg(moments).groupBy("group")
        cogrouped = binned.cogroup(estimates.groupBy("group"))
        updated = stage(cogrouped.applyInArrow(run_c_step, _ESTIMATE_SCHEMA))
        release_snapshots(estimates)
        estimates = updated
        if estimates.filter(col("progress") > TOLERANCE).isEmpty():
            break
    return estimates


def with_distance(
    points: DataFrame, estimates: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Add the Mahalanobis ``squared_distance``, which is null for groups with no estimate."""
    offsets = [f"({name} - centre[{i}])" for i, name in enumerate(measures)]
    terms = [
        f"{1 + (i != j)} * precision[{i * len(measures) + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in combinations_with_replacement(range(len(measures)), 2)
    ]
    joined = Lookup.of(estimates, "group").attach(points, "centre", "precision")
    distances = joined.withColumn("squared_distance", expr(f"abs({' + '.join(terms)})"))
    return distances.drop("centre", "precision")


def _compute_medians(points: DataFrame, config: TrimmingConfig) -> DataFrame:
    """Build initial estimates from the per-group medians.

    Values are rounded so the exact median only has to count a few thousand distinct values.
    """
    medians = array(
        *[median(rint(col(name) * 1000)) / 1000 for name in config.measures]
    )
    no_prior = lit(None).cast("array<double>")
    precision = lit(
        (np.eye(len(config.measures)) / config.min_deviation**2).ravel().tolist()
    )
    return (
        points.groupBy("group")
        .agg(medians.alias("centre"))
        .withColumns(
            {
                "precision": precision,
                "prior_centre": no_prior,
                "prior_covariance": no_prior,
            }
        )
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty approximation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _chi_square_cdf(value: float, dof: int) -> float:
    return _wilson_hilferty_distribution(dof).cdf((value / dof) ** (1 / 3))


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)
