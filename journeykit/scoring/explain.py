"""Lead score explanations using exact Shapley (SHAP) values for the gradient-boosted trees.

Values are computed for the nine input features, treating all categories of a feature as one group.
An absent feature follows both branches of a split, weighted by the fraction of training samples in
each (Lundberg et al., "From local explanations to global understanding with explainable AI for
trees", 2020).

A tree's output is a sum over its leaves, and each leaf's term depends only on which of the few
features on its decision path satisfy their split conditions. Shapley values are therefore
precomputed per leaf, and explaining a lead requires only table lookups.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_repeat, expr, lit, pandas_udf

from journeykit.runtime import new_scratch_folder
from journeykit.scoring.features import FEATURES
from journeykit.scoring.models import ConversionModel


class PathStep(NamedTuple):
    """One branch on a decision path.

    ``place`` is the split's index in the feature vector. ``share`` is the fraction of the parent
    node's training samples that took this branch.
    """

    place: int
    threshold: float
    is_left: bool
    share: float


class Leaf(NamedTuple):
    """A leaf's log-odds contribution and its decision path from the root."""

    log_odds: float
    path: tuple[PathStep, ...]


def explain_scores(gbt_model: ConversionModel, leads_df: DataFrame) -> DataFrame:
    """Return one row per lead and feature, ranked within each lead by absolute contribution.

    A lead's ``contribution`` values sum to its log-odds minus ``base_log_odds``, the training set
    mean. ``score_points`` are the same contributions rescaled to score units: they sum to
    ``lead_score`` minus ``base_score``. Values are not rounded.
    """
    leaves = [] if gbt_model.classifier is None else list(read_leaves(gbt_model))
    base_log_odds = sum(
        leaf.log_odds * math.prod(step.share for step in leaf.path) for leaf in leaves
    )
    vector_indices = sorted({step.place for leaf in leaves for step in leaf.path})
    if vector_indices:
        slicer = VectorSlicer(
            inputCol="features", outputCol="_used", indices=vector_indices
        )
        df = slicer.transform(gbt_model.encoding.with_vector(leads_df))
        encoded_names = gbt_model.encoding.feature_names
        shap_values = _shapley_contributions(
            leaves, vector_indices, encoded_names, vector_to_array("_used")
        )
    else:
        df = leads_df
        shap_values = array_repeat(lit(0.0), len(FEATURES))

    def build_score_sql(log_odds: str) -> str:
        return (
            f"100 / (1 + exp(-({log_odds})))"
            if leaves
            else f"{100 * gbt_model.base_rate}D"
        )

    feature_structs = ", ".join(
        f"""struct(-abs(parts[{index}]) AS weight, '{name}' AS feature_name,
                   string({name}) AS feature_value, parts[{index}] AS contribution)"""
        for index, name in enumerate(FEATURES)
    )
    # When the log-odds shift is near zero, use the sigmoid's derivative instead of the secant slope.
    points_per_log_odds = """if(abs(shift) > 1e-9, (lead_score - base_score) / shift,
                                base_score * (1 - base_score / 100))"""
    return (
        df.withColumn("parts", shap_values)
        .withColumn("base_log_odds", lit(float(base_log_odds)))
        .withColumn(
            "shift", expr("aggregate(parts, 0D, (total, part) -> total + part)")
        )
        .selectExpr(
            "prospect_id",
            "base_log_odds",
            "shift",
            f"{build_score_sql('base_log_odds')} AS base_score",
            f"{build_score_sql('base_log_odds + shift')} AS lead_score",
            f"posexplode(sort_array(array({feature_structs}))) AS (place, entry)",
        )
        .selectExpr(
            "prospect_id",
            "entry.feature_name",
            "entry.feature_value",
            "place + 1 AS effect_rank",
            "entry.contribution",
            "base_log_odds",
            f"entry.contribution * {points_per_log_odds} AS score_points",
            "base_score",
            "lead_score",
        )
    )


def read_leaves(gbt_model: ConversionModel) -> Iterator[Leaf]:
    """Yield the leaves of all trees.

    PySpark does not expose tree nodes, so they are read from a saved copy of the model.
    """
    spark = gbt_model.encoding.categories.sparkSession
    model_dir = new_scratch_folder(spark, "trees")
    gbt_model.classifier.save(model_dir)
    nodes_df = spark.read.parquet(f"{model_dir}/data").selectExpr(
        "treeID", "nodeData.*", "nodeData.impurityStats[0] AS leads"
    )
    nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}

    def traverse(
        node: Row, weight: float, path: tuple[PathStep, ...]
    ) -> Iterator[Leaf]:
        if node.leftChild < 0:
            # Spark's GBT margin is half the log-odds.
            yield Leaf(2 * weight * node.prediction, path)
            return
        vector_index, (threshold,), _ = node.split
        for child_id, is_left in ((node.leftChild, True), (node.rightChild, False)):
            child = nodes[node.treeID, child_id]
            step = PathStep(vector_index, threshold, is_left, child.leads / node.leads)
            yield from traverse(child, weight, (*path, step))

    for tree_id, weight in enumerate(gbt_model.classifier.treeWeights):
        yield from traverse(nodes[tree_id, 0], weight, ())


def _compute_shapley_table(log_odds: float, cover_ratios: np.ndarray) -> np.ndarray:
    """Compute a leaf's Shapley values, indexed by feature and bitmask of features failing a split.

    If every other feature is present with probability t, a feature's expected marginal contribution
    is a polynomial in t whose integral from 0 to 1 is the Shapley value. Gauss-Legendre quadrature
    evaluates this integral exactly.
    """
    feature_count = len(cover_ratios)
    passes_splits = 1 - (
        np.arange(2**feature_count) >> np.arange(feature_count)[:, None] & 1
    )
    nodes, weights = np.polynomial.legendre.leggauss(feature_count)
    table = np.zeros(passes_splits.shape)
    for probability, weight in zip((nodes + 1) / 2, weights / 2, strict=True):
        pass_probabilities = (
            probability * passes_splits + (1 - probability) * cover_ratios[:, None]
        )
        table += weight * pass_probabilities.prod(axis=0) / pass_probabilities
    return log_odds * (passes_splits - cover_ratios[:, None]) * table


def _shapley_contributions(
    leaves: list[Leaf],
    vector_indices: list[int],
    encoded_names: list[str],
    values: Column,
) -> Column:
    """Return an array column containing each feature's Shapley value.

    ``values`` holds the elements of a lead's feature vector at ``vector_indices``.
    """
    vector_to_column = {
        vector_index: column for column, vector_index in enumerate(vector_indices)
    }
    vector_to_feature = {
        vector_index: next(
            index
            for index, name in enumerate(FEATURES)
            if encoded_names[vector_index].startswith(name)
        )
        for vector_index in vector_indices
    }
    lookups = []
    for log_odds, path in leaves:
        path_features = sorted({vector_to_feature[step.place] for step in path})
        cover_ratios, splits = np.ones(len(path_features)), []
        for vector_index, threshold, is_left, cover_ratio in path:
            bit = path_features.index(vector_to_feature[vector_index])
            cover_ratios[bit] *= cover_ratio
            splits.append(
                (vector_to_column[vector_index], threshold, is_left, 1 << bit)
            )
        if path_features:
            lookups.append(
                (splits, path_features, _compute_shapley_table(log_odds, cover_ratios))
            )
    feature_count = len(FEATURES)

    # The UDF closure captures only plain data, so executors do not need this package installed.
    @pandas_udf("array<double>")
    def compute_contributions(batch: pd.Series) -> pd.Series:
        columns = np.stack(batch.to_numpy(), axis=1)
        totals = np.zeros((feature_count, len(batch)))
        for splits, path_features, table in lookups:
            failed_mask = np.zeros(len(batch), dtype=np.intp)
            for column, threshold, is_left, bit in splits:
                failed_mask |= ((columns[column] <= threshold) != is_left) * bit
            for feature_index, values_by_mask in zip(path_features, table, strict=True):
                totals[feature_index] += values_by_mask[failed_mask]
        return pd.Series(list(totals.T))

    return compute_contributions(values)
