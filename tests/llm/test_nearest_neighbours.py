"""Tests for the neighbour graph and nearest neighbour search against brute-force results."""

from itertools import product

import numpy as np
import pytest

from journeykit.llm import graph_search, nn_descent
from journeykit.llm.nearest_neighbours import nearest_neighbours
from journeykit.llm.neighbour_lists import Entries
from journeykit.llm.nn_descent import build_graph
from tests.llm.corpus import create_df, assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_nn_descent_meets_recall_target(spark):
    matrix = np.random.default_rng(0).normal(size=(1500, 8)).astype(np.float32)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    points_df = create_df(
        spark, enumerate(matrix.tolist()), "owner long, vector array<float>"
    )
    graph = build_graph(points_df, *matrix.shape, degree=10)
    true_neighbours = np.argsort(-matrix @ matrix.T, axis=1)[:, 1:11]
    recalls = [
        np.isin(true_neighbours[row.owner], row.links).mean()
        for row in graph.points.collect()
    ]
    assert len(recalls) == 1500 and np.mean(recalls) > 0.9


def test_search_meets_recall_target_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 1.5, (3000, 1))
    matrix[::3] = matrix[0]
    vectors_df = create_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = nearest_neighbours(
        vectors_df, queries_df, k=5, degree=12, beam_width=16
    )

    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    fifth_best_scores = np.sort(scores, axis=1)[:, -5]
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == list(
        product(range(0, 3000, 20), range(1, 6))
    )
    assert [row.score for row in rows] == pytest.approx(
        [scores[row[0], row[2]] for row in rows]
    )
    assert (
        np.mean([row.score >= fifth_best_scores[row.query_id] - 1e-9 for row in rows])
        >= 0.9
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [2.0]),
        (1, [2.0, 5.0]),
        (3, [-1e200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS owner", "1 AS score", "1 AS exact"
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_same_rows(
        result_df.collect(), [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1e200)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_neighbours_without_candidates(spark, rows):
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    result_df = nearest_neighbours(vectors_df, vectors_df)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.isEmpty()
    )


@pytest.mark.parametrize("spacing", [1, 1 << 27])
def test_best_entries_match_full_sort(spacing):
    rng = np.random.default_rng(2)
    owners = rng.integers(5, 25, 500)
    nodes = rng.integers(3, 40, 500)
    scores = ((owners * nodes % 9 - 6) / 4).astype(np.float32)
    entries = Entries(owners, nodes * spacing, scores, rng.random(500) < 0.5)

    neighbours_by_owner = {}
    for row in sorted(
        zip(*vars(entries).values(), strict=True), key=lambda r: (r[0], -r[2], r)
    ):
        neighbours_by_owner.setdefault(row[0], {}).setdefault(row[1], row)
    expected = [
        row for rows in neighbours_by_owner.values() for row in list(rows.values())[:16]
    ]
    assert (
        list(zip(*vars(Entries.best([entries], 16)).values(), strict=True)) == expected
    )


def test_batching_candidates_does_not_change_neighbour_lists(monkeypatch):
    rng = np.random.default_rng(3)
    links = rng.permutation(np.arange(800) % 100).reshape(100, 8)
    quantized_vectors = nn_descent._quantize_vectors(rng.normal(size=(100, 4)))
    monkeypatch.setattr(nn_descent, "PAIRS_PER_STEP", 640)
    (unbatched,) = nn_descent._propose_candidates(
        links, links > 0, quantized_vectors, degree=4
    )
    monkeypatch.setattr(nn_descent, "TASK_LINKS", 300)
    batches = list(
        nn_descent._propose_candidates(links, links > 0, quantized_vectors, degree=4)
    )
    assert len(batches) > 1
    assert Entries.best(batches, 4).nodes.tolist() == unbatched.nodes.tolist()


def test_beams_are_staged_without_array_columns(spark, monkeypatch):
    staged_dfs = []
    original_stage = graph_search.stage
    monkeypatch.setattr(
        graph_search, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    vectors_df = create_df(spark, [(0, [1.0, 0.0]), (1, [2.0, 1.0])], VECTORS_SCHEMA)
    assert_same_rows(
        nearest_neighbours(vectors_df, vectors_df).collect(),
        [(0, 1, 1, 2.0), (1, 1, 0, 2.0)],
    )
    assert staged_dfs and not any(
        "array" in df.schema.simpleString() for df in staged_dfs
    )
