"""Approximate maximum inner product search, with recall measured at run time.

Identical vectors are deduplicated into one point, :mod:`nn_descent` builds the graph, and
:mod:`graph_search` traverses it in single precision. Candidates are then reranked by exact score.
The required beam width depends on the data, so a fixed-size query sample is also answered by brute
force, and the width is doubled until recall reaches the target. The brute-force results serve only
as ground truth and are never returned.
"""

import logging
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_max,
    array_min,
    array_repeat,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    size,
    sort_array,
    transform,
    xxhash64,
)

from journeykit.llm.graph_search import (
    TiledGraph,
    get_top_nodes,
    init_beams,
    search_graph,
)
from journeykit.llm.neighbour_lists import sample_nodes, vector_matrix
from journeykit.llm.nn_descent import build_graph
from journeykit.llm.spans import let
from journeykit.llm.staging import stage
from journeykit.operators.ordering import add_row_numbers
from journeykit.runtime import run_with_snapshot_cleanup, release_snapshots

RANDOM_ENTRY_POINTS = 8
MAX_BEAM_WIDTH = 8192

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

log = logging.getLogger(__name__)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    degree: int = 48,
    beam_width: int = 128,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Only ``vec_id`` and ``embedding`` are read from either input. Returns ``query_id``, a one-based
    ``rank``, ``vec_id`` and ``score``, the inner product in double precision. Ties go to the
    smaller id, and a query never matches the row with its own id. A query with fewer than ``k``
    candidates returns them all, and one with none returns no rows.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or
    non-finite value. For duplicate ids, the lexicographically smallest vector is kept. Shorter
    vectors are zero-padded. The index is released afterwards; use :class:`VectorIndex` to reuse it.
    """

    def index_and_search() -> DataFrame:
        valid_vectors = prepare_vectors(vectors)
        valid_queries = prepare_vectors(queries)
        if valid_vectors.isEmpty() or valid_queries.isEmpty():
            return stage(vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA))
        return VectorIndex.build(valid_vectors, k, degree).search(
            valid_queries, beam_width
        )

    return run_with_snapshot_cleanup(index_and_search)


def prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Stage valid vectors, deduplicated by ``vec_id`` and cast to doubles in column ``exact``."""
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) vec_id", "CAST(embedding AS array<double>) exact"
    )
    valid_vectors = typed_vectors.filter(
        """vec_id IS NOT NULL AND exists(exact, x -> x <> 0)
        AND forall(exact, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    )
    return stage(valid_vectors.groupBy("vec_id").agg(F.min("exact").alias("exact")))


@dataclass(frozen=True)
class VectorIndex:
    """A reusable graph index over ``rows``. ``points`` maps each node to its vector ``ids``."""

    rows: DataFrame
    points: DataFrame
    graph: TiledGraph
    k: int

    @classmethod
    def build(cls, vectors: DataFrame, k: int, degree: int) -> "VectorIndex":
        """Build a top-``k`` index from the non-empty output of :func:`prepare_vectors`."""
        dimensions, max_abs = vectors.agg(
            F.max(size("exact")), F.max(_max_abs_component())
        ).first()
        vectors = _resize_vectors(vectors, dimensions)
        # Among duplicate vectors, only the k + 1 with the smallest ids can appear in a result.
        duplicate_rank = row_number().over(
            Window.partitionBy("exact").orderBy("vec_id")
        )
        eligible = vectors.withColumn("nth", duplicate_rank).filter(col("nth") <= k + 1)
        deduplicated = eligible.groupBy("exact").agg(
            sort_array(collect_list("vec_id")).alias("ids")
        )
        points, num_points = _assign_owner_ids(deduplicated, "ids")
        scaled_points = points.withColumn("vector", _scale_vector(lit(max_abs)))
        graph = build_graph(scaled_points, num_points, dimensions, degree)
        tiled_graph = TiledGraph.of(graph)
        release_snapshots(graph.points)
        log.info("Linked %d points", num_points)
        return cls(vectors, points, tiled_graph, k)

    def search(
        self,
        queries: DataFrame,
        beam_width: int,
        min_recall: float = 0.93,
        sample_size: int = 200,
    ) -> DataFrame:
        """Search one or more prepared queries, measuring recall on a hash-based sample of them."""
        exact_matches = self.points.selectExpr("exact", "owner AS twin")
        queries = _resize_vectors(queries, self.graph.dimensions).join(
            exact_matches, "exact", "left"
        )
        queries, num_queries = _assign_owner_ids(queries, "vec_id")
        entry_points = array_append(
            sample_nodes(RANDOM_ENTRY_POINTS, self.graph.size, 2), col("twin")
        )
        initial_beams = init_beams(
            queries.withColumns(
                {
                    "vector": _scale_vector(_max_abs_component()),
                    "follow": array_compact(entry_points),
                }
            )
        )
        sample_queries = queries.filter(col("owner") < sample_size)
        ground_truth = stage(exact_neighbours(self.rows, sample_queries, self.k))

        width = max(beam_width, 2 * self.k + 2)
        while True:
            beams = search_graph(self.graph, initial_beams, num_queries, width)
            release_snapshots(initial_beams)
            sample_beams = beams.filter(col("owner") < sample_size)
            results = stage(
                _rerank_exact(sample_beams, sample_queries, self.points, self.k)
            )
            recall = measure_recall(results, ground_truth)
            log.info("A beam of %d has a recall of %.3f", width, recall)
            if recall >= min_recall or width >= min(self.graph.size, MAX_BEAM_WIDTH):
                break
            initial_beams, width = beams, 2 * width
            release_snapshots(results)
        if recall < min_recall:
            warnings.warn(
                f"Recall is only {recall:.3f}. Raise the graph's degree.", stacklevel=2
            )
        if num_queries > sample_size:
            release_snapshots(results)
            results = stage(_rerank_exact(beams, queries, self.points, self.k))
        release_snapshots(beams, ground_truth)
        return results


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Find the exact top ``k`` by brute force. ``queries`` must be small enough to collect."""
    query_rows = queries.select("vec_id", "exact").collect()
    query_ids = np.array([row.vec_id for row in query_rows], dtype=np.int64)
    query_matrix = np.array([row.exact for row in query_rows])

    def select_batch_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = query_matrix @ vector_matrix(batch, "exact").T
            top_indices = np.argsort(-scores, axis=1)[:, : k + 1]
            yield pa.record_batch(
                {
                    "query_id": np.repeat(query_ids, top_indices.shape[1]),
                    "vec_id": batch["vec_id"].to_numpy()[top_indices].ravel(),
                    "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
                }
            )

    return _select_top_k(
        vectors.mapInArrow(
            select_batch_candidates, "query_id long, vec_id long, score double"
        ),
        k,
    )


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours found, counting tied scores as matches."""
    thresholds = ground_truth.groupBy("query_id").agg(F.min("score").alias("bar"))
    matches = results.join(thresholds, "query_id").filter(
        "score >= bar - 1e-12 * abs(bar)"
    )
    expected_count = ground_truth.count()
    return matches.count() / expected_count if expected_count else 1.0


def _resize_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    padded = concat("exact", array_repeat(lit(0.0), dimensions - size("exact")))
    return vectors.withColumn("exact", F.slice(padded, 1, dimensions))


def _max_abs_component() -> Column:
    return greatest(array_max("exact"), -array_min("exact"), lit(np.finfo(float).tiny))


def _scale_vector(magnitude: Column) -> Column:
    """Divide by ``magnitude`` and cast to float. Inner products stay finite and in order."""
    return let(
        magnitude, lambda scale: transform("exact", lambda x: (x / scale).cast("float"))
    )


def _assign_owner_ids(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    numbered, count = add_row_numbers(df, [xxhash64(key), key], "owner")
    return numbered.withColumn("owner", col("owner") - 1), count


def _rerank_exact(
    beams: DataFrame, queries: DataFrame, points: DataFrame, k: int
) -> DataFrame:
    query_vectors = queries.selectExpr("owner", "vec_id AS query_id", "exact AS query")
    top_nodes = get_top_nodes(beams, 2 * k + 2)
    candidates = top_nodes.join(query_vectors, "owner").select(
        "query_id", "query", explode("nodes").alias("owner")
    )
    score_expr = "aggregate(zip_with(query, exact, (a, b) -> a * b), 0D, (sum, x) -> sum + x) AS score"
    scored = candidates.join(points, "owner").selectExpr(
        "query_id", "explode(ids) vec_id", score_expr
    )
    return _select_top_k(scored, k)


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scored.filter("vec_id <> query_id").withColumn("rank", rank)
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
