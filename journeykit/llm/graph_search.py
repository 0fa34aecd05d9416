"""Batched greedy beam search on a nearest-neighbour graph.

Each query keeps a beam of the best points seen so far. Every hop expands the best unexpanded nodes,
until most of the beam, including its entire top half, has been expanded.

A hop reaches thousands of points per query, so queries are shuffled to the points. The graph is
partitioned into *tiles*, each holding the vectors of a block of points and that block's inbound
edges. A tile receives the queries with their frontier nodes, scores those nodes' neighbours, and
returns the candidates that can enter a beam. Point vectors and edges are never shuffled per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence

from journeykit.llm.batches import (
    to_list_array,
    flatten_lists,
    sizes_to_offsets,
    is_run_start,
)
from journeykit.llm.neighbour_lists import (
    NEIGHBOUR_LIST_SCHEMA,
    PLACE,
    PLACE_BITS,
    TASK_LINKS,
    TASK_VECTOR_BYTES,
    Blocks,
    Entries,
    to_binary_array,
    group_by_block,
    item_counts,
    pack_by_block,
    unpack_column,
    vector_matrix,
)
from journeykit.llm.nn_descent import NeighbourGraph
from journeykit.llm.staging import stage
from journeykit.runtime import release_snapshots

EXPANSIONS_PER_HOP = 64
EXTRA_CANDIDATES = 48
QUERIES_PER_STEP = 64

_TILE_SCHEMA = (
    "block int, first long, vectors binary, sources binary, sizes binary, places binary"
)
# ``bar`` is the minimum score to enter the beam. ``follow`` is the frontier: nodes to expand next.
_BEAM_SCHEMA = (
    f"{NEIGHBOUR_LIST_SCHEMA}, vector binary, follow binary, bar float, is_open boolean"
)


@dataclass(frozen=True)
class TiledGraph:
    """A graph partitioned for search, with one row in ``tiles`` per block of points."""

    tiles: DataFrame
    blocks: Blocks
    dimensions: int

    @property
    def size(self) -> int:
        return self.blocks.size

    @classmethod
    def of(cls, graph: NeighbourGraph) -> "TiledGraph":
        """Partition ``graph`` into tiles, co-locating each edge with its destination point."""
        point_bytes = 4 * graph.dimensions + 8 * graph.max_links
        blocks = Blocks.of(graph.size, TASK_VECTOR_BYTES // point_bytes)

        def pack_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                edges, sizes = flatten_lists(batch["links"])
                block_ids, local_indices = np.divmod(edges, blocks.rows)
                edges = (
                    np.repeat(batch["owner"].to_numpy(), sizes) << PLACE_BITS
                    | local_indices
                )
                order = np.argsort(block_ids)
                yield from pack_by_block(
                    block_ids[order], links=edges[order]
                ).to_batches()

        edges = graph.points.select("owner", "links").mapInArrow(
            pack_edges, "block int, links binary"
        )
        points = blocks.addressed(graph.points.select("owner", "vector"))
        grouped = group_by_block(points, blocks.count).cogroup(
            group_by_block(edges, blocks.count)
        )
        return cls(
            stage(grouped.applyInArrow(_build_tile, _TILE_SCHEMA)),
            blocks,
            graph.dimensions,
        )


def init_beams(queries: DataFrame) -> DataFrame:
    """Create an empty beam for each query.

    ``queries`` has a zero-based ``owner`` id, a ``vector`` and the entry nodes in ``follow``.
    """

    def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                name: to_binary_array(*flatten_lists(batch[name]))
                for name in ("vector", "follow")
            }
            yield pa.record_batch({"owner": batch["owner"], **columns})

    queries = queries.select("owner", "vector", "follow")
    packed = queries.mapInArrow(
        pack_queries, "owner long, vector binary, follow binary"
    )
    return packed.withColumns(dict.fromkeys(("nodes", "scores", "fresh"), lit(b"")))


def search_graph(
    graph: TiledGraph, initial_beams: DataFrame, num_queries: int, width: int
) -> DataFrame:
    """Run beam search and return each query's final beam of up to ``width`` nodes.

    ``initial_beams`` comes from :func:`init_beams`, or from a narrower search to be resumed.
    """
    query_blocks = Blocks.of(num_queries, TASK_LINKS // (2 * width))

    def advance(beams: pa.Table, candidates: pa.Table) -> pa.Table:
        return _advance_beams(beams, candidates, width)

    active_beams, hops = initial_beams.withColumn("bar", expr("float('-inf')")), []
    while num_queries:
        beams, candidates = (
            group_by_block(
                query_blocks.addressed(df), min(query_blocks.count, num_queries)
            )
            for df in (
                active_beams,
                _generate_candidates(active_beams, num_queries, graph, width),
            )
        )
        hops.append(
            stage(beams.cogroup(candidates).applyInArrow(advance, _BEAM_SCHEMA))
        )
        active_beams = hops[-1].where("is_open")
        num_queries = active_beams.count()
    final_beams = stage(reduce(DataFrame.union, hops).where("NOT is_open"))
    release_snapshots(*hops)
    return final_beams


def get_top_nodes(beams: DataFrame, k: int) -> DataFrame:
    """Return each beam's ``owner`` and its top ``k`` ``nodes`` as an array."""

    def take_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = item_counts(batch, "nodes", np.int64)
            nodes = unpack_column(batch, "nodes", np.int64)[
                _positions_in_lists(sizes) < k
            ]
            node_lists = to_list_array(nodes, np.minimum(sizes, k))
            yield pa.record_batch({"owner": batch["owner"], "nodes": node_lists})

    return beams.select("owner", "nodes").mapInArrow(
        take_top_k, "owner long, nodes array<long>"
    )


def _build_tile(points: pa.Table, inbound: pa.Table) -> pa.Table:
    points = points.sort_by("owner")
    edges = np.sort(unpack_column(inbound, "links", np.int64))
    source_starts = np.flatnonzero(is_run_start(edges >> PLACE_BITS))
    arrays = {
        "vectors": vector_matrix(points),
        # Delta-encode the source ids so they compress well.
        "sources": np.diff(edges[source_starts] >> PLACE_BITS, prepend=0),
        "sizes": np.diff(source_starts, append=len(edges)).astype(np.int32),
        "places": edges.astype(PLACE),
    }
    packed = {
        name: pa.array([values.tobytes()], pa.binary())
        for name, values in arrays.items()
    }
    return pa.table(
        {"block": points["block"][:1], "first": points["owner"][:1], **packed}
    )


def _generate_candidates(
    beams: DataFrame, num_queries: int, graph: TiledGraph, width: int
) -> DataFrame:
    """Return the top-scoring neighbours of the frontier nodes, per query and tile.

    Point ids are assigned by hash, so a beam is spread evenly across tiles, and each tile returns
    up to twice its share plus a margin. If the queries do not fit in one task, they are salted
    (the ``lane`` column) and the tiles are replicated for each salt value.
    """
    num_tiles = graph.blocks.count
    dimensions = graph.dimensions
    max_candidates = min(width, 2 * width // num_tiles + EXTRA_CANDIDATES)
    query_bytes = 4 * dimensions + max(
        8 * EXPANSIONS_PER_HOP, 2 * width, 12 * max_candidates
    )
    num_salts = 1 + num_queries * query_bytes // TASK_VECTOR_BYTES

    def score_tile(tile: pa.Table, queries: pa.Table) -> pa.Table:
        return _score_tile_candidates(tile, queries, dimensions, max_candidates)

    queries = beams.select("owner", "vector", "follow", "bar")
    queries = queries.withColumn("block", explode(sequence(lit(0), lit(num_tiles - 1))))
    queries = queries.withColumn("lane", pmod(F.hash("owner"), lit(num_salts)))
    tiles = graph.tiles.withColumn(
        "lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    tiles, queries = (
        group_by_block(
            df.withColumn("block", expr(f"lane * {num_tiles} + block")),
            num_salts * num_tiles,
        )
        for df in (tiles, queries)
    )
    return tiles.cogroup(queries).applyInArrow(score_tile, NEIGHBOUR_LIST_SCHEMA)


def _score_tile_candidates(
    tile: pa.Table, queries: pa.Table, dimensions: int, max_candidates: int
) -> pa.Table:
    vectors = unpack_column(tile, "vectors", np.float32).reshape(-1, dimensions)
    query_vectors = unpack_column(queries, "vector", np.float32).reshape(-1, dimensions)
    top_indices = [np.empty(0, PLACE)]
    top_scores = [np.empty(0, np.float32)]
    thresholds = queries["bar"].to_numpy()
    for query, threshold, neighbours in zip(
        query_vectors, thresholds, _iter_neighbour_indices(tile, queries), strict=True
    ):
        scores = vectors.take(neighbours, axis=0) @ query
        (selected,) = (scores >= threshold).nonzero()
        if len(selected) > max_candidates:
            selected = selected[
                np.argpartition(-scores[selected], max_candidates)[:max_candidates]
            ]
        top_indices.append(neighbours[selected])
        top_scores.append(scores[selected])

    nodes = np.concatenate(top_indices).astype(np.int64) + tile["first"][0].as_py()
    columns = {
        "nodes": nodes,
        "scores": np.concatenate(top_scores),
        "fresh": np.ones(len(nodes), bool),
    }
    candidate_counts = np.array([len(indices) for indices in top_indices[1:]], np.int64)
    packed = {
        name: to_binary_array(values, candidate_counts)
        for name, values in columns.items()
    }
    return pa.table({"owner": queries["owner"], **packed})


def _iter_neighbour_indices(tile: pa.Table, queries: pa.Table) -> Iterator[np.ndarray]:
    """For each query, yield the distinct tile-local indices of its frontier nodes' neighbours."""
    sources = pd.Index(np.cumsum(unpack_column(tile, "sources", np.int64)))
    local_indices = unpack_column(tile, "places", PLACE)
    # Nodes with no edge into this tile get index -1, so append a sentinel size of 0.
    sizes = np.append(unpack_column(tile, "sizes", np.int32), 0)
    ends = np.cumsum(sizes)

    frontier_rows = sources.get_indexer(unpack_column(queries, "follow", np.int64))
    frontier_offsets = sizes_to_offsets(item_counts(queries, "follow", np.int64))
    for start in range(0, queries.num_rows, QUERIES_PER_STEP):
        offsets = frontier_offsets[start : start + QUERIES_PER_STEP + 1]
        rows = frontier_rows[offsets[0] : offsets[-1]]
        lengths, query_keys = (
            sizes[rows],
            np.arange(len(offsets), dtype=np.int32) << PLACE_BITS,
        )
        shifts = (ends[rows] - lengths.cumsum()).repeat(lengths)
        pairs = query_keys[:-1].repeat(np.diff(offsets)).repeat(lengths)
        pairs |= local_indices.take(shifts + np.arange(len(shifts)))
        pairs.sort()
        pairs = pairs[is_run_start(pairs)]
        neighbours = pairs.astype(PLACE)
        yield from (
            neighbours[a:b]
            for a, b in pairwise(np.searchsorted(pairs, query_keys).tolist())
        )


def _advance_beams(beams: pa.Table, candidates: pa.Table, width: int) -> pa.Table:
    beams = beams.sort_by("owner")
    owners = beams["owner"].to_numpy()
    entries = Entries.best([Entries.of(beams), Entries.of(candidates)], width)
    sizes = entries.sizes(owners)
    beam_ids = np.arange(len(owners))
    entry_beams = beam_ids.repeat(sizes)
    rank = _positions_in_lists(sizes)

    def count_per_beam(mask: np.ndarray) -> np.ndarray:
        return np.bincount(entry_beams[mask], minlength=len(owners))

    frontier_beams = beam_ids.repeat(item_counts(beams, "follow", np.int64))
    expanded_keys = (
        unpack_column(beams, "follow", np.int64) * len(owners) + frontier_beams
    )
    is_pending = entries.fresh
    is_pending &= ~pd.Index(entries.nodes * len(owners) + entry_beams).isin(
        expanded_keys
    )

    num_pending = count_per_beam(is_pending)
    is_active = count_per_beam(is_pending & (rank < width // 2)) > 0
    is_active |= (num_pending > 0) & (sizes - num_pending < 3 * width // 4)
    expand_next = is_pending.copy()
    expand_next[is_pending] = _positions_in_lists(num_pending) < max(
        EXPANSIONS_PER_HOP, width // 4
    )
    # A wider search resumes from the lowest-ranked nodes, whose neighbours did not fit in the beam.
    in_frontier = np.where(
        is_active[entry_beams],
        expand_next,
        rank >= sizes[entry_beams] - EXPANSIONS_PER_HOP,
    )
    thresholds = np.full(len(owners), -np.inf, np.float32)
    thresholds[sizes == width] = entries.scores[rank == width - 1]
    return (
        entries.lists(owners)
        .append_column("vector", beams["vector"])
        .append_column(
            "follow",
            to_binary_array(entries.nodes[in_frontier], count_per_beam(in_frontier)),
        )
        .append_column("bar", pa.array(thresholds))
        .append_column("is_open", pa.array(is_active))
    )


def _positions_in_lists(sizes: np.ndarray) -> np.ndarray:
    """Return each item's index within its own list, given the sizes of the concatenated lists."""
    return np.arange(sizes.sum()) - sizes_to_offsets(sizes)[:-1].repeat(sizes)
