"""Build a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour too. Each iteration
joins the graph with its reverse to form a neighbourhood per point, joins in the members' vectors,
and scores pairs of members as candidate edges. Only pairs with a new member are considered, and
only those that would improve a neighbour list are shuffled. Neighbourhoods have a fixed size, so a
hub costs no more than any other point.

Joins operate on blocks of points. A vector is sent to every block that references it, so it is
quantized to one byte per component for the shuffle. Quantization only affects which points are
linked: the graph retains the original vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, concat

from journeykit.llm.batches import to_list_array, is_run_start
from journeykit.llm.neighbour_lists import (
    PACKED_ENTRY_SCHEMA,
    NO_NODE,
    PLACE,
    TASK_LINKS,
    TASK_VECTOR_BYTES,
    Blocks,
    Entries,
    group_by_block,
    map_packs,
    pack_by_block,
    sample_nodes,
    unpack_column,
    vector_matrix,
)
from journeykit.llm.staging import stage
from journeykit.runtime import release_snapshots

PAIRS_PER_STEP = 1 << 20
LONG_RANGE_LINKS = 2
MAX_BLOCK_ROWS = 1 << 14

# Per-block state: neighbour lists, quantized member records, and the number of fresh entries.
_STATE_SCHEMA = f"{PACKED_ENTRY_SCHEMA}, members binary, changes long"
_NEIGHBOURHOOD_SCHEMA = "block int, links binary, fresh binary"


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph whose ``points`` have ``owner`` (0 to ``size`` - 1), ``vector`` and ``links``."""

    points: DataFrame
    size: int
    dimensions: int
    max_links: int


def build_graph(
    points: DataFrame,
    size: int,
    dimensions: int,
    degree: int = 48,
    convergence_threshold: float = 0.8,
    max_iterations: int = 12,
) -> NeighbourGraph:
    """Build an inner-product graph over ``points``, whose ``owner`` ids are assigned at random.

    Stops once the fraction of entries unchanged by an iteration reaches ``convergence_threshold``.
    Each point links to its neighbours, up to as many reverse neighbours, a few random points, and
    the next id. The next-id links form a ring, which keeps even isolated clusters reachable.
    """
    member_dtype = _member_dtype(dimensions)
    vectors_per_task = TASK_VECTOR_BYTES // member_dtype.itemsize
    links_per_task = (
        TASK_LINKS if size <= vectors_per_task else min(vectors_per_task, TASK_LINKS)
    )
    blocks = Blocks.of(size, min(links_per_task // (2 * degree), MAX_BLOCK_ROWS))
    points = points.select("owner", "vector")
    num_partitions = blocks.count

    def init_state(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("owner")
        members = _quantize_vectors(vector_matrix(rows))
        return _build_block_state(
            rows, _find_block_neighbours(rows, degree), members, blocks, degree
        )

    def generate_candidates(
        neighbourhoods: pa.Table, member_packs: pa.Table
    ) -> pa.Table:
        members = unpack_column(member_packs.sort_by("sender"), "members", member_dtype)
        batches = _propose_candidates(
            *_unpack_neighbourhoods(neighbourhoods, degree), members, degree
        )
        return pa.concat_tables(batch.packs(blocks) for batch in batches)

    def merge_candidates(state: pa.Table, candidates: pa.Table) -> pa.Table:
        existing = Entries.of_packs(state)
        existing = replace(existing, fresh=np.zeros_like(existing.fresh))
        top_entries = Entries.best([existing, Entries.of_packs(candidates)], degree)
        return _build_block_state(
            state,
            top_entries,
            unpack_column(state, "members", member_dtype),
            blocks,
            degree,
        )

    def to_adjacency_lists(neighbourhoods: pa.Table) -> pa.Table:
        links, _ = _unpack_neighbourhoods(neighbourhoods, degree)
        adjacency_lists = to_list_array(
            links[links != NO_NODE], (links != NO_NODE).sum(axis=1)
        )
        return pa.table(
            {
                "owner": blocks.owners(_get_block_id(neighbourhoods)),
                "links": adjacency_lists,
            }
        )

    states = stage(
        group_by_block(blocks.addressed(points), num_partitions).applyInArrow(
            init_state, _STATE_SCHEMA
        )
    )
    for iteration in range(max_iterations if size > 1 else 0):
        neighbourhoods = stage(_build_neighbourhoods(states, blocks, degree, iteration))
        members = _fetch_members(neighbourhoods, states, blocks, member_dtype)
        cogrouped = group_by_block(neighbourhoods, num_partitions).cogroup(
            group_by_block(members, num_partitions)
        )
        candidates = group_by_block(
            cogrouped.applyInArrow(generate_candidates, PACKED_ENTRY_SCHEMA),
            num_partitions,
        )
        updated_states = stage(
            group_by_block(states, num_partitions)
            .cogroup(candidates)
            .applyInArrow(merge_candidates, _STATE_SCHEMA)
        )
        release_snapshots(states, neighbourhoods)
        states = updated_states
        (num_changes,) = states.selectExpr("sum(changes)").first()
        if iteration and num_changes <= (1 - convergence_threshold) * size * degree:
            break

    neighbourhoods = _build_neighbourhoods(states, blocks, degree, max_iterations)
    linked_points = map_packs(
        neighbourhoods, to_adjacency_lists, "owner long, links array<long>"
    ).join(points, "owner")
    ring_link = array((col("owner") + 1) % size)
    links = array_distinct(
        concat("links", sample_nodes(LONG_RANGE_LINKS, size, salt=1), ring_link)
    )
    linked_points = stage(linked_points.select("owner", "vector", links.alias("links")))
    release_snapshots(states)
    return NeighbourGraph(
        linked_points, size, dimensions, 2 * degree + LONG_RANGE_LINKS + 1
    )


def _member_dtype(dimensions: int) -> np.dtype:
    """Return the member record dtype. ``bar`` is the score threshold to enter the point's list."""
    return np.dtype([("bar", "f4"), ("scale", "f4"), ("code", "i1", (dimensions,))])


def _quantize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Quantize to int8. ``scale * code`` preserves the norm, so rounding does not create hubs."""
    vectors, members = vectors.astype(float), np.zeros(
        len(vectors), _member_dtype(vectors.shape[1])
    )
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    codes = np.rint(127 * vectors / np.where(max_abs, max_abs, 1))
    members["code"] = codes
    members["scale"] = np.linalg.norm(vectors, axis=1) / np.linalg.norm(
        codes, axis=1
    ).clip(1)
    return members


def _get_block_id(rows: pa.Table) -> int:
    return rows["block"][0].as_py()


def _build_block_state(
    rows: pa.Table, entries: Entries, members: np.ndarray, blocks: Blocks, degree: int
) -> pa.Table:
    sizes = entries.sizes(blocks.owners(_get_block_id(rows)))
    members = members.copy()
    members["bar"] = -np.inf
    members["bar"][sizes == degree] = entries.scores[
        np.cumsum(sizes)[sizes == degree] - 1
    ]
    arrays = {**vars(entries), "members": members}
    packed_columns = {
        name: pa.array([values.tobytes()], pa.binary())
        for name, values in arrays.items()
    }
    return pa.table(
        {
            "block": rows["block"][:1],
            **packed_columns,
            "changes": [int(entries.fresh.sum())],
        }
    )


def _build_neighbourhoods(
    states: DataFrame, blocks: Blocks, degree: int, iteration: int
) -> DataFrame:
    """Combine each point's neighbour list with a sample of its reverse neighbours.

    Initial lists are local to their block, so iteration 0 uses random points to connect the blocks.
    """

    def sample_extra_neighbours(state: pa.Table) -> pa.Table:
        rng = np.random.default_rng([iteration, _get_block_id(state)])
        if iteration:
            forward = Entries.of_packs(state)
            owners = forward.nodes
            nodes = forward.owners
            fresh = forward.fresh
        else:
            owners = np.repeat(blocks.owners(_get_block_id(state)), degree)
            nodes = rng.integers(blocks.size, size=len(owners))
            fresh = np.ones(len(owners), bool)
        # Top-k by random score is a random sample, so hubs can be truncated before the shuffle.
        randomly_scored = Entries(
            owners, nodes, rng.random(len(owners), np.float32), fresh
        )
        return Entries.best([randomly_scored], degree).packs(blocks)

    def combine_neighbours(state: pa.Table, extra_neighbours: pa.Table) -> pa.Table:
        owners = blocks.owners(_get_block_id(state))
        links = np.full((len(owners), 2, degree), NO_NODE, np.int64)
        fresh = np.zeros(links.shape, bool)
        entries_by_direction = Entries.of_packs(state), Entries.best(
            [Entries.of_packs(extra_neighbours)], degree
        )
        for direction, entries in enumerate(entries_by_direction):
            is_filled = np.arange(degree) < entries.sizes(owners)[:, None]
            links[:, direction][is_filled], fresh[:, direction][is_filled] = (
                entries.nodes,
                entries.fresh,
            )
        return pack_by_block(owners // blocks.rows, links=links, fresh=fresh)

    entries = states.drop("members", "changes")
    extra_neighbours = group_by_block(
        map_packs(entries, sample_extra_neighbours, PACKED_ENTRY_SCHEMA), blocks.count
    )
    return (
        group_by_block(entries, blocks.count)
        .cogroup(extra_neighbours)
        .applyInArrow(combine_neighbours, _NEIGHBOURHOOD_SCHEMA)
    )


def _unpack_neighbourhoods(
    neighbourhoods: pa.Table, degree: int
) -> tuple[np.ndarray, np.ndarray]:
    links = unpack_column(neighbourhoods, "links", np.int64)
    fresh = unpack_column(neighbourhoods, "fresh", np.bool_)
    return links.reshape(-1, 2 * degree), fresh.reshape(-1, 2 * degree)


def _fetch_members(
    neighbourhoods: DataFrame, states: DataFrame, blocks: Blocks, member_dtype: np.dtype
) -> DataFrame:
    """Fetch the members each block needs from every ``sender``, deduplicated and sorted by id."""

    def build_requests(pack: pa.Table) -> pa.Table:
        nodes = np.sort(unpack_column(pack, "links", np.int64))
        block_ids, offsets = np.divmod(
            nodes[is_run_start(nodes) & (nodes != NO_NODE)], blocks.rows
        )
        requests = pack_by_block(block_ids, places=offsets.astype(PLACE))
        return requests.append_column(
            "sender", pa.repeat(pack["block"][0], requests.num_rows)
        )

    def serve_requests(state: pa.Table, requests: pa.Table) -> pa.Table:
        members = unpack_column(state, "members", member_dtype)
        requested_offsets = (
            np.frombuffer(data, PLACE) for data in requests["places"].to_pylist()
        )
        packs = pa.array(
            [members.take(offsets).tobytes() for offsets in requested_offsets],
            pa.binary(),
        )
        return pa.table(
            {"block": requests["sender"], "sender": requests["block"], "members": packs}
        )

    requests = group_by_block(
        map_packs(
            neighbourhoods, build_requests, "block int, places binary, sender int"
        ),
        blocks.count,
    )
    members_by_block = group_by_block(states.select("block", "members"), blocks.count)
    return members_by_block.cogroup(requests).applyInArrow(
        serve_requests, "block int, sender int, members binary"
    )


def _find_block_neighbours(points: pa.Table, degree: int) -> Entries:
    """Find each point's exact nearest neighbours within its block.

    A block is a random sample, so these make better initial neighbours than random points.
    """
    owners = points["owner"].to_numpy()
    vectors = vector_matrix(points)
    k = min(degree, len(owners) - 1)
    batch_size = max(PAIRS_PER_STEP // len(owners), 1)
    parts = []
    for start in range(0, len(owners), batch_size):
        scores = vectors[start : start + batch_size] @ vectors.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        top_indices = np.argpartition(-scores, k, axis=1)[:, :k]
        top_scores = np.take_along_axis(scores, top_indices, axis=1).ravel()
        sources = np.repeat(owners[start : start + batch_size], k)
        parts.append(Entries.found(sources, owners[top_indices].ravel(), top_scores))
    return Entries.best(parts, degree)


def _propose_candidates(
    links: np.ndarray, fresh: np.ndarray, members: np.ndarray, degree: int
) -> Iterator[Entries]:
    """Yield candidate edges in batches, sorting each batch once.

    ``members`` must hold one record per distinct node in ``links``, sorted by node id.
    """
    member_indices = np.full(links.shape, NO_NODE, np.int32)
    width = links.shape[1]
    member_indices[links != NO_NODE], nodes = pd.factorize(
        links[links != NO_NODE], sort=True
    )
    parts = []
    num_buffered = 0
    batch_size = max(PAIRS_PER_STEP // width**2, 1)
    for start in range(0, len(links), batch_size):
        neighbours = member_indices[start : start + batch_size]
        is_fresh = fresh[start : start + batch_size]
        batch_members = members.take(neighbours)
        vectors = batch_members["code"].astype(np.float32)
        vectors *= batch_members["scale"][:, :, None]
        scores = vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
        thresholds = np.where(neighbours == NO_NODE, np.inf, batch_members["bar"])
        pair_indices = np.flatnonzero(scores > thresholds[:, :, None])
        source_indices = pair_indices // width
        target_indices = (
            pair_indices - (source_indices - source_indices // width) * width
        )
        sources = neighbours.take(source_indices)
        targets = neighbours.take(target_indices)
        is_candidate = (
            (is_fresh.take(source_indices) | is_fresh.take(target_indices))
            & (targets != sources)
            & (targets != NO_NODE)
        )
        parts.append(
            Entries.found(
                sources[is_candidate],
                targets[is_candidate],
                scores.take(pair_indices[is_candidate]),
            )
        )
        num_buffered += len(parts[-1].nodes)
        if num_buffered > TASK_LINKS or start + batch_size >= len(links):
            top_entries = Entries.best(parts, degree)
            parts, num_buffered = [], 0
            yield replace(
                top_entries,
                owners=nodes.take(top_entries.owners),
                nodes=nodes.take(top_entries.nodes),
            )
