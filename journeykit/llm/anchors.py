"""Find candidate duplicate passages and assign partition keys that co-locate identical windows.

Each byte window selects a substring as its *anchor*, based only on its content (mod-sampling: Groot
Koerkamp and Pibiri, 2024). Adjacent windows usually select the same one, so a text has about one
anchor per 15 bytes. Identical windows have identical anchors, so a window whose anchor occurs in no
other text cannot be a duplicate and is pruned before indexing. Hash collisions only add candidates.

An anchor's *route* is a partition key identifying the text segment where it first occurs. Identical
windows share a route, as do consecutive windows of a copied passage, so it is shuffled as a unit.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from journeykit.llm.batches import chunk_bounds, sizes_to_offsets, is_run_start
from journeykit.llm.staging import stage
from journeykit.runtime import release_snapshots

MIN_WINDOW = 8
TEXT_BYTES_PER_CHUNK = 4 << 20
WINDOWS_PER_PASS = 1 << 16
RUNS_PER_BUCKET = 1 << 18
SEGMENT_BYTES = 1 << 12
ANCHORS_PER_PASSAGE = 16

# A run is a sequence of consecutive windows in one text that share an anchor. An anchor's first run
# in a chunk is its leader and records whether other texts in the chunk share the anchor. To avoid
# skew on frequent anchors, only leaders are bucketed by anchor; they return the route to the chunk.
_RUN_DTYPE = np.dtype(
    [("anchor", "i8"), ("id", "i8"), ("start", "i4"), ("windows", "u2"), ("role", "u1")]
)
_LEADS_ALONE, _LEADS_OTHERS, _FOLLOWS = range(3)
_ROUTED_RUN_SCHEMA = (
    "anchor long, id long, start int, windows int, route long, chunk long"
)
_MERGED_RUN_SCHEMA = "id long, start int, end int, route long"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def get_anchor_candidate_count(window_size: int) -> int:
    """Return the number of candidate anchors per window that keeps anchors long and sparse."""
    return max((window_size - 6) // 2, 1)


def find_candidate_passages(
    texts: DataFrame, window_size: int, num_candidates: int
) -> DataFrame:
    """Return ``(id, start, end, route)`` passages covering every window shared by multiple ids.

    ``texts`` has a long ``id`` and binary ``data``. If ``num_candidates`` is 1, each window is its
    own anchor. Boundaries are content-defined, so near-duplicates mostly yield identical passages.
    """
    runs = _find_shared_runs(texts, window_size, num_candidates)
    merged_runs = runs.groupBy("chunk").applyInArrow(_merge_runs, _MERGED_RUN_SCHEMA)
    passages = stage(merged_runs.withColumn("end", col("end") + (window_size - 1)))
    release_snapshots(runs)
    return passages


def compute_anchor_runs(
    texts: list[bytes], ids: np.ndarray, window_size: int, num_candidates: int
) -> np.ndarray:
    """Return the anchor runs for all windows fully contained in one of ``texts``."""
    offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
    padded = b"".join([*texts, bytes(window_size + 8)])
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    past_last_window = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.zeros(offsets[-1] + 1, dtype=bool)
    is_boundary[offsets] = is_boundary[past_last_window] = True

    run_batches = [np.empty(0, _RUN_DTYPE)]
    for base in range(0, offsets[-1], WINDOWS_PER_PASS):
        count = min(WINDOWS_PER_PASS, offsets[-1] - base)
        anchor_starts = base + _choose_anchors(
            words[base:], count, window_size, num_candidates
        )
        starts = np.flatnonzero(
            is_run_start(anchor_starts) | is_boundary[base : base + count]
        )
        anchors = _hash_substrings(
            words, anchor_starts[starts], window_size - num_candidates + 1
        )
        # Periodic text selects the same anchor at successive positions. Treat these as one run.
        is_new_run = (
            is_run_start(anchors, starts // SEGMENT_BYTES) | is_boundary[base + starts]
        )
        starts = starts[is_new_run]
        text_idx = np.searchsorted(offsets, base + starts, side="right") - 1
        runs = np.zeros(len(starts), _RUN_DTYPE)
        runs["anchor"] = anchors[is_new_run]
        runs["id"], runs["start"] = ids[text_idx], base + starts - offsets[text_idx]
        runs["windows"] = np.diff(starts, append=count)
        run_batches.append(runs.compress(base + starts < past_last_window[text_idx]))
    return np.concatenate(run_batches)


def _choose_anchors(
    words: np.ndarray, count: int, window_size: int, num_candidates: int
) -> np.ndarray:
    """Return each window's anchor start: its minimizer's offset modulo ``num_candidates``."""
    starts = np.arange(count)
    if num_candidates == 1:
        return starts
    num_grams = 2 * num_candidates
    position_mask = np.uint64(0xFFFFFFFF)
    gram_mask = np.uint64((1 << 8 * (window_size - num_grams + 1)) - 1)
    minimizers = (
        (words[: count + num_grams - 1] & gram_mask) * _HASH_MULTIPLIER
    ) & ~position_mask
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    covered = 1
    while step := min(covered, num_grams - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    positions = (minimizers & position_mask).view(np.int64)
    return positions - num_candidates * (positions - starts >= num_candidates)


def _hash_substrings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return _hash(
        *(words[starts + offset] for offset in (*range(0, length - 8, 8), length - 8))
    )


def _hash(*columns: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = (hashes ^ column.astype(np.uint64)) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def _find_shared_runs(
    texts: DataFrame, window_size: int, num_candidates: int
) -> DataFrame:
    """Return all follower runs and the routed leader runs of shared anchors, tagged by ``chunk``.

    Runs are shuffled as packed arrays because one Spark row per run takes three times the space.
    """
    (total_bytes,) = texts.agg(F.sum(F.length("data"))).first()
    buckets = 1 + (total_bytes or 0) * 3 // (2 * num_candidates + 1) // RUNS_PER_BUCKET
    chunk_bytes = min(TEXT_BYTES_PER_CHUNK, RUNS_PER_BUCKET * num_candidates)

    def bucket_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(batch["data"], chunk_bytes):
                chunk = batch[start:end]
                data = chunk["data"].to_pylist()
                ids = chunk["id"].to_numpy()
                yield _partition_runs(
                    compute_anchor_runs(data, ids, window_size, num_candidates), buckets
                )

    # Leader selection depends on chunking, so sort to make chunks deterministic on task retry.
    sorted_texts = texts.select("id", "data").sortWithinPartitions("id", "data")
    bucketed_runs = sorted_texts.mapInArrow(
        bucket_runs, "bucket long, chunk long, runs binary"
    )
    return stage(
        bucketed_runs.groupBy("bucket").applyInArrow(_route_runs, _ROUTED_RUN_SCHEMA)
    )


def _partition_runs(runs: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Bucket leaders by anchor and followers by position, so frequent passages cause no skew."""
    runs = runs.take(_argsort_by_anchor(runs))
    runs = runs.compress(
        is_run_start(runs["anchor"], runs["id"], runs["start"], runs["windows"])
    )
    is_leader = is_run_start(runs["anchor"])
    is_shared = _any_per_anchor(is_run_start(runs["id"]) & ~is_leader, is_leader)
    runs["role"] = np.where(
        is_leader, np.where(is_shared, _LEADS_OTHERS, _LEADS_ALONE), _FOLLOWS
    )

    bucket = (
        np.where(is_leader, runs["anchor"], _hash(runs["id"], runs["start"] >> 12))
        % buckets
    )
    order = np.argsort(bucket)
    starts = np.flatnonzero(is_run_start(bucket[order]))
    packs = [pack.tobytes() for pack in np.split(runs.take(order), starts)[1:]]
    # Chunk id collisions are harmless because an anchor has the same route in every chunk.
    chunk_ids = _hash(runs["anchor"][:1], runs["id"][:1]).repeat(len(packs))
    return pa.record_batch(
        {
            "bucket": bucket[order[starts]],
            "chunk": chunk_ids,
            "runs": pa.array(packs, pa.binary()),
        }
    )


def _route_runs(packs: pa.Table) -> pa.Table:
    runs = np.frombuffer(b"".join(packs["runs"].to_pylist()), _RUN_DTYPE)
    sizes = pc.binary_length(packs["runs"]).to_numpy() // _RUN_DTYPE.itemsize
    chunks = packs["chunk"].to_numpy().repeat(sizes)
    follower_idx = np.flatnonzero(runs["role"] == _FOLLOWS)
    leader_idx = np.flatnonzero(runs["role"] != _FOLLOWS)
    leader_idx = leader_idx[_argsort_by_anchor(runs.take(leader_idx))]
    leaders = runs.take(leader_idx)
    is_first = is_run_start(leaders["anchor"])
    in_other_text = (is_run_start(leaders["id"]) & ~is_first) | (
        leaders["role"] == _LEADS_OTHERS
    )
    is_shared = _any_per_anchor(in_other_text, is_first)
    leaders = leaders.compress(is_shared)
    is_first = is_first[is_shared]
    segment_keys = _hash(leaders["id"], leaders["start"] // SEGMENT_BYTES)[is_first]

    def to_table(indices: np.ndarray, route: pa.Array) -> pa.Table:
        rows = runs.take(indices)
        columns = {
            name: np.ascontiguousarray(rows[name]) for name in ("anchor", "id", "start")
        }
        windows = rows["windows"].astype(np.int32)
        return pa.table(
            {**columns, "windows": windows, "route": route, "chunk": chunks[indices]}
        )

    routed = to_table(
        leader_idx[is_shared], pa.array(segment_keys[np.cumsum(is_first) - 1])
    )
    return pa.concat_tables(
        [routed, to_table(follower_idx, pa.nulls(len(follower_idx), pa.int64()))]
    )


def _merge_runs(runs: pa.Table) -> pa.Table:
    """Propagate each leader's route to its followers and merge contiguous runs."""
    leaders = runs.filter(runs["route"].is_valid())
    routes = leaders["route"].take(pc.index_in(runs["anchor"], leaders["anchor"]))
    routed = (
        runs.drop_columns("route")
        .append_column("route", routes)
        .filter(routes.is_valid())
    )
    order = np.lexsort((routed["start"].to_numpy(), routed["id"].to_numpy()))
    anchors, ids, starts, windows, routes = (
        routed[name].to_numpy()[order]
        for name in ("anchor", "id", "start", "windows", "route")
    )
    ends = starts + windows
    is_cut_point = anchors % ANCHORS_PER_PASSAGE == 0
    is_start = is_run_start(ids, routes, starts // (4 * SEGMENT_BYTES))
    is_start[1:] |= (starts[1:] > ends[:-1]) | (is_cut_point[1:] & ~is_cut_point[:-1])
    ends = np.maximum.reduceat(ends, np.flatnonzero(is_start))
    return pa.table(
        {
            "id": ids[is_start],
            "start": starts[is_start],
            "end": ends,
            "route": routes[is_start],
        }
    )


def _argsort_by_anchor(runs: np.ndarray) -> np.ndarray:
    """Argsort by anchor, id and start. Most anchors are unique and need only the first sort key."""
    order = np.argsort(runs["anchor"])
    is_group_start = is_run_start(runs["anchor"][order])
    tie_idx = np.flatnonzero(_any_per_anchor(~is_group_start, is_group_start))
    ties = runs.take(order[tie_idx])
    order[tie_idx] = order[tie_idx][
        np.lexsort((ties["start"], ties["id"], ties["anchor"]))
    ]
    return order


def _any_per_anchor(flags: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    group_ids = np.cumsum(is_group_start) - 1
    return np.bincount(group_ids, flags)[group_ids] > 0
