"""Per-shard Burrows-Wheeler transforms (BWT), merged by interleave refinement.

Each shard's suffixes are sorted once, in a separate task, and never compared again. The merge
maintains an *interleave*, which records the source shard of each merged row, and refines it in
passes over the transforms, each a few bytes deeper (Holt and McMillan, 2014). The pass in which two
adjacent rows diverge gives their longest common prefix, or LCP (Egidi and Manzini, 2017).

A shard is the concatenation of its passages, treated as a cyclic string. No separator is needed, as
windows that cross a passage boundary are ignored. Sorting only needs to go as deep as the window.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from journeykit.llm.batches import (
    to_list_array,
    flatten_lists,
    sizes_to_offsets,
    is_run_start,
)

SHARDS_PER_MERGE = 8

_SHARD_SCHEMA = (
    "bucket long, transform binary, suffixes binary, "
    "ids array<long>, doc_ids array<long>, sizes array<long>"
)
_SPAN_SCHEMA = "id long, start int, end int"
_NO_DOCUMENT = np.iinfo(np.int64).max


def find_repeats_within_buckets(passages: DataFrame, window_size: int) -> DataFrame:
    """Return passage spans ``(id, start, end)`` that occur in an earlier document in the bucket.

    ``passages`` has ``bucket``, ``id``, ``doc_id`` and binary ``data``. A span is a run of windows
    that each occur in a passage with a smaller ``doc_id``. A single task merges a bucket's shards
    and needs about 60 bytes of memory per input byte.
    """

    def build_index(shard: pa.Table) -> pa.Table:
        return _index_shard(shard, window_size)

    def merge_shards(shards: pa.Table) -> pa.Table:
        return _find_repeats(shards, window_size)

    sharded = passages.select("bucket", "id", "doc_id", "data").withColumn(
        "shard", pmod(xxhash64("doc_id"), lit(SHARDS_PER_MERGE))
    )
    shards = sharded.groupBy("bucket", "shard").applyInArrow(build_index, _SHARD_SCHEMA)
    return shards.groupBy("bucket").applyInArrow(merge_shards, _SPAN_SCHEMA)


def sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return cyclic rotation offsets sorted by the first ``depth`` bytes, using prefix doubling."""
    wrapped = np.resize(text, len(text) + 8)
    keys = np.ndarray(len(text), ">u8", wrapped, strides=1).astype(np.uint64)
    order, sorted_depth = np.argsort(keys), 8
    while sorted_depth < depth:
        ranks = np.empty(len(text), np.uint64)
        ranks[order] = np.cumsum(is_run_start(keys[order]))
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks << np.uint64(32) | np.roll(ranks, -step)
        order = np.argsort(keys)
        sorted_depth = sorted_depth + step
    return order


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int, max_stride: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard interleave and each row's LCP length with the previous row.

    Rows that share their first h bytes form an interval. Each pass packs a row's preceding bytes,
    interval number and shard into a 64-bit key and sorts the keys, which gives the intervals and
    interleave for a larger h. A pass consumes as many bytes as fit in the key, so LCP lengths are
    rounded down to that stride, except that lengths of ``depth`` or more are reported as ``depth``.
    """
    sizes = [len(transform) for transform in transforms]
    shard_bits = (len(sizes) - 1).bit_length()
    position_bits = sum(sizes).bit_length() + shard_bits
    stride = min(max_stride, (64 - position_bits) // 8)
    preceding = np.concatenate(
        [_get_preceding_bytes(transform, stride) for transform in transforms]
    )
    preceding <<= position_bits

    interleave = np.repeat(np.arange(len(sizes), dtype=np.uint8), sizes)
    is_interval_start = np.zeros(len(preceding), dtype=bool)
    lcp = np.zeros(len(preceding), dtype=np.min_scalar_type(depth))
    for sorted_depth in range(0, depth, stride):
        step = min(stride, depth - sorted_depth)
        keys = apply_interleave(preceding, interleave)
        keys &= (1 << 8 * step + position_bits) - 1
        keys |= np.cumsum(is_interval_start, dtype=np.uint64) << shard_bits
        keys |= interleave
        keys.sort()
        interleave = keys.astype(np.uint8) & (1 << shard_bits) - 1
        is_interval_start = is_run_start(keys >> shard_bits)
        lcp += ~is_interval_start * lcp.dtype.type(step)
    return interleave, lcp


def _get_preceding_bytes(transform: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count`` bytes preceding each shard row, using the last-to-first (LF) mapping."""
    last_to_first = apply_interleave(np.arange(len(transform)), transform)
    preceding = transform.astype(np.uint64)
    for _ in range(count - 1):
        preceding = preceding.take(last_to_first) << 8 | transform
    return preceding


def apply_interleave(shard_values: np.ndarray, interleave: np.ndarray) -> np.ndarray:
    """Reorder values from concatenated shard order into merged order."""
    merged = np.empty_like(shard_values)
    merged[np.argsort(interleave, kind="stable")] = shard_values
    return merged


def _index_shard(shard: pa.Table, window_size: int) -> pa.Table:
    passages = shard["data"].to_pylist()
    list_sizes = np.array([shard.num_rows])
    text = np.frombuffer(b"".join(passages), np.uint8)
    suffixes = sort_rotations(text, window_size)
    return pa.table(
        {
            "bucket": shard["bucket"][:1],
            "transform": [text[suffixes - 1].tobytes()],
            "suffixes": [suffixes.astype(np.min_scalar_type(len(text))).tobytes()],
            "ids": to_list_array(shard["id"].to_numpy(), list_sizes),
            "doc_ids": to_list_array(shard["doc_id"].to_numpy(), list_sizes),
            "sizes": to_list_array(
                np.array([len(passage) for passage in passages]), list_sizes
            ),
        }
    )


def _find_repeats(shards: pa.Table, window_size: int) -> pa.Table:
    transforms = [
        np.frombuffer(data, np.uint8) for data in shards["transform"].to_pylist()
    ]
    interleave, lcp = merge_transforms(transforms, window_size)

    shard_sizes = np.array([len(transform) for transform in transforms])
    suffixes = [
        np.frombuffer(data.as_buffer(), np.min_scalar_type(size)) + offset
        for data, size, offset in zip(
            shards["suffixes"], shard_sizes, sizes_to_offsets(shard_sizes)
        )
    ]
    starts = apply_interleave(np.concatenate(suffixes), interleave)
    ids, doc_ids, sizes = (
        flatten_lists(shards[name])[0] for name in ("ids", "doc_ids", "sizes")
    )
    offsets = sizes_to_offsets(sizes)
    in_bounds = np.repeat(offsets[1:], sizes)[starts] - starts >= window_size
    row_doc_ids = np.where(in_bounds, np.repeat(doc_ids, sizes)[starts], _NO_DOCUMENT)

    # Identical windows form an interval. Rows outside its earliest document are duplicates.
    is_interval_start = lcp < window_size
    min_doc_ids = np.minimum.reduceat(row_doc_ids, np.flatnonzero(is_interval_start))
    is_duplicate = np.zeros(len(starts), dtype=bool)
    is_duplicate[starts] = in_bounds & (
        row_doc_ids > min_doc_ids[np.cumsum(is_interval_start) - 1]
    )

    span_bounds = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    first_windows = span_bounds[0::2]
    last_windows = span_bounds[1::2] - 1
    passage_idx = np.searchsorted(offsets, first_windows, side="right") - 1
    return pa.table(
        {
            "id": ids[passage_idx],
            "start": (first_windows - offsets[passage_idx]).astype(np.int32),
            "end": (last_windows + window_size - offsets[passage_idx]).astype(np.int32),
        }
    )
