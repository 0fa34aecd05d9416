"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering.

The 64 bits of a fingerprint form a ring of m segments. If two fingerprints differ in at most d
bits, there is a start segment from which every chain of l consecutive segments differs in at most
l * d / m bits (Qin and Xiao, "Pigeonring", 2018). Short chains serve as shuffle keys, longer chains
prune the candidate pairs that share a key, and only the remaining pairs get a full Hamming check.

Fingerprints are deduplicated before comparison, hot keys are split into tiles, and tasks emit
spanning edges instead of all matching pairs. None of these optimisations affects recall.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from journeykit.llm.batches import flatten_lists, map_texts
from journeykit.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from journeykit.llm.hot_keys import skew_aware_join
from journeykit.llm.staging import repartition_small_input, stage
from journeykit.runtime import release_snapshots

BITS = 64
HASH_SEED = 42
KEY_CHAIN_SEGMENTS = 5


class Pigeonring:
    """Segment masks and thresholds for finding all fingerprints within ``max_distance`` bits."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < BITS // 2:
            raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}.")
        n_segments = 2 * (max_distance + 1)
        bounds = [BITS * segment // n_segments for segment in range(n_segments + 1)]
        self.max_distance = max_distance
        self._segments = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
        self._budgets = [
            length * max_distance // n_segments for length in range(1, n_segments + 1)
        ]

    def keys(self) -> list[tuple[int, int]]:
        """Return (start segment, bit mask) pairs. Near-duplicates match under at least one mask.

        Each mask covers a short chain, excluding segments that its thresholds allow to differ.
        A distance of 3 yields 24 masks of 32 bits, versus 16 bits with plain pigeonhole filtering.
        """
        thresholds = self._budgets[:KEY_CHAIN_SEGMENTS]
        exclusions = [
            excluded
            for excluded in combinations(range(len(thresholds)), thresholds[-1])
            if all(
                thresholds[position] >= rank
                for rank, position in enumerate(excluded, 1)
            )
        ]
        return [
            (
                start,
                sum(
                    self._chain(start)[i]
                    for i in range(len(thresholds))
                    if i not in excluded
                ),
            )
            for start in range(len(self._segments))
            for excluded in exclusions
        ]

    def viable(self, differences: np.ndarray, start: int) -> np.ndarray:
        """Return indices of the XORed pairs whose chains from ``start`` meet every threshold."""
        indices, mask = np.arange(len(differences)), 0
        for segment, threshold in zip(
            self._chain(start)[:-1], self._budgets[:-1], strict=True
        ):
            mask |= segment
            indices = indices[
                np.bitwise_count(differences[indices] & np.uint64(mask)) <= threshold
            ]
        return indices

    def _chain(self, start: int) -> list[int]:
        return self._segments[start:] + self._segments[:start]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A text with no words has fingerprint 0.
    """
    return map_texts(
        text, partial(_fingerprint, shingle_words=shingle_words), pa.int64()
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, tile_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within ``max_distance`` bits are connected, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Null and empty texts share fingerprint 0 and are matched
    like any other text. Duplicate rows are preserved. Rows with a null ``doc_id`` can connect other
    rows but never supply the ``component_id``, which is null if a component has no ids at all.
    ``tile_size`` limits the comparisons per task and does not affect the result.
    """
    hashed = repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    hashed = stage(hashed)
    count = F.count("*").alias("count")
    distinct = stage(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), count)
    )
    roots = cluster_fingerprints(distinct, Pigeonring(max_distance), tile_size)
    with_root = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    with_root = stage(with_root.withColumn("root", coalesce("root", "fingerprint")))
    components = stage(
        with_root.groupBy("root").agg(F.min("first_id").alias("component_id"), count)
    )
    labelled = skew_aware_join(
        with_root.withColumnRenamed("count", "copies"), components, "root"
    )
    groups = stage(
        labelled.selectExpr("fingerprint", "component_id", "copies AS count")
    )
    release_snapshots(distinct, roots, with_root, components)
    return skew_aware_join(hashed, groups, "fingerprint").select(
        *hashed.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Ties on id are broken by text order. All rows with a null ``doc_id`` are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = stage(
        groups.filter("doc_id = component_id").select("doc_id").distinct()
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    with_id = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("row")
    )
    deduped = (
        with_id.withColumn("place", row_num)
        .filter("place = 1")
        .join(canonical_ids, "doc_id")
    )
    return deduped.select("row.*").union(docs.filter("doc_id IS NULL"))


def cluster_fingerprints(
    fingerprints: DataFrame, ring: Pigeonring, tile_size: int
) -> DataFrame:
    """Return ``(node, root)`` components for the distinct fingerprints with a near-duplicate."""
    keyed = with_chain_keys(fingerprints, ring)
    shared_keys = stage(keyed.groupBy("key").count().filter("count > 1"))
    tiles = build_comparison_tiles(keyed, shared_keys, tile_size).select(
        "start", "members"
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch["start"].to_numpy()
            for start in np.unique(starts).tolist():
                yield _find_spanning_edges(
                    batch["members"].filter(starts == start), ring, start
                )

    roots = connected_components(tiles.mapInArrow(find_edges, EDGE_SCHEMA))
    release_snapshots(shared_keys)
    return roots


def with_chain_keys(fingerprints: DataFrame, ring: Pigeonring) -> DataFrame:
    """Explode each ``fingerprint`` into one row per ring ``key``, with its chain's ``start``."""
    keys = [
        struct(
            lit(start).alias("start"),
            xxhash64(
                lit(index), col("fingerprint").bitwiseAND(_to_signed_int64(mask))
            ).alias("key"),
        )
        for index, (start, mask) in enumerate(ring.keys())
    ]
    return fingerprints.select("fingerprint", inline(array(*keys)))


def build_comparison_tiles(
    keyed: DataFrame, shared_keys: DataFrame, tile_size: int
) -> DataFrame:
    """Collect the ``members`` to compare for each of ``shared_keys``, which has a ``count`` per key.

    Hot keys are salted, and each pair of salts gets its own tile. After a plain join, Spark would
    reuse the partitioning by key for the aggregation and send all of a key's tiles to one task.
    """
    salt_counts = shared_keys.withColumn("parts", ceil(col("count") / tile_size))
    salt = pmod(xxhash64("fingerprint"), col("parts"))
    other_salt = col("other")
    return (
        skew_aware_join(keyed, salt_counts, "key")
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .groupBy("start", "key", least(salt, other_salt), greatest(salt, other_salt))
        .agg(collect_list("fingerprint").alias("members"))
    )


def _find_spanning_edges(
    tiles: pa.Array, ring: Pigeonring, start: int
) -> pa.RecordBatch:
    """Return spanning edges that connect the near-duplicates within each tile.

    Comparisons are vectorised across tiles: all pairs at offset 1, then at offset 2, and so on.
    """
    members, sizes = flatten_lists(tiles)
    bits = members.view(np.uint64)
    tile_ends = np.repeat(np.cumsum(sizes), sizes)
    union_find = UnionFind(members)
    left = np.arange(len(members))
    for offset in range(1, sizes.max()):
        left = left[left + offset < tile_ends[left]]
        differences = bits[left] ^ bits[left + offset]
        candidates = ring.viable(differences, start)
        matches = left[
            candidates[np.bitwise_count(differences[candidates]) <= ring.max_distance]
        ]
        union_find.link(matches, matches + offset)
    return union_find.stars()


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[i:] for i in range(min(shingle_words, len(words)))), strict=False
    )
    hashes = b"".join(
        map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority), "big", signed=True)


def _to_signed_int64(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask
