"""Tests for SimHash near-duplicate grouping against an all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from journeykit.llm.components import connected_components
from journeykit.llm.simhash import (
    Pigeonring,
    build_comparison_tiles,
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
    with_chain_keys,
)
from tests.llm.corpus import (
    documents,
    create_df,
    prose,
    assert_same_rows,
    with_edge_case_rows,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words][
        : len(words)
    ]
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: set[int]) -> dict[int, set[int]]:
    groups = {value: {value} for value in fingerprints}
    for a in fingerprints:
        for b in fingerprints:
            if (a ^ b).bit_count() <= 3 and b not in groups[a]:
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return groups


@given(st.integers(0, 8), st.permutations(range(64)), st.integers(0, 8))
def test_pairs_within_hamming_distance_share_key_with_viable_chains(
    max_distance, bits, num_flips
):
    ring = Pigeonring(max_distance)
    difference = sum(1 << bit for bit in bits[: min(num_flips, max_distance)])
    assert any(
        not difference & mask
        and len(ring.viable(np.array([difference], np.uint64), start))
        for start, mask in ring.keys()
    )


def test_chain_filter_prunes_nearly_all_random_key_collisions():
    ring = Pigeonring(3)
    start, mask = ring.keys()[0]
    differences = np.random.default_rng(1).integers(
        0, 2**64, 100_000, np.uint64
    ) & ~np.uint64(mask)
    assert {mask.bit_count() for _, mask in ring.keys()} == {32}
    assert len(ring.viable(differences, start)) < 20


def test_groups_match_all_pairs_comparison(spark, many_partitions):
    versions = [prose(1, 600).split()]
    for step in range(40):
        versions.append(versions[-1].copy())
        versions[-1][step * 13] = f"edit{step}"
    rows = with_edge_case_rows(
        [*map(" ".join, versions), prose(2), prose(2).upper(), prose(3)]
    )
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_components({value for _, value in fingerprints})
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    expected = [
        (
            i,
            value,
            min(
                (j for j, other in rows_with_id if other in groups[value]), default=None
            ),
        )
        for i, value in fingerprints
    ]
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    assert max(map(len, groups.values())) > 3
    assert_same_rows(
        [(i, value % 2**64, group) for i, value, group in actual], expected
    )


@pytest.mark.parametrize("tile_size", [4, 512])
def test_clusters_match_reference_with_skewed_keys(spark, tile_size):
    rng = random.Random(5)
    fingerprints = {rng.getrandbits(20) << 20 for _ in range(400)}
    fingerprints_df = create_df(spark, zip(fingerprints), "fingerprint long")
    roots_df = cluster_fingerprints(fingerprints_df, Pigeonring(3), tile_size)
    groups = reference_components(fingerprints).items()
    assert_same_rows(
        roots_df.collect(),
        [(value, min(group)) for value, group in groups if len(group) > 1],
    )


def test_skewed_key_tiles_are_distributed_across_partitions(spark, many_partitions):
    keyed_df = with_chain_keys(spark.range(3000).toDF("fingerprint"), Pigeonring(3))
    tiles_df = build_comparison_tiles(
        keyed_df, keyed_df.groupBy("key").count().filter("count = 3000"), tile_size=512
    )
    tile_rows = tiles_df.select(
        "key", spark_partition_id(), F.size("members")
    ).collect()
    partition_ids = {
        partition_id for key, partition_id, _ in tile_rows if key == tile_rows[0].key
    }
    assert len(partition_ids) >= 4 and max(size for _, _, size in tile_rows) < 1200


def test_connected_components_handles_long_paths_and_hubs(spark, many_partitions):
    path = random.Random(1).sample(range(1000, 9000), 200)
    edges = [*zip(path, path[1:], strict=False), *[(999, leaf) for leaf in range(100)]]
    edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    expected = {
        **dict.fromkeys(path, min(path)),
        **dict.fromkeys([999, *range(100)], 0),
    }
    assert_same_rows(connected_components(edges_df).collect(), expected.items())


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (3, prose(1)),
        (3, prose(1)),
        (5, prose(1)),
        (6, None),
        (7, ""),
        (None, prose(1)),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert_same_rows(
        deduplicated_df.collect(),
        documents(spark, [rows[0], rows[3], rows[5]]).collect(),
    )


def test_empty_input_returns_no_documents(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
