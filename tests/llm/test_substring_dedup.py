"""Tests for BWT merging against a full sort, and substring removal against brute force."""

import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from journeykit.llm import substring_dedup
from journeykit.llm.anchors import (
    compute_anchor_runs,
    find_candidate_passages,
    get_anchor_candidate_count,
)
from journeykit.llm.bwt import apply_interleave, merge_transforms, sort_rotations
from journeykit.llm.staging import stage
from journeykit.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import documents, prose, assert_same_rows, with_edge_case_rows

TEXT = st.lists(st.sampled_from(b"\x00a\xff"), min_size=1).map(bytes)
TEXTS = st.lists(TEXT, min_size=1, max_size=8)


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(i, (text or "").encode()) for i, text in rows]
    first_doc_by_window = {}
    results = []
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for pos in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[pos : pos + window], doc_id)
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[pos : pos + window]] < doc_id
            ):
                removal_mask[pos : pos + window] = b"x" * window
        kept_bytes = bytes(
            byte
            for byte, removed in zip(data, removal_mask, strict=True)
            if not removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"x+", removal_mask)],
                kept_bytes,
            )
        )
    return results


def assert_matches_reference(
    spark, rows: list[tuple], window: int = 50, **options
) -> None:
    results = remove_repeated_substrings(
        documents(spark, rows), window, **options
    ).collect()
    actual = [
        (i, size, list(map(tuple, removed)), bytes(kept))
        for i, size, removed, kept in results
    ]
    assert_same_rows(actual, reference_substring_dedup(rows, window))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 20), st.sampled_from([1, 3, 8]))
def test_bwt_merge_order_matches_full_sort(texts, depth, stride):
    transforms, prefixes = [], []
    for text in texts:
        suffixes = sort_rotations(cyclic_text := np.frombuffer(text, np.uint8), depth)
        transforms.append(cyclic_text[suffixes - 1])
        prefixes += [(text * (depth + 1))[pos : pos + depth] for pos in suffixes]
    interleave, lcp_lengths = merge_transforms(transforms, depth, stride)
    merged = [
        prefixes[row] for row in apply_interleave(np.arange(len(prefixes)), interleave)
    ]
    assert merged == sorted(prefixes)
    for previous, row, actual_lcp in zip(
        merged, merged[1:], lcp_lengths[1:].tolist(), strict=False
    ):
        exact_lcp = len(os.path.commonprefix([previous, row]))
        assert exact_lcp - stride < actual_lcp <= exact_lcp and (
            actual_lcp == depth
        ) == (exact_lcp == depth)


@settings(deadline=None)
@given(TEXTS, st.integers(8, 15))
def test_each_window_has_one_content_defined_anchor(texts, window):
    texts = [text * 5 for text in texts]
    anchors, covered = {}, []
    for run in compute_anchor_runs(
        texts, np.arange(len(texts)), window, get_anchor_candidate_count(window)
    ).tolist():
        anchor, text_index, start, num_windows, _ = run
        for pos in range(start, start + num_windows):
            covered.append((text_index, pos))
            assert (
                anchors.setdefault(texts[text_index][pos : pos + window], anchor)
                == anchor
            )
    assert covered == [
        (i, pos) for i, t in enumerate(texts) for pos in range(len(t) - window + 1)
    ]


def test_removal_matches_reference_on_edge_cases(spark, many_partitions):
    base_text = prose(1, 300)
    long_text = prose(2, 16_000)
    texts = [
        base_text,
        base_text,
        base_text[:700] + "é" + base_text[700:],
        f"<{base_text[100:149]}>",
        f"<{base_text[100:150]}>",
        base_text[200:250] + base_text[500:550],
        prose(3) * 3,
        prose(4)[-30:] + "," * 40 + prose(5)[:30],
        "é" * 40 + "è",
        "é" * 40 + "ê",
        long_text,
        "> " + long_text,
        "w" * 70_000,
    ]
    assert_matches_reference(
        spark,
        [
            *with_edge_case_rows(texts),
            (-5, base_text[900:1000]),
            (3, base_text[300:400]),
        ],
    )


def test_skewed_bucket_is_split_and_matches_reference(spark, monkeypatch):
    candidate_counts = []
    original_repeats = substring_dedup._repeats

    def repeats_spy(texts, window, candidate_count, bucket_bytes):
        candidate_counts.append(candidate_count)
        return original_repeats(texts, window, candidate_count, bucket_bytes)

    monkeypatch.setattr(substring_dedup, "_repeats", repeats_spy)
    rows = [
        (i, f"{prose(i, 12)} {prose(0, 15)} {prose(i + 500, 12)}") for i in range(200)
    ]
    assert_matches_reference(spark, rows, window=31, bucket_bytes=256)
    assert candidate_counts == [get_anchor_candidate_count(31), 1]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert_matches_reference(spark, rows)


def test_passage_shared_by_all_documents_is_routed_without_join(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("journeykit.llm.anchors.TEXT_BYTES_PER_CHUNK", 4000)
    monkeypatch.setattr(
        "journeykit.llm.anchors.stage", lambda df: df.explain() or stage(df)
    )
    rows = [(i, f"{prose(i % 40 + 1, 12)} {prose(0, 60)}") for i in range(120)]
    passages_df = find_candidate_passages(
        documents(spark, rows).selectExpr("doc_id AS id", "binary(text) AS data"),
        50,
        22,
    )
    assert "Join" not in capsys.readouterr().out
    assert passages_df.select("id").distinct().count() == len(rows)
    assert_matches_reference(spark, rows)
