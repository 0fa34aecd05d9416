"""Integration tests for the pipeline stages and the built-in queries on the sample tables."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from journeykit.llm import cli, queries
from journeykit.runtime import snapshot
from tests.llm.corpus import (
    documents,
    create_df,
    junk,
    prose,
    assert_same_rows,
    with_edge_case_rows,
)
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.llm.test_token_counts import library_encoder


def write_tables(spark, data_dir, rows: list[tuple], high_quality_ids: range) -> str:
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = create_df(
        spark,
        [(i, 1, 0) for i in high_quality_ids],
        "doc_id long, quality int, toxic int",
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def sample(spark, small_dir) -> list[tuple]:
    return (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # The email address is synthetic test data.
    texts = [
        *map(prose, range(100)),
        junk(1),
        prose(7),
        f"{prose(500)} ann@mail.example",
    ]
    rows = [
        (i, t, "en", "hot" if i in range(90) else None)
        for i, t in with_edge_case_rows(texts)
    ]
    data_dir = write_tables(spark, tmp_path, rows, range(60))
    stage_dfs = [queries.read_table(spark, data_dir, "documents")]
    for _, apply_stage in corpus_pipeline.STAGES:
        stage_dfs.append(snapshot(apply_stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    filtered, deduplicated, redacted, mixed, packed = (
        df.collect() for df in stage_dfs[1:]
    )
    assert {row.doc_id for row in filtered} & set(range(105)) == {*range(100), 101, 102}
    assert sorted(row.doc_id for row in deduplicated if row.doc_id in range(103)) == [
        *range(100),
        102,
    ]
    (changed,) = set(redacted) - set(deduplicated)
    assert changed.text == f"{prose(500)} [EMAIL]" and changed.n_chars == len(
        changed.text
    )
    source_counts = Counter(row.source for row in mixed)
    assert source_counts["hot"] < 80 and source_counts[None] > 20
    encode = library_encoder(queries.TRAINING_TOKENIZER)
    assert sum(row.length for row in packed) == sum(
        len(encode(row.text)) + 1 for row in mixed
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], range(0))
    ).isEmpty()


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_labels(spark, medium_dir, query, label):
    scores_df = query(spark, medium_dir)
    assert scores_df.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    labels_df = queries.read_table(spark, medium_dir, "labels")
    held_out = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out)
    for value in (0, 1):
        assert (
            np.mean([row.predicted == value for row in held_out if row[label] == value])
            >= 0.8
        )


def test_cli_runs_job_by_name(spark, small_dir, sample, tmp_path):
    output_path = str(tmp_path / "counts")
    cli.main(
        arguments=[
            "document_token_counts",
            "--input",
            small_dir,
            "--output",
            output_path,
        ]
    )
    encode = library_encoder(queries.COUNTING_TOKENIZER)
    counts_df = spark.read.parquet(output_path)
    assert counts_df.columns[:4] == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    expected = [(i, len(encode(text))) for i, text in sample]
    assert_same_rows(counts_df.select("doc_id", "n_tokens").collect(), expected)


def test_fingerprints_are_reported_in_hex(spark, small_dir, sample):
    actual = (
        queries.simhash_groups(spark, small_dir)
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert_same_rows(
        actual, [(i, f"{reference_fingerprint(text):016x}") for i, text in sample]
    )


def test_substring_removal_reports_counts_and_sha256(spark, small_dir, sample):
    expected = [
        (
            i,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for i, size, removed_spans, kept_bytes in reference_substring_dedup(sample, 50)
    ]
    assert_same_rows(
        queries.repeated_substring_removal(spark, small_dir).collect(), expected
    )


def test_packed_pieces_include_token_id_checksum(spark, small_dir, sample):
    encode = library_encoder(queries.TRAINING_TOKENIZER)
    token_ids = {i: np.array([*encode(text), 0], "<u4") for i, text in sample}
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert sum(row.length for row in pieces) == sum(map(len, token_ids.values()))
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
