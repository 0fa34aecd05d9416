"""Exact substring deduplication: remove passages that already appear in an earlier document.

A byte is removed if it lies in a byte window that also occurs in a document with a smaller id
(following Lee et al., 2022). A suffix array of the whole corpus does not fit on a single machine,
so the work is distributed:

1. :mod:`anchors` filters out windows that cannot repeat, and assigns the remaining passages a
   routing key (``route``) such that equal windows share a route.
2. Identical passages are deduplicated, so that each is indexed only once.
3. :mod:`bwt` indexes the distinct passages in shards, merges the shards of each bucket of routes,
   and derives the repeats from the common-prefix intervals.

Anchor hashes only determine partitioning. Window equality is checked on the actual bytes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from journeykit.llm.anchors import (
    MIN_WINDOW,
    find_candidate_passages,
    get_anchor_candidate_count,
)
from journeykit.llm.batches import text_bytes
from journeykit.llm.bwt import find_repeats_within_buckets
from journeykit.llm.spans import gaps_between, concat_bytes, let, merge_spans
from journeykit.llm.staging import repartition_small_input, stage
from journeykit.runtime import release_snapshots

MAX_WINDOW = 1 << 16
BUCKETS_PER_HOT_ROUTE = 8


def remove_repeated_substrings(
    docs: DataFrame, window: int = 50, bucket_bytes: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each row.

    Texts are processed as UTF-8 bytes, and windows are matched against the original input, not the
    text left after removal. ``removed`` lists the maximal ``(start, end)`` spans. ``kept`` is
    binary because removing a span may split a multi-byte character.

    Repeats within a single document are preserved, as are null, empty and short texts. Rows with
    the same ``doc_id`` are not deduplicated against each other, and each gets its own result. Rows
    with a null ``doc_id`` are excluded from matching. ``bucket_bytes`` controls the size of the
    index merges and does not affect the result.
    """
    if not MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(f"window must be from {MIN_WINDOW} to {MAX_WINDOW} bytes.")
    data = text_bytes(col("text"))
    texts = repartition_small_input(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long").alias("id"),
        xxhash64(data).alias("variant"),
        col("doc_id").cast("long").alias("doc_id"),
        data.alias("data"),
    )
    repeats = _repeats(
        texts.filter("id IS NOT NULL"),
        window,
        get_anchor_candidate_count(window),
        bucket_bytes,
    )
    removed = merge_spans(collect_set(struct("start", "end"))).alias("removed")
    spans_per_text = stage(repeats.groupBy("id", "variant").agg(removed))
    release_snapshots(repeats)
    return (
        texts.join(spans_per_text, ["id", "variant"], "left")
        .withColumn("removed", coalesce("removed", array()))
        .select(
            "doc_id",
            length("data").cast("long").alias("n_bytes"),
            "removed",
            concat_bytes(gaps_between(col("data"), col("removed"))).alias("kept"),
        )
    )


def _repeats(
    texts: DataFrame, window: int, choices: int, bucket_bytes: int
) -> DataFrame:
    """Return overlapping ``(id, variant, start, end)`` spans exactly covering repeated windows."""
    passages = _extract_passages(texts, find_candidate_passages(texts, window, choices))
    distinct_passages = stage(
        passages.groupBy("route", "digest", "data")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("id", monotonically_increasing_id())
    )
    matches = _find_distinct_passage_repeats(
        distinct_passages, window, choices, bucket_bytes
    )
    spans = matches.groupBy("id").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    spans_per_passage = stage(
        distinct_passages.join(spans, "id", "left").select(
            "route", "digest", col("doc_id").alias("first_doc_id"), "spans"
        )
    )

    # Index matches apply to a passage's first document. In later ones the whole passage repeats.
    full_span = array(struct(lit(0).alias("start"), col("size").alias("end")))
    repeated_spans = when(col("doc_id") > col("first_doc_id"), full_span).otherwise(
        col("spans")
    )
    repeats = stage(
        passages.join(spans_per_passage, ["route", "digest"])
        .select("id", "variant", "offset", inline(repeated_spans))
        .selectExpr(
            "id", "variant", "offset + start AS start", "offset + `end` AS `end`"
        )
    )
    release_snapshots(passages, distinct_passages, matches, spans_per_passage)
    return repeats


def _extract_passages(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Extract and stage the spans in ``places``, shuffling each text once rather than per span."""

    def slice_passages(data: Column) -> Column:
        return transform(
            "places",
            lambda span: struct(
                span["start"].alias("offset"),
                span["route"].alias("route"),
                substring(data, span["start"] + 1, span["end"] - span["start"]).alias(
                    "data"
                ),
            ),
        )

    span_list = collect_list(struct("start", "end", "route")).alias("places")
    passages = stage(
        texts.join(places.groupBy("id").agg(span_list), "id")
        .select("id", "variant", "doc_id", inline(let(col("data"), slice_passages)))
        .selectExpr(
            "*", "length(data) AS size", "unhex(left(sha2(data, 256), 32)) AS digest"
        )
    )
    release_snapshots(places)
    return passages


def _find_distinct_passage_repeats(
    distinct_passages: DataFrame, window: int, choices: int, bucket_bytes: int
) -> DataFrame:
    """Return ``(id, start, end)`` repeats in distinct passages, with bounded merge sizes.

    A common phrase appears in many different contexts, which skews its route. Passages on such a
    hot route are rerouted using whole windows as anchors. This strips the context and leaves only
    substrings of one text segment on each route, so no merge grows with the size of the corpus.
    """
    route_sizes = stage(
        distinct_passages.groupBy("route").agg(F.sum(length("data")).alias("load"))
    )
    total_bytes, max_route_bytes = route_sizes.agg(F.sum("load"), F.max("load")).first()
    passages_with_load = distinct_passages.join(route_sizes, "route")
    skew_threshold = BUCKETS_PER_HOT_ROUTE * bucket_bytes
    bucket = pmod(xxhash64("route"), lit(1 + (total_bytes or 0) // bucket_bytes))

    def find_matches(passages: DataFrame) -> DataFrame:
        return find_repeats_within_buckets(
            passages.withColumn("bucket", bucket), window
        )

    if choices == 1 or (max_route_bytes or 0) <= skew_threshold:
        matches = stage(find_matches(distinct_passages))
    else:
        hot_passages = passages_with_load.filter(col("load") > skew_threshold)
        hot_passages = stage(
            hot_passages.select("id", lit(0).alias("variant"), "doc_id", "data")
        )
        hot_matches = _repeats(hot_passages, window, 1, bucket_bytes)
        matches = stage(
            find_matches(
                passages_with_load.filter(col("load") <= skew_threshold)
            ).union(hot_matches.drop("variant"))
        )
        release_snapshots(hot_passages, hot_matches)
    release_snapshots(route_sizes)
    return matches
