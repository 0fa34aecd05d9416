"""Skew-resistant joins between touches and per-lead rows.

A shared kiosk or a bot can account for a large share of all touches, which a join on
``prospect_id`` alone would send to one task. Journeys are therefore split into segments of 4,096
consecutive ``touch_seq`` values. These are 32-bit and unique within a journey, which limits a
segment to 4,096 touches and a journey to about a million segments. A typical journey fits entirely
in segment 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, shiftright, xxhash64

from journeykit.operators.lookup import Lookup
from journeykit.runtime import snapshot

SEGMENT_BITS = 12
SEGMENT_KEY = ["prospect_id", "segment"]

# Skew detection hashes segment keys into COUNTING_SLOTS buckets. A bucket is skewed if its
# record count exceeds twice the mean by more than CROWD_RECORDS.
COUNTING_SLOTS = 1 << 10
CROWD_RECORDS = 100_000


def with_segment(touches: DataFrame) -> DataFrame:
    """Add a ``segment`` column that buckets ``touch_seq`` into ascending ranges."""
    return touches.withColumn("segment", shiftright("touch_seq", SEGMENT_BITS))


def repartition_by_segment(df: DataFrame) -> DataFrame:
    """Drop touch records with null key columns and repartition by segment key unless skewed.

    After repartitioning, deduplication and segment-level joins or aggregations need no further
    shuffle. However, a touch can have any number of duplicates, so skewed data is not
    repartitioned. This lets map-side deduplication reduce it first.
    """
    df = df.dropna(subset=SEGMENT_KEY)
    bucket_counts_df = df.groupBy(
        pmod(xxhash64(*SEGMENT_KEY), lit(COUNTING_SLOTS))
    ).count()
    (excess_rows,) = bucket_counts_df.selectExpr(
        f"max(count) - 2 * sum(count) / {COUNTING_SLOTS}"
    ).first()
    return df if (excess_rows or 0) > CROWD_RECORDS else df.repartition(*SEGMENT_KEY)


def replicate_per_segment(per_lead_df: DataFrame, touches: DataFrame) -> DataFrame:
    """Replicate each prospect's row for each of its segments in ``touches``.

    ``per_lead_df`` must have one row per ``prospect_id``. The few long journeys are computed
    eagerly and snapshotted to avoid shuffling ``per_lead_df``.
    """
    segment_lookup = Lookup.of(
        snapshot(_collect_extra_segments(touches)), "prospect_id"
    )
    return _explode_segments(segment_lookup.attach(per_lead_df, "further"))


def join_by_segment(
    touches: DataFrame,
    per_lead_df: DataFrame,
    how: str = "inner",
    superset: DataFrame | None = None,
) -> DataFrame:
    """Join touches to a table with one row per ``prospect_id``, using the segment key.

    Finding the segments takes an extra scan of ``touches``, unless a cheaper-to-read ``superset``
    is provided. The result keeps ``segment`` so downstream steps can reuse the partitioning.
    """
    extra_segments_df = _collect_extra_segments(
        touches if superset is None else superset
    )
    replicated_df = _explode_segments(
        per_lead_df.join(extra_segments_df, "prospect_id", "left")
    )
    return with_segment(touches).join(replicated_df, SEGMENT_KEY, how)


def with_journey_position(touches: DataFrame, leads: DataFrame) -> DataFrame:
    """Inner join touches to ``leads`` and add journey position columns.

    ``total_touches`` is the journey length. ``opens`` and ``closes`` are 0/1 flags marking the
    first and last touch by ``touch_seq``.
    """
    touches = with_segment(touches)
    journeys_df = touches.groupBy("prospect_id").agg(
        expr("count(*) AS total_touches"),
        expr("min(touch_seq) AS first_seq"),
        expr("max(touch_seq) AS last_seq"),
        expr("collect_set(segment) AS segments"),
    )
    segments_df = (
        journeys_df.join(leads, "prospect_id")
        .withColumn("segment", explode("segments"))
        .drop("segments")
    )
    return (
        touches.join(segments_df, SEGMENT_KEY)
        .selectExpr(
            "*",
            "int(touch_seq = first_seq) AS opens",
            "int(touch_seq = last_seq) AS closes",
        )
        .drop("first_seq", "last_seq")
    )


def _collect_extra_segments(touches: DataFrame) -> DataFrame:
    # Filter on touch_seq rather than segment so the predicate is pushed down to the file scan.
    return (
        with_segment(touches)
        .filter(f"touch_seq < 0 OR touch_seq >= {1 << SEGMENT_BITS}")
        .groupBy("prospect_id")
        .agg(expr("collect_set(segment) AS further"))
    )


def _explode_segments(per_lead_df: DataFrame) -> DataFrame:
    segment = expr("explode(concat(array(0), coalesce(further, array())))")
    return per_lead_df.withColumn("segment", segment).drop("further")
