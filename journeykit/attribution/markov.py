"""Data-driven attribution by removal effect: the drop in conversion probability without a channel.

All journeys are pooled into a first-order Markov chain with a start state, one state per channel,
and the absorbing states enrolled and lost. Spark aggregates the transitions to one count per
channel pair, regardless of touch volume, and that small system is solved exactly on the driver.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from journeykit.operators.segments import SEGMENT_KEY, join_by_segment
from journeykit.runtime import create_local_df
from journeykit.sources.schemas import DOUBLE, LONG, TEXT, schema
from journeykit.warehouse.star import StarSchema

REMOVAL_EFFECT_SCHEMA = schema(
    channel_name=TEXT,
    touches=LONG,
    probability_without=DOUBLE,
    removal_effect=DOUBLE,
    credited_enrollments=DOUBLE,
)


def channel_transitions(star: StarSchema) -> DataFrame:
    """Count the transitions (``moves``) from each channel to the next, in ``touch_seq`` order.

    A null ``from_channel`` marks the start of a journey. A null ``to_channel`` marks the end, in
    which case ``enrolled_moves`` counts the transitions that end in an enrollment.
    """
    touches = join_by_segment(
        star.prospect_touches("channel_name"), star.leads("converted_flag")
    )
    segment_window = f"OVER (PARTITION BY {', '.join(SEGMENT_KEY)} ORDER BY touch_seq)"
    within_segments = touches.selectExpr(
        "converted_flag",
        "channel_name AS from_channel",
        f"lead(channel_name) {segment_window} AS to_channel",
    ).filter("to_channel IS NOT NULL")

    # Each segment emits its incoming transition; a journey's last segment also emits the final one.
    journey_window = "OVER (PARTITION BY prospect_id ORDER BY segment)"
    between_segments = (
        touches.groupBy(*SEGMENT_KEY, "converted_flag")
        .agg(
            expr("min_by(channel_name, touch_seq) AS first_channel"),
            expr("max_by(channel_name, touch_seq) AS last_channel"),
        )
        .selectExpr(
            "*",
            f"lag(last_channel) {journey_window} AS previous_channel",
            f"lead(segment) {journey_window} IS NULL AS is_final",
        )
        .selectExpr(
            "converted_flag",
            """stack(2, previous_channel, first_channel, true, last_channel, NULL, is_final)
               AS (from_channel, to_channel, is_move)""",
        )
        .filter("is_move")
        .drop("is_move")
    )
    return (
        within_segments.union(between_segments)
        .groupBy("from_channel", "to_channel")
        .agg(expr("count(*) AS moves"), expr("sum(converted_flag) AS enrolled_moves"))
    )


def removal_attribution(star: StarSchema) -> DataFrame:
    """Attribute enrollments to channels by removal effect; null if there are no enrollments."""
    transitions_df = channel_transitions(star)
    transitions = transitions_df.collect()
    channels = sorted({row.to_channel for row in transitions} - {None})
    channel_index = {channel: index for index, channel in enumerate(channels)}
    transition_counts = np.zeros((len(channels), len(channels)))
    starts, enrollments, touches = np.zeros((3, len(channels)))
    for from_channel, to_channel, count, enrolled_count in transitions:
        if from_channel is None:
            starts[channel_index[to_channel]] = count
            continue
        touches[channel_index[from_channel]] += count
        if to_channel is None:
            enrollments[channel_index[from_channel]] = enrolled_count
        else:
            transition_counts[
                channel_index[from_channel], channel_index[to_channel]
            ] = count

    removal_probs = _solve_removal_probabilities(
        starts, transition_counts, enrollments, touches
    )
    effects = credited_enrollments = [None] * len(channels)
    if enrollments.any():
        # The full chain's conversion probability equals the observed conversion rate.
        effects = 1 - removal_probs / (enrollments.sum() / starts.sum())
        credited_enrollments = enrollments.sum() * effects / effects.sum()
    rows = zip(
        channels,
        touches.astype(np.int64),
        removal_probs,
        effects,
        credited_enrollments,
        strict=True,
    )
    return create_local_df(transitions_df.sparkSession, rows, REMOVAL_EFFECT_SCHEMA)


def _solve_removal_probabilities(
    starts: np.ndarray,
    transition_counts: np.ndarray,
    enrollments: np.ndarray,
    touches: np.ndarray,
) -> np.ndarray:
    """For each channel, compute the conversion probability if transitions into it go to "lost".

    The conversion probabilities ``p`` from each channel solve
    ``touches * p = transition_counts @ p + enrollments``. Removing a channel subtracts its hitting
    probability times its own ``p``. The hitting probability is the expected visits from the start
    divided by the expected visits from the channel itself, so one matrix inverse covers them all.
    """
    inverse = np.linalg.inv(np.diag(touches) - transition_counts)
    conversion_probs = inverse @ enrollments
    hitting_probs = starts @ inverse / np.diag(inverse)
    return np.maximum(
        starts @ conversion_probs - hitting_probs * conversion_probs, 0
    ) / max(starts.sum(), 1)
