"""The four attribution models and the credit aggregations shared by all attribution reports.

For a journey of n touches, ordered by ``touch_seq``:

====  ==============  ============================================================
ft    first touch     full credit to the first touch
lt    last touch      full credit to the last touch
lin   linear          1/n to each touch
pb    position based  0.4 first, 0.4 last, 0.2 across the middle; 1/n if n <= 2
====  ==============  ============================================================

Weights are fixed-point integers in millionths. Credit is therefore summed exactly, using integers
and decimals, and does not depend on how the rows are partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from journeykit.functions.numbers import round_money

MODELS = {
    "ft": "first_touch",
    "lt": "last_touch",
    "lin": "linear",
    "pb": "position_based",
}
CREDIT_METRICS = ("leads", "enrollments", "revenue")
OUTCOME_COLUMNS = ("converted_flag", "commission_inr")

WEIGHT_SCALE = 1_000_000
ENDPOINT_WEIGHT = 400_000
MIDDLE_WEIGHT = WEIGHT_SCALE - 2 * ENDPOINT_WEIGHT


def _split(weight: int, divisor: str) -> str:
    """Build SQL for ``weight / divisor``, rounded half up using integer arithmetic."""
    return f"(({2 * weight} + {divisor}) DIV (2 * {divisor}))"


_LINEAR_WEIGHT_SQL = f"touches * {_split(WEIGHT_SCALE, 'total_touches')}"
_MIDDLE_WEIGHT_SQL = (
    f"(touches - opens - closes) * {_split(MIDDLE_WEIGHT, '(total_touches - 2)')}"
)
WEIGHT_EXPRESSIONS = {
    "ft": f"opens * {WEIGHT_SCALE}",
    "lt": f"closes * {WEIGHT_SCALE}",
    "lin": _LINEAR_WEIGHT_SQL,
    "pb": f"if(total_touches <= 2, {_LINEAR_WEIGHT_SQL}, (opens + closes) * {ENDPOINT_WEIGHT} + {_MIDDLE_WEIGHT_SQL})",
}


def aggregate_lead_channels(
    touches: DataFrame, leads: DataFrame, key: str = "prospect_id"
) -> DataFrame:
    """Aggregate the touches of ``leads`` to one row per lead and channel.

    No model depends on the order of the middle touches, so each row only needs its ``touches``, the
    journey's ``total_touches``, and the first- and last-touch flags ``opens`` and ``closes``. Even
    the longest journey has at most one row per channel, which prevents skew downstream.
    ``key`` is the join key that identifies the lead in both DataFrames.
    """
    lead_channels = touches.groupBy(key, "channel_name").agg(*lead_channel_aggregates())
    return with_position_flags(lead_channels, key).join(leads, key)


def lead_channel_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll touches up to the lead-channel grain."""
    return [
        expr("count(*) AS touches"),
        expr("min(touch_seq) AS first_seq"),
        expr("max(touch_seq) AS last_seq"),
    ]


def with_position_flags(
    lead_channels: DataFrame, key: str = "prospect_id"
) -> DataFrame:
    """Add ``total_touches`` and the first- and last-touch flags ``opens`` and ``closes``."""
    journey_window = f"OVER (PARTITION BY {key})"
    return lead_channels.selectExpr(
        "*",
        f"sum(touches) {journey_window} AS total_touches",
        f"int(first_seq = min(first_seq) {journey_window}) AS opens",
        f"int(last_seq = max(last_seq) {journey_window}) AS closes",
    )


def with_weights(df: DataFrame) -> DataFrame:
    """Add ``<model>_weight``: the combined weight of each row's touches, in millionths."""
    return df.selectExpr(
        "*", *[f"{sql} AS {model}_weight" for model, sql in WEIGHT_EXPRESSIONS.items()]
    )


def sum_credit(
    df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute exact ``<model>_leads``, ``<model>_enrollments`` and ``<model>_revenue`` by group."""
    return (
        with_weights(df)
        .groupBy(*group_cols)
        .agg(*map(expr, credit_sum_expressions()), *extra_aggs)
    )


def credit_sum_expressions() -> list[str]:
    """Build the SQL aggregates for :func:`sum_credit`. They require weight and outcome columns."""
    sum_exprs = []
    for model in MODELS:
        # The product of a 7-digit weight and a 10-digit commission still fits in a 64-bit integer.
        revenue = f"CAST({model}_weight AS DECIMAL(7, 0)) * commission_inr"
        terms = (f"{model}_weight", f"{model}_weight * converted_flag", revenue)
        sum_exprs += [
            f"coalesce(sum({term}), 0) * {1 / WEIGHT_SCALE:f} AS {model}_{metric}"
            for metric, term in zip(CREDIT_METRICS, terms, strict=True)
        ]
    return sum_exprs


def round_credit(model: str, metric: str) -> Column:
    """Round a :func:`sum_credit` column to two decimal places, preserving its name."""
    name = f"{model}_{metric}"
    if metric == "revenue":
        return round_money(name).alias(name)
    return expr(f"double(round({name}, 2)) AS {name}")
