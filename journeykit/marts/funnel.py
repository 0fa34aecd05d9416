"""Five-stage lead funnel reports. A lead is counted in every stage up to the highest it reached."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from journeykit.functions.numbers import percent
from journeykit.warehouse.star import StarSchema

# Stage labels used in column names, ordered from stage 1.
STAGE_LABELS = ("captured", "contacted", "qualified", "applied", "enrolled")


def funnel_stage_conversion(star: StarSchema) -> DataFrame:
    """Compute stage counts and stage-to-stage conversion rates per channel and course.

    A rate is null if the previous stage has no leads.
    """
    columns = []
    for index, label in enumerate(STAGE_LABELS):
        columns.append(expr(f"{label} AS stage_{index + 1}_{label}"))
        if index:
            prev_label = STAGE_LABELS[index - 1]
            columns.append(
                percent(label, prev_label).alias(f"pct_{prev_label}_to_{label}")
            )
    return _count_by_stage(star, "specialization").select(
        "channel_name",
        "channel_group",
        "specialization",
        *columns,
        percent("enrolled", "captured").alias("overall_conversion_rate"),
    )


def funnel_by_channel_group(star: StarSchema) -> DataFrame:
    """Compute stage counts and the overall conversion rate per channel group."""
    return (
        _count_by_stage(star)
        .groupBy("channel_group")
        .agg(*[expr(f"sum({label}) AS {label}") for label in STAGE_LABELS])
        .withColumnRenamed("captured", "total_leads")
        .withColumn("overall_conversion_pct", percent("enrolled", "total_leads"))
    )


def _count_by_stage(star: StarSchema, *extra_group_cols: str) -> DataFrame:
    agg_exprs = [
        expr(f"count_if(max_stage_key >= {stage}) AS {label}")
        for stage, label in enumerate(STAGE_LABELS, start=1)
    ]
    leads_df = star.leads("channel_name", "max_stage_key", *extra_group_cols)
    counts_df = leads_df.groupBy("channel_name", *extra_group_cols).agg(*agg_exprs)
    return star.channels.attach(counts_df, "channel_group")
