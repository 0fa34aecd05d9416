"""Quality filtering by fixed thresholds, followed by outlier detection per language and source.

Fixed thresholds on word length or punctuation do not generalise across languages and site types.
Each language and source therefore gets its own baseline, estimated robustly so that low-quality
text cannot skew it. A text is rejected when its style measures are a multivariate outlier.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, sqrt, struct, to_json, when

from journeykit.llm.robust_covariance import (
    TrimmingConfig,
    chi_square_quantile,
    fit_groups,
    with_distance,
)
from journeykit.llm.staging import repartition_small_input, stage
from journeykit.llm.text_statistics import reliability, style_measures, text_counts
from journeykit.runtime import release_snapshots

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    false_positive_rate: float = 1e-5,
) -> DataFrame:
    """Return ``doc_id``, the ``BASE_COUNTS``, ``base_failed``, ``kept`` and ``distance`` per row.

    ``base_failed`` flags texts with too few words, or too many words in repeated 5-grams. Other
    texts are kept unless their Mahalanobis ``distance``, scaled down for short texts, is above the
    threshold that normally distributed data would exceed with probability ``false_positive_rate``.

    Null and empty texts fail the base rules and have a null distance. A null ``lang`` or ``source``
    forms its own group. Estimates for small groups are shrunk towards the language-level estimate.
    Texts are deduplicated by their measures before fitting, so duplicates cannot skew the baseline
    and all get the same result. Null and duplicate IDs pass through.
    """
    counts = col("counts")
    measures = style_measures(counts)
    doc_counts = repartition_small_input(
        docs.select("doc_id", "text", "lang", "source")
    ).select(
        "doc_id",
        to_json(struct("lang")).alias("language"),
        to_json(struct("lang", "source")).alias("group"),
        text_counts(col("text")).alias("counts"),
    )
    base_failed = (counts.n_words < min_words) | (
        100 * counts.n_repeat_words > max_repeat_percent * counts.n_words
    )
    doc_measures = stage(doc_counts).withColumns(
        {"base_failed": base_failed, **measures}
    )

    trimming_config = TrimmingConfig(list(measures))
    valid_docs = doc_measures.filter("NOT base_failed")
    group_points = stage(valid_docs.select("language", "group", *measures).distinct())
    language_points = stage(
        group_points.select(col("language").alias("group"), *measures).distinct()
    )
    language_estimates = fit_groups(language_points, trimming_config)
    groups = group_points.select("language", "group").distinct()
    priors = groups.join(
        language_estimates.withColumnRenamed("group", "language"), "language"
    )
    group_estimates = fit_groups(group_points, trimming_config, priors)
    release_snapshots(group_points, language_points, language_estimates)

    squared_distance = when(
        ~col("base_failed"), col("squared_distance") * reliability(counts)
    )
    threshold = chi_square_quantile(1 - false_positive_rate, len(measures))
    return with_distance(
        doc_measures, group_estimates, trimming_config.measures
    ).select(
        "doc_id",
        *[counts[name].alias(name) for name in BASE_COUNTS],
        "base_failed",
        coalesce(squared_distance <= threshold, lit(False)).alias("kept"),
        sqrt(squared_distance).alias("distance"),
    )
