"""Detect and redact PII using weak supervision, without running Python on the executors.

Regex patterns generate candidate spans, and format, gazetteer and context labelers vote on each.
Spark counts the distinct vote combinations across the corpus. From those counts,
expectation-maximisation estimates each labeler's reliability per pattern, and its posteriors train
a linear span classifier, which is applied as a column expression. No labelled data is required.

Matches of the four base patterns are always reported if they pass format validation. The classifier
decides which additional spans to include. Offsets are in code points, and span ends are exclusive.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    get,
    inline_outer,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from journeykit.llm.label_models import IndependentVoters
from journeykit.llm.logistic import fit_logistic
from journeykit.llm.pii_labelers import KINDS, LABELERS, RECOGNIZERS, PiiRecognizer
from journeykit.llm.spans import gaps_between, let, merge_spans, prefix_scan
from journeykit.llm.staging import repartition_small_input

CONTEXT_CHARS = 40
# Prior on labeler reliability, and its strength as an equivalent number of observed spans.
PRIOR_LABEL_MODEL = IndependentVoters(
    prevalence=0.4,
    chances=np.array(
        [
            [[0.699, 0.001, 0.300], [0.200, 0.500, 0.300], [0.150, 0.830, 0.020]],
            [[0.009, 0.001, 0.990], [0.002, 0.298, 0.700], [0.002, 0.698, 0.300]],
        ]
    ),
)
PRIOR_PSEUDO_COUNT = 50.0

_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class PiiModel:
    """Labeler reliabilities and classifier weights for each entry in ``RECOGNIZERS``.

    A span's features are an intercept, the three votes, and whether it directly follows a word
    character.
    """

    reliabilities: list[IndependentVoters]
    weights: list[list[float]]

    def spans(self, text: Column) -> Column:
        """Return an array of ``(kind, start, end, base)``, in ``KINDS`` order, then by offset."""

        def is_accepted(span: Column) -> Column:
            weights = lit(self.weights)[span.proposer]
            terms = zip_with(
                weights, span.features, lambda weight, value: weight * value
            )
            margin = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
            well_formed = span.features[1] > 0
            has_checksum = lit([recognizer.checksum for recognizer in RECOGNIZERS])[
                span.proposer
            ]
            checksum_failed = has_checksum & ~well_formed
            return when(span.base, well_formed).otherwise(
                (margin > 0) & ~checksum_failed
            )

        def sort_key(span: Column) -> Column:
            dedup_key = struct(
                *[span[name].alias(name) for name in ("kind", "start", "end")]
            )
            return struct(dedup_key.alias("at"), (~span.base).alias("added"))

        def deduplicate(keys: Column) -> Column:
            return F.filter(
                keys, lambda key, i: ~key["at"].eqNullSafe(get(keys, i - 1)["at"])
            )

        def to_output_span(key: Column) -> Column:
            kind = lit(list(KINDS))[key["at"]["kind"]]
            return key["at"].withField("kind", kind).withField("base", ~key["added"])

        sorted_keys = sort_array(
            transform(F.filter(_find_candidate_spans(text), is_accepted), sort_key)
        )
        return transform(let(sorted_keys, deduplicate), to_output_span)


def fit_pii_model(docs: DataFrame) -> PiiModel:
    """Fit on all candidate spans in ``docs``. A recognizer has only 54 possible feature vectors."""
    spans = repartition_small_input(docs.select("text")).select(
        inline_outer(_find_candidate_spans(col("text")))
    )
    observed_counts = {
        (recognizer_id, *(features or ())): count
        for recognizer_id, features, count in spans.groupBy("proposer", "features")
        .count()
        .collect()
    }
    feature_rows = list(product([1], *[(-1, 0, 1)] * len(LABELERS), (0, 1)))
    features = np.array(feature_rows)
    votes = features[:, 1:-1]
    reliabilities, weights = [], []
    for recognizer_id, recognizer in enumerate(RECOGNIZERS):
        counts = np.array(
            [observed_counts.get((recognizer_id, *row), 0) for row in feature_rows]
        )
        checksum_failed = recognizer.checksum & (votes[:, 0] < 0)
        label_model = PRIOR_LABEL_MODEL.refit(
            votes, counts, np.where(checksum_failed, 0, np.nan), PRIOR_PSEUDO_COUNT
        )
        targets = np.where(checksum_failed, 0, label_model.posterior(votes))
        # Use add-one smoothing so that unseen feature vectors also get a sensible prediction.
        coefficients = fit_logistic(features, targets, counts + 1.0, ridge=0.01)
        reliabilities.append(label_model)
        weights.append(coefficients.tolist())
    return PiiModel(reliabilities, weights)


def find_pii(docs: DataFrame) -> DataFrame:
    """Fit a model on ``docs`` and return ``doc_id`` and :meth:`PiiModel.spans` for each row.

    Null and empty texts have no spans. Spans from different patterns may overlap, but exact
    duplicates are removed. Rows are scored independently, so null and duplicate IDs pass through.
    """
    spans = fit_pii_model(docs).spans(col("text"))
    return repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", spans.alias("spans")
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Redact the spans that :func:`find_pii` detects in ``text``, keeping all rows and columns."""
    text = col("text")
    return repartition_small_input(docs).withColumn(
        "text", redact(text, fit_pii_model(docs).spans(text))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each merged span with a tag such as ``[EMAIL]``. Null text stays null."""

    def to_tagged_span(span: Column) -> Column:
        tag = concat(lit("["), upper(span["kind"]), lit("]"))
        return struct(
            span["start"].alias("start"), span["end"].alias("end"), tag.alias("tag")
        )

    def append_tag(gap: Column, span: Column) -> Column:
        # Prepend a byte order mark (BOM), or decoding would strip a leading BOM from the gap.
        return concat_ws(
            "", decode(concat(lit(_UTF32_BOM), gap), "UTF-32"), span["tag"]
        )

    def replace_spans(merged_spans: Column) -> Column:
        # UTF-32 allows constant-time indexing. On a string, Spark scans from the start each time.
        gaps = gaps_between(encode(text, "UTF-32"), merged_spans, unit=4)
        redacted = array_join(zip_with(gaps, merged_spans, append_tag), "")
        return when(size(merged_spans) > 0, redacted).otherwise(text)

    return let(merge_spans(transform(spans, to_tagged_span)), replace_spans)


def _find_candidate_spans(text: Column) -> Column:
    hints = sorted({recognizer.hint for recognizer in RECOGNIZERS})

    def run_recognizers(hint_matches: Column) -> Column:
        candidates = [
            when(
                hint_matches[hints.index(recognizer.hint)],
                _find_matches(text, recognizer_id, recognizer),
            )
            for recognizer_id, recognizer in enumerate(RECOGNIZERS)
        ]
        return flatten(array_compact(array(*candidates)))

    return let(array(*map(text.rlike, hints)), run_recognizers)


def _find_matches(
    text: Column, recognizer_id: int, recognizer: PiiRecognizer
) -> Column:
    """Return one recognizer's candidate spans with their features.

    Spark does not expose match offsets, so they come from a running sum of gap and match lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            left_context = right(gaps[i], lit(CONTEXT_CHARS))
            follows_word_char = left_context.rlike(r"\w\z").cast("int")
            return struct(
                lit(recognizer_id).alias("proposer"),
                lit(KINDS.index(recognizer.kind)).alias("kind"),
                lit(recognizer.base).alias("base"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                array(
                    lit(1),
                    *recognizer.votes(matches[i], left_context),
                    follows_word_char
                ).alias("features"),
            )

        lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(
            prefix_scan(lengths, lambda acc, length: acc + length), build_span
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans)

    return let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_if_matched
    )
