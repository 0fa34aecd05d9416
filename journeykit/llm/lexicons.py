"""Match lexicon terms in text and mine new terms from a small set of labelled documents.

A term is either a lower-case word or a stem such as ``idiot*``, which matches any longer word with
that prefix. Curated lexicons cover a single language; mining extends them to other languages.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from math import log

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    substring,
    when,
)

from journeykit.llm.batches import ChunkFunction, decoded, map_text_chunks, map_texts

STEM_LENGTHS = range(3, 11)
MAX_TERM_LENGTH = 40
# Minimum log-likelihood ratio, in nats, to rule out chance association with the positive label.
MIN_EVIDENCE = 11.0
MIN_DOCUMENTS = 3
MIN_COVERAGE_HITS = 2

_WORD_PATTERN = re.compile(r"[^\W\d_]+")


def find_terms(text: Column, terms: Sequence[str]) -> Column:
    """Return the sorted ``terms`` found in ``text``, once per distinct word each one matches."""

    def build_matcher() -> ChunkFunction:
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(
                f" {term[:-1]}" if term.endswith("*") else f" {term} ", term
            )
        automaton.make_automaton()

        def match_terms(data: bytes) -> list[str]:
            words = f" {' '.join(_distinct_words(data))} $"
            return sorted(
                term for end, term in automaton.iter(words) if words[end + 1] != " "
            )

        return lambda texts: list(map(match_terms, texts))

    return map_text_chunks(text, build_matcher, pa.list_(pa.string()))


def mine_terms(
    examples: DataFrame, known_terms: Sequence[str], max_candidates: int = 1_000
) -> tuple[list[str], list[str]]:
    """Mine terms beyond ``known_terms`` that predict ``label`` 1; return ``(lexicon, suspects)``.

    Candidates are the words and stems most strongly associated with positive ``examples``. The
    lexicon is built greedily, adding the candidate with the most evidence among documents not yet
    covered. Suspects are the remaining candidates, excluding any that overlap a better term.
    """
    positive_count, total_count = examples.agg(F.sum("label"), count("*")).first()
    if not positive_count or positive_count == total_count:
        return [], []
    words = map_texts(col("text"), _distinct_words, pa.list_(pa.string()))
    word_counts = (
        examples.select("label", explode_outer(words).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("marked"), count("*").alias("total"))
    )
    stems = [
        when(F.length("word") > length, concat(substring("word", 1, length), lit("*")))
        for length in STEM_LENGTHS
    ]
    word = when(F.length("word") <= MAX_TERM_LENGTH, col("word"))
    positive_llr, negative_llr = _hit_log_likelihood_ratios(
        positive_count / total_count
    )
    evidence = (
        F.sum("marked") * positive_llr
        + (F.sum("total") - F.sum("marked")) * negative_llr
    )
    ranked_terms = (
        word_counts.select(
            "*", explode(array_compact(array(word, *stems))).alias("term")
        )
        .groupBy("term")
        .agg(evidence.alias("evidence"))
        .filter(col("evidence") >= MIN_EVIDENCE / 2)
        .orderBy(desc("evidence"), "term")
    )
    candidates = [row.term for row in ranked_terms.limit(max_candidates).collect()]
    if not candidates:
        return [], []
    hits = examples.select(
        "label", find_terms(col("text"), [*known_terms, *candidates])
    ).collect()
    lexicon = _select_covering_terms(hits, known_terms, positive_llr, negative_llr)
    suspects = []
    for term in candidates:
        if not any(
            _terms_overlap(term, other) for other in (*known_terms, *lexicon, *suspects)
        ):
            suspects.append(term)
    return lexicon, suspects


def _hit_log_likelihood_ratios(positive_rate: float) -> tuple[float, float]:
    """Return the log-likelihood ratios (LLRs) of a hit in a positive and in a negative document.

    Each ratio compares a predictive term with an uninformative one, assuming that a predictive
    term is five times rarer in negative documents.
    """
    negative_hit_share = (1 - positive_rate) / 5
    return log((1 - negative_hit_share) / positive_rate), log(1 / 5)


def _select_covering_terms(
    hits: Sequence[tuple[int, list[str]]],
    known_terms: Sequence[str],
    positive_llr: float,
    negative_llr: float,
) -> list[str]:
    docs_by_term = defaultdict(list)
    penalties = defaultdict(float)
    coverage = Counter()
    for doc_index, (label, terms) in enumerate(hits):
        for term in terms:
            if not label:
                penalties[term] += negative_llr
            elif term in known_terms:
                coverage[doc_index] += 1
            else:
                docs_by_term[term].append(doc_index)

    def score_term(term: str) -> float:
        return positive_llr * len(docs_by_term[term]) + penalties[term]

    def is_predictive(term: str) -> bool:
        return (
            score_term(term) >= MIN_EVIDENCE
            and len(set(docs_by_term[term])) >= MIN_DOCUMENTS
        )

    # Break ties in favour of the most specific term: exact words first, then longer stems.
    remaining = sorted(
        docs_by_term, key=lambda term: (term.endswith("*"), -len(term), term)
    )
    lexicon, last_added = [], known_terms
    while True:
        for term in remaining:
            docs_by_term[term] = [
                i for i in docs_by_term[term] if coverage[i] < MIN_COVERAGE_HITS
            ]
        remaining = [
            t
            for t in remaining
            if is_predictive(t) and not any(_terms_overlap(t, u) for u in last_added)
        ]
        if not remaining:
            return lexicon
        last_added = [max(remaining, key=score_term)]
        lexicon += last_added
        coverage.update(docs_by_term[last_added[0]])


def _terms_overlap(term: str, other: str) -> bool:
    """Return whether any word matches both terms."""
    pairs = ((term, other), (other, term))
    return term == other or any(
        a.endswith("*") and b.startswith(a[:-1]) for a, b in pairs
    )


def _distinct_words(text: bytes) -> list[str]:
    return list(set(_WORD_PATTERN.findall(decoded(text).lower())))
