"""Word and character counts, and the style measures derived from them for quality filtering.

Words are delimited by ASCII whitespace. All statistics are language-independent.
"""

import operator
import string
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import asin, greatest, least, lit, log1p, sqrt

from journeykit.llm.batches import map_texts

REPEAT_WINDOW_WORDS = 5
SHORT_WORD_BYTES = 3
# Word count at which a text's measures are assumed to be equal parts signal and noise.
RELIABILITY_SMOOTHING_WORDS = 60


class TextCounts(NamedTuple):
    """Counts returned by :func:`text_counts`. Capitals and punctuation are ASCII only."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_capitals: int
    n_punctuation: int
    n_short_words: int
    n_doubled_words: int


_SYMBOLS = list(b"#*$%&|<>")
_CAPITALS = list(string.ascii_uppercase.encode())
_PUNCTUATION = list(string.punctuation.encode())
# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = [*string.whitespace.encode(), *range(0x80, 0xC0)]


def text_counts(text: Column) -> Column:
    """Return a text's :class:`TextCounts` as a struct. All counts are 0 for null text."""
    return map_texts(
        text,
        _compute_counts,
        pa.struct([(name, pa.int64()) for name in TextCounts._fields]),
    )


def style_measures(counts: Column) -> dict[str, Column]:
    """Compute style measures from ratios of the counts.

    The ratios are transformed to be roughly normal, with similar variance, on ordinary prose.
    """

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return asin(sqrt(least(ratio(numerator, denominator), lit(1.0))))

    return {
        "word_length": log1p(ratio("word_chars", "n_words")),
        "symbols": arcsine_ratio("n_symbols", "word_chars"),
        "capitals": arcsine_ratio("n_capitals", "word_chars"),
        "punctuation": arcsine_ratio("n_punctuation", "word_chars"),
        "short_words": arcsine_ratio("n_short_words", "n_words"),
        "doubled_words": arcsine_ratio("n_doubled_words", "n_words"),
    }


def reliability(counts: Column) -> Column:
    """Estimate the fraction (0 to 1) of a style measure's variance not due to short text length."""
    return counts["n_words"] / (counts["n_words"] + RELIABILITY_SMOOTHING_WORDS)


def _compute_counts(text: bytes) -> TextCounts:
    words = text.split()
    lines = list(filter(bytes.strip, text.split(b"\n")))
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_bytes = np.fromiter(map(len, words), np.int64, len(words))
    return TextCounts(
        n_words=len(words),
        word_chars=len(text) - byte_counts[_UNCOUNTED_BYTES].sum(),
        n_symbols=byte_counts[_SYMBOLS].sum(),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_windows(words),
        n_capitals=byte_counts[_CAPITALS].sum(),
        n_punctuation=byte_counts[_PUNCTUATION].sum(),
        n_short_words=np.count_nonzero(word_bytes <= SHORT_WORD_BYTES),
        n_doubled_words=sum(map(operator.eq, words, words[1:])),
    )


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[i:] for i in range(REPEAT_WINDOW_WORDS)), strict=False))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(ngram_counts.get, ngrams), np.int64, len(ngrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW_WORDS)))
