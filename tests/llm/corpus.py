"""Builders for small test corpora. All words, names and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from journeykit.runtime import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
SHORT_WORDS = "a an the of to in it is".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r  ",
    "one",
    "Two WORDS",
    "ÄÖÜ İstanbul ΟΔΟΣ straße é ́x",
    "no break wide\x1cseparator\x85next",
    "😀 日本語 😀😀 nul\x00inside ﻿mark",
    "<s> </s> <unk> <0x41> <|endoftext|>x a▁b ▁ it's  two   spaces \n lead",
    "w" * 30_000,
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "id key row count counts group score label data spans fingerprint component_id place "
    "weight epoch block n_tokens length piece offset sequence_id source_key _id _slice _salt"
).split()


def prose(seed: int, words: int = 120, syllables: Sequence[int] = (2, 3, 4)) -> str:
    """Generate random sentences of synthetic words."""
    rng, tokens = random.Random(seed), []
    for i in range(words):
        word = "".join(rng.choices(SYLLABLES, k=rng.choice(syllables)))
        word = rng.choice(SHORT_WORDS) if rng.random() < 0.35 else word
        if not i or tokens[-1].endswith("."):
            word = word.capitalize()
        tokens.append(word + ("." if rng.random() < 0.08 else ""))
    return " ".join(tokens)


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    words = prose(seed).split()
    corrupted_texts = (" | ".join(words), "!! ".join(words).upper(), "### ".join(words))
    return corrupted_texts[seed % 3]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from literal rows, coalesced to three partitions."""
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl)).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal names.

    Each row is ``(doc_id, text)`` or ``(doc_id, text, lang, source)``.
    """
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    docs = create_df(
        spark, padded_rows, "doc_id long, text string, lang string, source string"
    )
    return docs.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))


def with_edge_case_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Return numbered ``texts`` followed by edge cases, a duplicate row and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, prose(999_999))]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two lists of rows are equal as multisets."""
    actual_rows, expected_rows = (
        sorted(repr(tuple(row)) for row in rows) for rows in (actual, expected)
    )
    assert actual_rows == expected_rows
