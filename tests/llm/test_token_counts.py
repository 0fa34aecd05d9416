"""Tests for pre-tokenization and token counts against the libraries' full-text encoding."""

import os
import random
from collections.abc import Callable
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from journeykit.llm.token_counts import count_tokens, find_single_token_strings
from journeykit.llm.vocabularies import load_vocabulary
from tests.llm.corpus import documents, prose, assert_same_rows, with_edge_case_rows

TOKENIZER_FILES = ("piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [*" \n\t\r ́\x1c▁;Σ1", "  ", "'s", "the", "<s>", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
    "".join
)

load_cached_vocabulary = cache(load_vocabulary)


@cache
def library_encoder(file: str) -> Callable[[str], list[int]]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if file.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(deadline=None, max_examples=500)
@given(st.lists(TEXTS, min_size=1, max_size=3))
def test_pre_token_encoding_matches_full_text_encoding(file, texts):
    for text, pre_tokens in zip(
        texts, load_cached_vocabulary(file).pre_tokens(texts), strict=True
    ):
        encoded = load_cached_vocabulary(file).encode_alone(pre_tokens.values)
        assert encoded.flatten().to_pylist() == library_encoder(file)(text)


def test_single_token_strings_exclude_special_and_byte_tokens():
    single_token_strings = set(
        find_single_token_strings(
            load_cached_vocabulary(TOKENIZER_FILES[0])
        ).to_pylist()
    )
    assert "▁the" in single_token_strings
    assert not single_token_strings & {"<s>", "<unk>", "<0x41>"}


def test_fast_path_merges_match_library_on_vocabulary_entries_and_characters():
    rng = random.Random(0)
    entries = sorted(load_cached_vocabulary(TOKENIZER_FILES[1]).strings())
    compounds = ["".join(rng.choices(entries, k=3)).capitalize() for _ in range(20_000)]
    character_cases = [f"a{c}{c}'s{c}1" for c in map(chr, range(0x21, 0x2100))]
    words = [
        *entries,
        *compounds,
        *character_cases,
        *[c * n for c in "a!" for n in range(80)],
    ]
    assert (
        load_cached_vocabulary(TOKENIZER_FILES[1])._quick.takes(pa.array(words)).mean()
        > 0.8
    )
    encoded = (
        load_cached_vocabulary(TOKENIZER_FILES[1])
        .encode_alone(pa.array(words))
        .to_pylist()
    )
    assert encoded == list(map(library_encoder(TOKENIZER_FILES[1]), words))


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_token_counts_match_library(spark, file):
    rows = with_edge_case_rows([prose(1), prose(2, 6000), "the of and"])
    actual = count_tokens(
        documents(spark, rows), load_cached_vocabulary(file)
    ).collect()
    sizes = [
        (i, len((t or "").encode()), len(library_encoder(file)(t or "")))
        for i, t in rows
    ]
    assert_same_rows(
        [row[:4] for row in actual], [(*size, size[2] > 4096) for size in sizes]
    )
    assert [row.n_whole_tokens for row in actual if row.doc_id == 2] == [3]


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(
        documents(spark, []), load_cached_vocabulary(TOKENIZER_FILES[0])
    ).isEmpty()
