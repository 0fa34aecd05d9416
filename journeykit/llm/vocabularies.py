"""Adapters for public tokenizer files that split text into independently encodable pre-tokens.

No token spans two pre-tokens, so a text's token ids are the concatenated ids of its pre-tokens.
Token counting and packing rely on a corpus having far fewer distinct pre-tokens than total words.
Tokenizer files are read once on the driver and serialized with the tasks.
"""

import json
import os
import re
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from journeykit.llm.batches import sizes_to_offsets
from journeykit.llm.word_merges import WordBpeEncoder

# Each distinct pre-token is encoded once per text chunk of this size.
TOKENIZED_CHUNK_BYTES = 12 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PRE_TOKENS_TYPE = pa.list_(pa.string())

# Appending this protobuf fragment to a SentencePiece model disables add_dummy_prefix and
# remove_extra_whitespaces in its normalizer_spec. Both should only apply to whole texts.
_PASSTHROUGH_NORMALIZER_SPEC = b"\x1a\x04\x18\x00\x20\x00"
_METASPACE_WORD_PATTERN = re.compile("▁*[^▁]+|▁+")
_SPACE_DELIMITED_PATTERN = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*|\s+")


class Vocabulary(Protocol):
    """Interface for a tokenizer that does not add special tokens, truncate or pad."""

    def strings(self) -> list[str]:
        """Return the vocabulary entries in pre-token form."""

    def pre_tokens(self, texts: list[str]) -> pa.ListArray:
        """Split each text into pre-tokens at boundaries that no token can span."""

    def encode_alone(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode each pre-token independently to token ids using the tokenizer's merge rules."""


def load_vocabulary(file: str, folder: str | None = None) -> Vocabulary:
    """Load a SentencePiece ``.model`` or a tokenizers ``.json`` file.

    Relative paths are resolved against ``folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
    if path.suffix == ".model":
        return SentencePieceVocabulary(path.read_bytes())
    if path.suffix == ".json":
        return JsonVocabulary(path.read_text(encoding="utf-8"))
    raise ValueError(f"{path} is neither a .model nor a .json tokenizer.")


class SentencePieceVocabulary:
    """A SentencePiece model with byte fallback whose pieces never cross word boundaries."""

    def __init__(self, model: bytes):
        self._model = model
        if not all(map(_METASPACE_WORD_PATTERN.fullmatch, self.strings())):
            raise ValueError("The model has pieces that span words, so no cut is safe.")

    def __getstate__(self) -> dict:
        return {"_model": self._model}

    def strings(self) -> list[str]:
        return self._merger.id_to_piece(list(range(self._merger.get_piece_size())))

    def pre_tokens(self, texts: list[str]) -> pa.ListArray:
        normalized = [self._normalizer.normalize(text).encode() for text in texts]
        text_offsets = sizes_to_offsets(np.array([len(text) for text in normalized]))
        data = np.frombuffer(b"".join([*normalized, bytes(3)]), np.uint8)
        byte0, byte1, byte2 = "▁".encode()
        is_boundary = (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        is_boundary[3:] &= ~is_boundary[:-3]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(offsets, text_offsets).astype(np.int32), words
        )

    def encode_alone(self, pre_tokens: pa.Array) -> pa.ListArray:
        strings = pre_tokens.to_numpy(zero_copy_only=False).tolist()
        return pa.array(self._merger.encode(strings, num_threads=1), _TOKEN_IDS_TYPE)

    @cached_property
    def _normalizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _merger(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(
            model_proto=self._model + _PASSTHROUGH_NORMALIZER_SPEC
        )


class JsonVocabulary:
    """A ``tokenizers`` model that either drops whitespace or is byte-level with word splitting."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        probes = pa.array([" a \t\n\v\f\rb ", "a", "b"])
        spaced_ids, a_ids, b_ids = self._encode_by_library(probes).to_pylist()
        self._drops_space = spaced_ids == a_ids + b_ids
        splits_words = (
            pre_tokenizer.get("use_regex") and not pre_tokenizer["add_prefix_space"]
        )
        if not self._drops_space and (config["normalizer"] or not splits_words):
            raise ValueError("The tokenizer may merge across words, so no cut is safe.")
        self._quick = WordBpeEncoder(config) if WordBpeEncoder.suits(config) else None

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    def strings(self) -> list[str]:
        word_suffix = self._tokenizer.model.end_of_word_suffix or ""
        decode = tokenizers.decoders.ByteLevel().decode
        return [
            decode([token.removesuffix(word_suffix)])
            for token in self._tokenizer.get_vocab()
        ]

    def pre_tokens(self, texts: list[str]) -> pa.ListArray:
        if self._drops_space:
            return pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        splits = [
            pa.array([_SPACE_DELIMITED_PATTERN.findall(text)], _PRE_TOKENS_TYPE)
            for text in texts
        ]
        return pa.concat_arrays(splits)

    def encode_alone(self, pre_tokens: pa.Array) -> pa.ListArray:
        if self._quick is None:
            return self._encode_by_library(pre_tokens)
        is_plain = self._quick.takes(pre_tokens)
        plain_ids = self._quick.encode(pre_tokens.filter(is_plain))
        fallback_ids = self._encode_by_library(pre_tokens.filter(~is_plain))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, fallback_ids]).take(indices)

    def _encode_by_library(self, pre_tokens: pa.Array) -> pa.ListArray:
        strings = pre_tokens.to_pylist()
        ids = [[] for _ in strings]
        if any(strings):
            encoding = self._tokenizer.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            for word_id, token_id in zip(encoding.word_ids, encoding.ids, strict=True):
                ids[word_id].append(token_id)
        return pa.array(ids, _TOKEN_IDS_TYPE)

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
