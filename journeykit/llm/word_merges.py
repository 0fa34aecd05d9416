"""A much faster, tiktoken-based encoder for lowercasing BPE models with an end-of-word suffix.

``tokenizers`` ranks a token pair by its merge rule, while tiktoken ranks it by the concatenated
token. They agree on every token that encodes to itself in isolation: a pair that forms the token is
an intermediate state of that encoding, so it must be the final merge. All other tokens are
unreachable and are excluded. The end-of-word suffix is represented as a space, which merges with
the last byte before any other merge.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import tokenizers

from journeykit.llm.batches import to_list_array

# Short words of Latin and Cyrillic letters, digits and punctuation. These are unchanged by NFC, and
# their character classes and lowercase mappings are stable across Unicode versions.
_PLAIN_WORD_PATTERN = (
    r"^[!-~\x{A1}-\x{12F}\x{131}-\x{24F}\x{400}-\x{45F}\x{2010}-\x{2027}]{1,64}$"
)
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SEPARATOR = "\n"


class WordBpeEncoder:
    """BPE encoder that exactly matches the configured tokenizer on words accepted by :meth:`takes`."""

    def __init__(self, config: dict):
        model = config["model"]
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"]
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        base_bpe = tokenizers.models.BPE(vocabulary, merges)
        suffix_bpe = tokenizers.models.BPE(
            vocabulary, merges, end_of_word_suffix=word_suffix
        )
        char_to_byte = _byte_alphabet()

        tokens = {bytes([byte]): char for char, byte in char_to_byte.items()}
        tokens |= {byte + b" ": char + word_suffix for byte, char in tokens.items()}
        for token in map("".join, merges):
            chars = token.removesuffix(word_suffix)
            ends_word = token.endswith(word_suffix)
            if len((suffix_bpe if ends_word else base_bpe).tokenize(chars)) == 1:
                tokens.setdefault(
                    bytes(map(char_to_byte.get, chars)) + b" " * ends_word, token
                )
        self._ranks = {token_bytes: rank for rank, token_bytes in enumerate(tokens)}
        self._ids = np.array([vocabulary[token] for token in tokens.values()], np.int32)
        self._splitter = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._specials = [token["content"] for token in config["added_tokens"]]

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_encoding"
        }

    @staticmethod
    def suits(config: dict) -> bool:
        """Return whether the tokenizer config is supported and has one merge rule per token."""
        model = config["model"]
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        special_tokens = {token["content"] for token in config["added_tokens"]}
        return bool(
            model.get("end_of_word_suffix")
            and not any(map(model.get, unsupported_options))
            and len(model["vocab"].keys() - special_tokens)
            == 2 * 256 + len(model["merges"])
            and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and [step["type"] for step in steps] == ["Split", "ByteLevel"]
            and steps[0]["invert"]
            and not (steps[1]["use_regex"] or steps[1]["add_prefix_space"])
        )

    def takes(self, words: pa.Array) -> np.ndarray:
        """Return a mask of words that match the plain-word pattern and contain no special token."""
        mask = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for special_token in self._specials:
            mask = pc.and_not(mask, pc.match_substring(words, special_token))
        return mask.to_numpy(zero_copy_only=False)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each word."""
        text = _WORD_SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""]).lower()
        parts = regex.findall(f"{_WORD_SEPARATOR}|{self._splitter}", text)
        delimited_text = " ".join(parts).replace(f"{_WORD_SEPARATOR} ", _WORD_SEPARATOR)
        ranks = self._encoding.encode_to_numpy(delimited_text)
        is_separator = ranks == self._ranks[_WORD_SEPARATOR.encode()]
        sizes = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return to_list_array(self._ids[ranks[~is_separator]], sizes)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=f"{_WORD_SEPARATOR}|[^ ]+ ",
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def _byte_alphabet() -> dict[str, int]:
    """Map BPE characters to bytes. Visible Latin-1 maps to itself; other bytes use U+0100 onward."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(0x100) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + n): b for n, b in enumerate(unprintable)
    }
