"""Exact token counts with a fast path for single-token strings.

A vocabulary entry does not always encode to one token: its merges may apply in a different order,
or it may be a special token's name. Each entry is therefore encoded on its own before the job
starts. Tasks count verified single-token pre-tokens as 1 and only run the merges for the rest.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from journeykit.llm.batches import decoded, map_text_chunks, sizes_to_offsets
from journeykit.llm.staging import repartition_small_input
from journeykit.llm.vocabularies import TOKENIZED_CHUNK_BYTES, Vocabulary

_COUNTS_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("n_bytes", "n_tokens", "n_whole_tokens")]
)


def find_single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token on their own."""
    strings = pa.array(vocabulary.strings()).unique()
    return strings.filter(pc.equal(vocabulary.encode_alone(strings).value_lengths(), 1))


def token_counts(text: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` (fast-path hits)."""
    single_tokens = find_single_token_strings(vocabulary)

    def count_chunk(texts: list[bytes]) -> list[tuple[int, int, int]]:
        pre_tokens = vocabulary.pre_tokens(list(map(decoded, texts)))
        dict_encoded = pre_tokens.values.dictionary_encode()
        is_single = pc.is_in(dict_encoded.dictionary, single_tokens).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(is_single), np.int32)
        tokenized = vocabulary.encode_alone(dict_encoded.dictionary.filter(~is_single))
        counts[~is_single] = tokenized.value_lengths().to_numpy()

        def sum_by_text(entry_values: np.ndarray) -> list[int]:
            prefix_sums = sizes_to_offsets(
                entry_values[dict_encoded.indices.to_numpy()]
            )
            return np.diff(prefix_sums[pre_tokens.offsets.to_numpy()]).tolist()

        return list(
            zip(
                map(len, texts),
                sum_by_text(counts),
                sum_by_text(is_single),
                strict=True,
            )
        )

    return map_text_chunks(
        text, lambda: count_chunk, _COUNTS_TYPE, TOKENIZED_CHUNK_BYTES
    )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``n_whole_tokens`` per row.

    Counts match the tokenizer's output for the full text, without added special tokens. Null and
    empty texts count as 0. Rows are processed independently, so null and duplicate ids are kept.
    """
    counts = token_counts(col("text"), vocabulary).alias("counts")
    return (
        repartition_small_input(docs.select("doc_id", "text"))
        .select("doc_id", counts)
        .select(
            "doc_id",
            "counts.n_bytes",
            "counts.n_tokens",
            (col("counts.n_tokens") > limit).alias("over_limit"),
            "counts.n_whole_tokens",
        )
    )
