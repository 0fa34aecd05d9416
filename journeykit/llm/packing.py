"""Pack documents into training sequences with minimum bin slack (MBS) bin packing.

Sequences are filled one at a time. Each starts with the longest remaining piece, and a bitset
subset-sum solver selects the pieces that best fill the remaining capacity (Gupta and Ho, 1999;
Fleszar and Hindi, 2002). Pieces of equal length are interchangeable, so the solver only needs a
length histogram, and each packing pattern is repeated as often as the counts allow. The problem
size therefore depends only on the sequence length, even though the plan covers the whole corpus.
Spark tokenizes the documents, builds the histogram, and assigns pieces to slots by rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from journeykit.llm.batches import decoded, map_text_chunks
from journeykit.llm.staging import repartition_small_input, stage
from journeykit.llm.vocabularies import TOKENIZED_CHUNK_BYTES, Vocabulary
from journeykit.operators.lookup import Lookup
from journeykit.operators.ordering import add_row_numbers
from journeykit.runtime import create_local_df

ID_BYTES = 4

# Pieces with a rank in [first_rank, end_rank) are assigned to consecutive sequences starting at
# first_sequence. Every sequence gets `each` of them, placed contiguously from first_offset.
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (encoded as
    little-endian uint32). Null or empty text yields a single piece containing only ``eos_id``.
    Duplicate rows, which mixture sampling creates intentionally, each produce their own pieces, as
    do rows with a null ID.
    """
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    piece_bytes = capacity * ID_BYTES

    def tokenize(texts: list[bytes]) -> list[list[bytes]]:
        pre_tokens = vocabulary.pre_tokens(list(map(decoded, texts)))
        dict_encoded = pre_tokens.values.dictionary_encode()
        token_lists = vocabulary.encode_alone(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        tokens = np.asarray(token_lists.values.to_numpy(), "<i4")
        doc_offsets = token_lists.offsets.take(pre_tokens.offsets).to_pylist()
        encoded = (
            tokens[start:end].tobytes() + eos_bytes
            for start, end in pairwise(doc_offsets)
        )
        return [
            [
                ids[offset : offset + piece_bytes]
                for offset in range(0, len(ids), piece_bytes)
            ]
            for ids in encoded
        ]

    pieces = map_text_chunks(
        col("text"), lambda: tokenize, pa.list_(pa.binary()), TOKENIZED_CHUNK_BYTES
    )
    return (
        repartition_small_input(docs.select("doc_id", "text"))
        .select("doc_id", posexplode_outer(pieces).alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            expr(f"length(ids) DIV {ID_BYTES} AS length"),
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and contiguous.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are overwritten, and all others are preserved. Pieces of
    equal length are ordered by a hash of ``doc_id`` and ``piece``, so the result does not depend
    on the partitioning.
    """
    input_df = pieces.drop("sequence_id", "offset")
    staged = stage(
        input_df.selectExpr("struct(*) AS row", "monotonically_increasing_id() AS key")
    )
    lengths = staged.selectExpr(
        "key", "bigint(row.length) AS length", "xxhash64(row.doc_id, row.piece) AS turn"
    )

    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(lengths.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")
    schema = StructType([StructField(name, LongType()) for name in _SLOT_COLUMNS])
    slots = stage(
        create_local_df(pieces.sparkSession, _generate_slots(counts, capacity), schema)
    )

    ranked, _ = add_row_numbers(lengths, ["length", "turn", "key"], "rank")
    assignments = (
        Lookup.of(slots, "length")
        .attach(ranked, *_SLOT_COLUMNS[1:], how="inner")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "key",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )
    return staged.join(assignments, "key").select("row.*", "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_minimum_slack_packing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(pattern, num_sequences)`` pairs that cover the length histogram ``counts``."""
    remaining = dict(sorted(counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = _solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        num_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_sequences


def _solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Select the pieces with the largest total length that fits in ``capacity``.

    Bit s of ``reachable`` is set if some subset sums to s. Lengths are expected in descending order
    and the search stops at an exact fit, which saves short pieces for the gaps that need them.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        for _ in range(min(count, capacity // length)):
            next_reachable = (reachable | reachable << length) & capacity_mask
            if next_reachable == reachable:
                break
            history.append((length, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _generate_slots(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    lengths = sorted(counts)
    next_rank = dict(
        zip(lengths, accumulate(map(counts.get, lengths), initial=1), strict=False)
    )
    sequence_id = 0
    for pattern, num_sequences in plan_minimum_slack_packing(counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += count * num_sequences
            yield length, first_rank, next_rank[length], count, sequence_id, offset
            offset += count * length
        sequence_id += num_sequences
