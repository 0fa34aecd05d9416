"""Helpers for passing texts and ragged arrays between Spark's Arrow batches and task code."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 1 << 20

ChunkFunction = Callable[[list[bytes]], Sequence]


def text_bytes(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    text: Column, func: Callable[[bytes], Any], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text."""
    return map_text_chunks(
        text, lambda: lambda texts: list(map(func, texts)), return_type
    )


def map_text_chunks(
    text: Column,
    init_task: Callable[[], ChunkFunction],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Like :func:`map_texts`, but with one-time initialisation per task.

    The function returned by ``init_task`` receives about ``chunk_bytes`` of text per call, which
    limits the number of intermediate objects regardless of the Arrow batch size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for texts in batches:
            func = func or init_task()
            for start, end in chunk_bounds(texts, chunk_bytes):
                yield pa.array(func(texts[start:end].to_pylist()), return_type)

    return arrow_udf(process_batches, from_arrow_type(return_type))(text_bytes(text))


def chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    """Return row ranges that each hold at most ``chunk_bytes`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = sizes_to_offsets(sizes)[:-1] // chunk_bytes
    return pairwise([*np.flatnonzero(is_run_start(chunk_ids)).tolist(), len(texts)])


def decoded(text: bytes) -> str:
    """Decode UTF-8 text, replacing invalid bytes with U+FFFD."""
    return text.decode(errors="replace")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and each position where any of ``keys`` changes."""
    is_start = np.zeros(len(keys[0]), dtype=bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and the length of each list."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values, pc.list_value_length(lists).to_numpy()


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and sizes. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )
