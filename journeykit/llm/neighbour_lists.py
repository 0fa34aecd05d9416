"""Top-k neighbour lists, refined iteratively by both graph construction and search.

Each list has an ``owner``, its ``nodes`` in descending order of ``scores``, and a ``fresh`` flag
for nodes that have not been expanded yet. Tasks process one block of owners at a time. Data sent
from one block to another is shuffled as a single *pack*: a row with the destination ``block`` and
arrays serialized into binary columns. The overhead of one Spark row per edge would far exceed the
computation, as would that of Spark arrays, which are converted element by element at every step.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import expr

from journeykit.llm.batches import flatten_lists, sizes_to_offsets, is_run_start

NEIGHBOUR_LIST_SCHEMA = "owner long, nodes binary, scores binary, fresh binary"
PACKED_ENTRY_SCHEMA = (
    "block int, owners binary, nodes binary, scores binary, fresh binary"
)
NO_NODE = -1
TASK_VECTOR_BYTES = 64 << 20
TASK_LINKS = 1 << 21
MIN_BLOCKS = 12
MIN_BLOCK_ROWS = 256

# Bit width and dtype of a node's offset within its block.
PLACE_BITS, PLACE = 16, np.uint16

_LIST_TYPES = {"nodes": np.int64, "scores": np.float32, "fresh": np.bool_}
_ENTRY_TYPES = {"owners": np.int64, **_LIST_TYPES}


@dataclass(frozen=True)
class Blocks:
    """A range partitioning of owner ids 0 to ``size`` - 1 into blocks of ``rows`` ids."""

    size: int
    rows: int

    @classmethod
    def of(cls, size: int, max_rows: int) -> "Blocks":
        """Create evenly sized blocks that each fit in a task, with enough for parallelism."""
        target_rows = max(-(-size // MIN_BLOCKS), MIN_BLOCK_ROWS)
        num_blocks = -(-size // max(min(target_rows, max_rows, 1 << PLACE_BITS), 1))
        return cls(size, -(-size // num_blocks))

    @property
    def count(self) -> int:
        return -(-self.size // self.rows)

    def owners(self, block_id: int) -> np.ndarray:
        """Return the owner ids in a block."""
        return np.arange(
            block_id * self.rows, min((block_id + 1) * self.rows, self.size)
        )

    def addressed(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` column derived from each row's ``owner``."""
        return df.withColumn("block", expr(f"int(owner DIV {self.rows})"))


@dataclass(frozen=True)
class Entries:
    """Entries of multiple neighbour lists, stored as flat parallel arrays."""

    owners: np.ndarray
    nodes: np.ndarray
    scores: np.ndarray
    fresh: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Entries":
        """Flatten a table with one neighbour list per row into entries."""
        owners = np.repeat(
            table["owner"].to_numpy(), item_counts(table, "fresh", np.bool_)
        )
        return cls(
            owners,
            *(unpack_column(table, name, dtype) for name, dtype in _LIST_TYPES.items()),
        )

    @classmethod
    def found(
        cls, owners: np.ndarray, nodes: np.ndarray, scores: np.ndarray
    ) -> "Entries":
        """Create entries that are all flagged as ``fresh``."""
        return cls(owners, nodes, scores, np.ones(len(nodes), dtype=bool))

    @classmethod
    def best(cls, parts: list["Entries"], k: int) -> "Entries":
        """Merge ``parts`` and return the top ``k`` nodes for each owner.

        Ties go to the smaller node id. Deduplication prefers an expanded entry to a fresh one.

        Each entry is packed into one integer sort key, which is much faster than a multi-key sort.
        If owner and node ids need more than 30 bits together, scores lose their low-order bits.
        """
        keys, nodes, scores, fresh = (
            np.concatenate([getattr(part, name) for part in parts], dtype=dtype)
            for name, dtype in _ENTRY_TYPES.items()
        )
        if not len(keys):
            return cls(keys, nodes, scores, fresh)
        min_owner, min_node = keys.min(), nodes.min()
        keys -= min_owner
        nodes -= min_node
        node_bits = int(nodes.max()).bit_length()
        score_bits = min(32, 62 - node_bits - int(keys.max()).bit_length())
        link_bits = node_bits + 1
        owner_shift = node_bits + 1 + score_bits
        link_mask = (1 << link_bits) - 1
        score_mask = (1 << score_bits) - 1

        # Adding zero converts -0.0 to +0.0, so that both get the same sort key.
        score_keys = _flip_score_bits((scores + 0).view(np.uint32)) >> 32 - score_bits
        _pack_and_sort_keys(
            keys, (nodes, node_bits), (fresh, 1), (score_keys, score_bits)
        )
        keys = keys[is_run_start(keys >> score_bits + 1)]
        score_keys = keys & score_mask
        links = keys >> score_bits & link_mask
        keys >>= owner_shift
        is_top_k = np.ones(len(keys), dtype=bool)
        is_top_k[k:] = keys[k:] != keys[:-k]
        _pack_and_sort_keys(keys, (score_keys, score_bits), (links, link_bits))
        keys = keys[is_top_k]

        score_keys = (keys >> link_bits & score_mask).astype(
            np.uint32
        ) << 32 - score_bits
        truncated_scores = (
            _flip_score_bits(score_keys) >> 32 - score_bits << 32 - score_bits
        )
        return cls(
            (keys >> owner_shift) + min_owner,
            ((keys & link_mask) >> 1) + min_node,
            truncated_scores.view(np.float32),
            (keys & 1).astype(bool),
        )

    @classmethod
    def of_packs(cls, packs: pa.Table) -> "Entries":
        """Deserialize entries packed by :meth:`packs`."""
        return cls(
            *(unpack_column(packs, name, dtype) for name, dtype in _ENTRY_TYPES.items())
        )

    def packs(self, blocks: Blocks) -> pa.Table:
        """Serialize to one pack per non-empty block. Entries must be sorted by owner."""
        return pack_by_block(self.owners // blocks.rows, **vars(self))

    def sizes(self, owners: np.ndarray) -> np.ndarray:
        """Count the entries of each owner.

        Entries must be sorted by owner, and ``owners`` must list every owner in ascending order.
        """
        return np.diff(np.searchsorted(self.owners, owners), append=len(self.owners))

    def lists(self, owners: np.ndarray) -> pa.Table:
        """Return one neighbour list row per owner. The preconditions of :meth:`sizes` apply."""
        sizes = self.sizes(owners)
        columns = {
            name: to_binary_array(getattr(self, name), sizes) for name in _LIST_TYPES
        }
        return pa.table({"owner": owners, **columns})


def group_by_block(df: DataFrame, num_partitions: int) -> GroupedData:
    """Group by ``block``, assigning blocks round-robin because hashing so few would cause skew."""
    return df.repartitionById(num_partitions, "block").groupBy("block")


def map_packs(
    packs: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each pack as a single-row table."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                yield from func(pa.table(batch.slice(row_index, 1))).to_batches()

    return packs.mapInArrow(map_batches, schema)


def pack_by_block(blocks: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Serialize ``columns`` to one pack per block. Values must be sorted by ``blocks``."""
    block_starts = np.flatnonzero(is_run_start(blocks))
    packed_columns = {
        name: pa.array(
            [part.tobytes() for part in np.split(values, block_starts)[1:]], pa.binary()
        )
        for name, values in columns.items()
    }
    return pa.table({"block": blocks[block_starts].astype(np.int32), **packed_columns})


def unpack_column(packs: pa.Table, column: str, dtype: type | np.dtype) -> np.ndarray:
    """Deserialize a binary ``column`` of all ``packs`` into one flat array."""
    return np.frombuffer(b"".join(packs[column].to_pylist()), dtype)


def item_counts(packs: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Return the number of elements in each pack's binary ``column``."""
    return pc.binary_length(packs[column]).to_numpy() // np.dtype(dtype).itemsize


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``values`` into slices of the given ``sizes`` and encode each as one binary value."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32()).buffers()[
        1
    ]
    buffers = [None, offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def sample_nodes(sample_size: int, num_nodes: int, salt: int) -> Column:
    """Sample ``sample_size`` node ids deterministically by hashing the row's ``owner``."""
    node_expr = f"pmod(xxhash64(owner, nth, {salt}), {num_nodes}L)"
    return expr(f"transform(sequence(1, {sample_size}), nth -> {node_expr})")


def vector_matrix(
    table: pa.Table | pa.RecordBatch, column: str = "vector"
) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    return flatten_lists(table[column])[0].reshape(table.num_rows, -1)


def _flip_score_bits(bits: np.ndarray) -> np.ndarray:
    """Map float32 bits to integers that sort by descending score. This is its own inverse."""
    return bits ^ ((bits >> 31) - 1 >> 1)


def _pack_and_sort_keys(keys: np.ndarray, *fields: tuple[np.ndarray, int]) -> None:
    """Pack each ``(values, bit_width)`` field into the low bits of ``keys`` and sort in place."""
    for values, bit_width in fields:
        keys <<= bit_width
        keys |= values
    keys.sort()
