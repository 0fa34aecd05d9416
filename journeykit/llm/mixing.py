"""Mix sources with temperature sampling so that large sources do not dominate small ones.

A source with token share p gets a weight proportional to p ** exponent: 1 preserves the corpus
distribution, and 0 weights all sources equally. The exponent is lowered by bisection until the
weights reach a target entropy, or until the smallest source would exceed the epoch limit.

Weights are converted to token budgets. Each source's documents are hashed into blocks, every epoch
reads the blocks in a new seeded permutation, and reading stops at the last document within budget.
Sampling is therefore without replacement within an epoch. The plan stores only that cutoff for
each source, so applying it does not shuffle the document text.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    try_divide,
    xxhash64,
)

from journeykit.llm.staging import stage
from journeykit.operators.lookup import Lookup
from journeykit.operators.ordering import with_preceding_aggregates
from journeykit.runtime import release_snapshots

BISECTION_STEPS = 60


@dataclass(frozen=True)
class Mixture:
    """A per-source sampling plan.

    ``sources`` has one row per non-empty source: ``source``, ``tokens``, ``weight``, ``budget``,
    its number of ``blocks`` and ``full_epochs``, and ``stop``, the cutoff in the partial epoch.
    """

    exponent: float
    sources: DataFrame
    seed: int

    def draws(self, docs: DataFrame) -> DataFrame:
        """Return one row for each time a document is sampled, with sampling metadata.

        Adds or overwrites the source ``weight``, zero-based ``epoch``, ``block``, and ``progress``
        through the source's budget. Sorting by ``progress`` interleaves the sources block by block.
        """
        sampled = self._draw(docs)
        metadata_columns = ("weight", "epoch", "block", "progress")
        doc_columns = [
            col("row")[name].alias(name)
            for name in docs.drop(*metadata_columns).columns
        ]
        return sampled.select(*doc_columns, *metadata_columns)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` unchanged, once for each time they are sampled."""
        return self._draw(docs).select("row.*")

    def _draw(self, docs: DataFrame) -> DataFrame:
        keyed_docs = docs.select(
            struct("*").alias("row"), *_sampling_key_columns(self.seed)
        )
        plan_columns = ("tokens", "weight", "budget", "blocks", "full_epochs", "stop")
        docs_with_plan = Lookup.of(self.sources, "source_key").attach(
            keyed_docs, *plan_columns, how="inner"
        )
        epoch_fraction = col("block_turn") / 2.0**64 + 0.5
        epochs = col("budget") / col("tokens")
        return (
            docs_with_plan.withColumn("epoch", explode(sequence(lit(0), "full_epochs")))
            .withColumns(_epoch_order_columns(col("epoch"), self.seed))
            .filter("epoch < full_epochs OR struct(block_turn, doc_turn) < stop")
            .withColumn("progress", try_divide(col("epoch") + epoch_fraction, epochs))
        )


def plan_mixture(
    doc_sizes: DataFrame,
    *,
    evenness: float = 0.75,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    total_tokens: int | None = None,
    block_tokens: int = 1 << 16,
    seed: int = 42,
) -> Mixture:
    """Plan a mixture of ``total_tokens`` (default: the corpus size) from ``doc_sizes``.

    ``doc_sizes`` has ``doc_id``, ``source`` and ``n_tokens``. ``target_entropy`` is in bits. If it
    is omitted, ``evenness`` interpolates between the corpus entropy (0) and the entropy of uniform
    weights (1). ``max_epochs`` takes precedence over the target.

    Each source falls short of its budget by less than one document. Null is treated as its own
    source, null token counts as 0, and sources without tokens are skipped. Rows of a source with
    the same ``doc_id``, including null, form one document: all are counted and sampled together.
    """
    n_tokens = greatest(col("n_tokens").cast("long"), lit(0)).alias("n_tokens")
    docs = stage(doc_sizes.select("source", *_sampling_key_columns(seed), n_tokens))
    source_totals = docs.groupBy("source_key", "source").agg(
        F.sum("n_tokens").alias("tokens")
    )
    source_totals = stage(source_totals.filter("tokens > 0"))

    # Safe to collect: sources totalling T tokens have fewer than sqrt(2 * T) distinct sizes.
    histogram = sorted(source_totals.groupBy("tokens").count().collect())
    source_sizes, source_counts = np.array(histogram or [(1, 1)], dtype=float).T
    total_budget = (
        source_sizes @ source_counts if total_tokens is None else total_tokens
    )
    exponent = find_exponent(
        source_sizes, source_counts, total_budget, max_epochs, evenness, target_entropy
    )

    weight = F.pow("tokens", exponent) / float(source_sizes**exponent @ source_counts)
    budgets = source_totals.withColumns(
        {
            "weight": weight,
            "budget": F.round(weight * float(total_budget)).cast("long"),
            "blocks": ceil(col("tokens") / block_tokens),
        }
    ).withColumn("full_epochs", expr("int(budget DIV tokens)"))
    cutoffs = _find_budget_cutoffs(
        docs, Lookup.of(budgets, "source_key", bounded_by=source_totals), seed
    )
    plan = stage(budgets.join(cutoffs, "source_key"))
    release_snapshots(docs, source_totals)
    return Mixture(exponent, plan, seed)


def find_exponent(
    source_sizes: np.ndarray,
    source_counts: np.ndarray,
    total_tokens: float,
    max_epochs: float,
    evenness: float,
    target_entropy: float | None,
) -> float:
    """Find the exponent for ``source_counts[i]`` sources of ``source_sizes[i]`` tokens each."""

    def weights(exponent: float) -> np.ndarray:
        return source_sizes**exponent / (source_sizes**exponent @ source_counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ source_counts

    def required_epochs(exponent: float) -> float:
        return (weights(exponent) * total_tokens / source_sizes).max()

    if total_tokens > max_epochs * (source_sizes @ source_counts):
        raise ValueError(
            f"{total_tokens:.0f} tokens need more than {max_epochs} epochs."
        )
    if target_entropy is None:
        target_entropy = entropy(1) + evenness * (entropy(0) - entropy(1))
    target_exponent = _bisect_nearest_feasible(
        lambda e: entropy(e) >= target_entropy, wanted=1.0, fallback=0.0
    )
    return _bisect_nearest_feasible(
        lambda e: required_epochs(e) <= max_epochs, wanted=target_exponent, fallback=1.0
    )


def _bisect_nearest_feasible(
    is_feasible: Callable[[float], bool], wanted: float, fallback: float
) -> float:
    """Bisect for the feasible value nearest to ``wanted``; return ``fallback`` if none is found."""
    if is_feasible(wanted):
        return wanted
    for _ in range(BISECTION_STEPS):
        midpoint = (wanted + fallback) / 2
        wanted, fallback = (
            (wanted, midpoint) if is_feasible(midpoint) else (midpoint, fallback)
        )
    return fallback


def _sampling_key_columns(seed: int) -> list[Column]:
    return [
        to_json(struct("source")).alias("source_key"),
        xxhash64(lit(seed), "doc_id").alias("doc_hash"),
    ]


def _epoch_order_columns(epoch: Column, seed: int) -> dict[str, Column]:
    block = pmod("doc_hash", "blocks")
    return {
        "block": block,
        "block_turn": xxhash64(lit(seed), "source_key", epoch, block),
        "doc_turn": xxhash64("doc_hash", epoch),
    }


def _find_budget_cutoffs(docs: DataFrame, budgets: Lookup, seed: int) -> DataFrame:
    """Find the position of the first over-budget document in each source's last epoch."""
    last_epoch = budgets.attach(
        docs, "blocks", "full_epochs", "budget % tokens AS allowance", how="inner"
    ).withColumns(_epoch_order_columns(col("full_epochs"), seed))
    token_count = F.sum("n_tokens").alias("size")

    block_sizes = last_epoch.groupBy("source_key", "allowance", "block_turn").agg(
        token_count
    )
    cutoff_blocks = (
        with_preceding_aggregates(
            block_sizes, "source_key", ["block_turn"], spent=(F.sum, "size")
        )
        .withColumn("room", expr("allowance - coalesce(spent, 0)"))
        .filter("room >= 0 AND room < size")
        .select("source_key", "block_turn", "room")
    )
    cumulative_tokens = F.sum("size").over(
        Window.partitionBy("source_key").orderBy("doc_turn")
    )
    return (
        last_epoch.join(cutoff_blocks, ["source_key", "block_turn"])
        .groupBy("source_key", "block_turn", "room", "doc_turn")
        .agg(token_count)
        .withColumn("spent", cumulative_tokens)
        .filter("spent > room")
        .groupBy("source_key")
        .agg(F.min(struct("block_turn", "doc_turn")).alias("stop"))
    )
