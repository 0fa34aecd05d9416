"""Tests for temperature-based mixture weights and sampling accuracy."""

from collections import Counter

import numpy as np
import pytest

from journeykit.llm.mixing import find_exponent, plan_mixture
from tests.llm.corpus import documents, create_df, assert_same_rows

SIZES_SCHEMA = "doc_id long, source string, n_tokens long"
TOKENS = np.array([900.0, 90.0, 10.0])
ONE_EACH = np.ones(3)


def weights(exponent: float) -> np.ndarray:
    return TOKENS**exponent / (TOKENS**exponent).sum()


def test_exponent_meets_target_entropy():
    source_weights = weights(
        find_exponent(TOKENS, ONE_EACH, 1000, 100, 0, target_entropy=1.3)
    )
    assert -source_weights @ np.log2(source_weights) == pytest.approx(1.3)
    assert find_exponent(TOKENS, ONE_EACH, 1000, 100, 0, target_entropy=0.1) == 1
    assert find_exponent(TOKENS, ONE_EACH, 1000, 100, 0, target_entropy=9) == 0


def test_epoch_limit_takes_precedence_over_target():
    source_weights = weights(find_exponent(TOKENS, ONE_EACH, 1000, 3, 1, None))
    assert (source_weights * 1000 / TOKENS).max() == pytest.approx(3)
    with pytest.raises(ValueError, match="epochs"):
        find_exponent(TOKENS, ONE_EACH, 5000, 3, 1, None)


def test_sampling_meets_token_budgets_evenly_regardless_of_partitioning(
    spark, many_partitions
):
    sources = ["hot"] * 900 + ["small"] * 90 + [None] * 30
    rows = [(i, source, 5 + i % 11) for i, source in enumerate(sources)]
    rows += [rows[950], (None, "small", 7), (2000, "hot", None), (2001, "no tokens", 0)]
    sizes = create_df(spark, rows, SIZES_SCHEMA)
    mixture = plan_mixture(sizes, block_tokens=100)
    samples = mixture.draws(sizes).collect()

    plans = mixture.sources.collect()
    assert (
        {plan.source for plan in plans}
        == {row.source for row in samples}
        == set(sources)
    )
    assert sum(plan.weight for plan in plans) == pytest.approx(1)
    for plan in plans:
        source_samples = [row for row in samples if row.source == plan.source]
        assert 0 <= plan.budget - sum(row.n_tokens or 0 for row in source_samples) < 30
        counts_by_id = Counter(row.doc_id for row in source_samples)
        repeat_counts = {
            counts_by_id[i]
            for i, source, _ in rows
            if source == plan.source and i != 950
        }
        assert (
            repeat_counts <= {plan.full_epochs, plan.full_epochs + 1}
            and max(repeat_counts) <= 4
        )
    repartitioned_mixture = plan_mixture(sizes.repartition(5), block_tokens=100)
    assert_same_rows(repartitioned_mixture.draws(sizes).collect(), samples)

    hot_samples = [row for row in samples if row.source == "hot"]
    assert len({row.block for row in hot_samples}) < 0.8 * max(
        plan.blocks for plan in plans
    )
    docs = documents(spark, [(i, None, None, source) for i, source, _ in rows])
    expected_df = documents(
        spark, [(row.doc_id, None, None, row.source) for row in samples]
    )
    assert_same_rows(mixture.apply(docs).collect(), expected_df.collect())


@pytest.mark.parametrize("rows", [[], [(1, "only", 5), (2, "only", 10**9)]])
def test_empty_or_single_source_input_is_unchanged(spark, rows):
    sizes = create_df(spark, rows, SIZES_SCHEMA)
    assert_same_rows(plan_mixture(sizes).apply(sizes).collect(), rows)
