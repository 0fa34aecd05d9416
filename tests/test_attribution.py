"""Test attribution against hand-computed cases and the Markov model against brute force."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from journeykit.attribution import journeys, markov, reports
from journeykit.sql_definitions import SqlDefinitions
from journeykit.warehouse.star import open_star_schema
from tests.builders import (
    collect_by_key,
    campaign,
    enrolled,
    make_journey,
    make_lead,
    make_rule,
    spend,
    make_touch,
)
from tests.sql_comparison import run_sql


def test_weights_follow_touch_order_despite_sequence_gaps(star_of):
    touch_seqs = [-7, 2, 5, 70_000, 2_000_000_000]
    star = star_of(
        crm_leads=[make_lead(str(n)) for n in (1, 2, 3, 5)],
        touchpoints=[
            make_touch(str(n), seq)
            for n in (1, 2, 3, 5)
            for seq in reversed(touch_seqs[:n])
        ],
    )
    weights = defaultdict(list)
    for row in sorted(reports.touch_weights(star).collect()):
        weights[row.total_touches].append(row[-4:])

    assert weights == {
        1: [(1, 1, 1, 1)],
        2: [(1, 0, 0.5, 0.5), (0, 1, 0.5, 0.5)],
        3: [(1, 0, 0.333333, 0.4), (0, 0, 0.333333, 0.2), (0, 1, 0.333333, 0.4)],
        5: [(1, 0, 0.2, 0.4), *[(0, 0, 0.2, 0.066667)] * 3, (0, 1, 0.2, 0.4)],
    }


@pytest.fixture
def one_journey(star_of):
    return star_of(
        crm_leads=[enrolled("a", "3000000")],
        touchpoints=make_journey("a", "search", "search", "mail")
        + make_journey("orphan", "social"),
        campaign_master=[campaign("search"), campaign("social", "Social")],
        ad_spend=[spend("search", "1000"), spend("social", "50")],
    )


def test_ratios_are_null_without_spend_and_spend_only_channels_are_opt_in(one_journey):
    metrics = ("ft_cac", "lt_cac", "lt_roas", "pb_enrollments", "pb_cac")
    with_touches = {
        "Search": (1000, None, 0, 0.6, 1666.67),
        "Mail": (None, None, None, 0.4, None),
    }
    assert (
        collect_by_key(
            reports.channel_attribution(one_journey), "channel_name", *metrics
        )
        == with_touches
    )

    all_channels_df = reports.channel_attribution(one_journey, include_spend_only=True)
    spend_only = {"Social": (None, None, 0, 0, None)}
    assert (
        collect_by_key(all_channels_df, "channel_name", *metrics)
        == with_touches | spend_only
    )


def test_only_unrounded_linear_credit_preserves_total_revenue(one_journey):
    rounded = collect_by_key(
        reports.channel_attribution(one_journey), "channel_name", "lin_revenue"
    )
    assert rounded == {"Search": 1_999_998, "Mail": 999_999}
    exact = collect_by_key(
        reports.paid_linear_summary(one_journey), "channel_name", "linear_revenue"
    )
    assert exact == {"Search": pytest.approx(2_000_000, abs=1e-6)}


def test_paths_collapse_consecutive_duplicates_and_label_overlong_journeys(star_of):
    star = star_of(
        crm_leads=[
            make_lead(name) for name in ("short", "longest", "overlong", "untouched")
        ],
        touchpoints=make_journey("short", "mail", "mail", "search", "mail")
        + make_journey("longest", *["search"] * 98, "social")
        + make_journey("overlong", *["search"] * 100),
    )
    assert collect_by_key(journeys.journey_paths(star), "journey_path", "touches") == {
        "Mail > Search > Mail": 4,
        "Search > Social": 99,
        "(overlong)": 100,
        "(no touch)": 0,
    }


def enrollment_probability(
    state_paths: list[list[str]], removed_channel: str | None
) -> float:
    """Compute enrollment probability by iterating the chain until all probability is absorbed."""
    transitions = defaultdict(Counter)
    for path in state_paths:
        for origin, target in pairwise(path):
            transitions[origin]["(lost)" if target == removed_channel else target] += 1
    state_probs, enrolled_prob = {"(start)": 1.0}, 0.0
    while sum(state_probs.values()) > 1e-15:
        next_probs = Counter()
        for origin, prob in state_probs.items():
            for target, count in transitions[origin].items():
                next_probs[target] += prob * count / transitions[origin].total()
        enrolled_prob += next_probs["(enrolled)"]
        state_probs = next_probs
    return enrolled_prob


def test_removal_effects_match_brute_force(spark, odd_dir):
    touches_sql = SqlDefinitions().statement("loaded_touches")
    _, paths = run_sql(
        f"""SELECT list(channel_name ORDER BY touch_seq), converted_flag
            FROM ({touches_sql}) GROUP BY prospect_id, converted_flag""",
        odd_dir,
    )
    state_paths = [
        ["(start)", *path, "(enrolled)" if converted else "(lost)"]
        for path, converted in paths
    ]
    touch_counts = Counter(channel for path, _ in paths for channel in path)
    removal_probs = {
        channel: enrollment_probability(state_paths, channel)
        for channel in touch_counts
    }
    effects = {
        c: 1 - prob / enrollment_probability(state_paths, None)
        for c, prob in removal_probs.items()
    }
    enrollments_per_effect = sum(converted for _, converted in paths) / sum(
        effects.values()
    )

    rows = markov.removal_attribution(open_star_schema(spark, odd_dir)).collect()

    assert {row[0]: row[1:] for row in rows} == {
        c: pytest.approx(
            (count, removal_probs[c], effects[c], effects[c] * enrollments_per_effect),
            rel=1e-9,
        )
        for c, count in touch_counts.items()
    }


def test_removal_effects_are_null_without_enrollments(star_of):
    star = star_of(
        crm_leads=[make_lead("a")], touchpoints=make_journey("a", "search", "search")
    )
    assert markov.removal_attribution(star).collect() == [
        ("Search", 2, 0.0, None, None)
    ]
    assert markov.removal_attribution(star_of()).collect() == []


def test_removal_attribution_handles_over_a_thousand_channels(star_of):
    sources = [f"source {number}" for number in range(1200)]
    star = star_of(
        channel_map=[make_rule(source, source.title()) for source in sources],
        crm_leads=[enrolled("a"), make_lead("b")],
        touchpoints=[*make_journey("a", *sources[1:]), *make_journey("b", sources[0])],
    )
    effects = collect_by_key(
        markov.removal_attribution(star), "channel_name", "removal_effect"
    )
    expected = {source.title(): int(source != sources[0]) for source in sources}
    assert effects == pytest.approx(expected)
