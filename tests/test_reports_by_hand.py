"""Test reports against hand-calculated results for a small synthetic dataset.

Lead a enrolls for 1,000 after touches on search, mail, search and social. Lead b has touches on
mail and search, the last a day late, and does not enroll. Lead c has no touches.
"""

from datetime import date

import pytest

from journeykit.catalog import discover_queries
from tests.builders import (
    RULES,
    campaign,
    enrolled,
    make_lead,
    spend,
    make_touch,
    write_extracts,
)

JANUARY, WEEK = date(2026, 1, 1), date(2026, 1, 5)


def make_profile(
    prospect_id: str, source: str, converted: int, seconds: int, **overrides
) -> dict:
    fields = {"total_time_spent_on_website": seconds, "specialization": "Law"}
    return {
        "prospect_id": prospect_id,
        "lead_source": source,
        "converted": converted,
        **fields,
        **overrides,
    }


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    data_dir = write_extracts(
        tmp_path_factory.mktemp("tiny"),
        channel_map=RULES,
        campaign_master=[campaign("s"), campaign("f", "Social")],
        campaign_plans=[
            dict(
                campaign_id="s",
                start_offset_days=0,
                end_offset_days=4,
                cpc_inr=5.0,
                ctr=0.2,
            )
        ],
        crm_leads=[
            enrolled("a", "1000", source="social", utm_campaign="f", lead_number=1),
            make_lead("b", "mail", utm_campaign="s"),
            make_lead("c", utm_campaign=" gone "),
            make_lead("c", stage=7),
        ],
        lead_profiles=[
            make_profile("a", " Social", 1, 900, lead_number=2),
            make_profile("b", "search", 1, 600),
            make_profile("z", "mail", 0, 0),
        ],
        touchpoints=[
            make_touch("a", 1, utm_campaign="s"),
            make_touch("a", 2, "mail", utm_campaign="(none)"),
            make_touch("a", 3, utm_campaign="s"),
            make_touch("a", 4, "social", utm_campaign="f"),
            make_touch("b", 1, "mail", utm_campaign="(none)"),
            *[make_touch("b", 2, day="2026-01-06", utm_campaign="s", record_no=6)] * 2,
            make_touch(None, 1, day="soon"),
        ],
        ad_spend=[spend("s", "100"), spend("s", "150", "2026-02-02"), spend("f", "50")],
    )

    def run_query(name: str, *columns: str, where: str = "true") -> list[tuple]:
        df = discover_queries()[name](spark, data_dir).filter(where)
        return sorted(map(tuple, df.select(*columns or ["*"]).collect()))

    return run_query


def test_plan_variance_counts_only_planned_days(rows_of):
    expected = ("s", JANUARY, WEEK, 100, 10, 100, 2, 150, 2.0, 0.5, None)
    assert rows_of("campaign_plan_variance") == [expected]


def test_period_kpis_use_ratios_of_sums(rows_of):
    assert rows_of("period_channel_kpis", where="scope_type = 'all'") == [
        ("month", JANUARY, "all", "all", 200, 20, 150, 3, 1, 1000, 50.0, 150.0, 6.6667),
        (
            "month",
            date(2026, 2, 1),
            "all",
            "all",
            100,
            10,
            150,
            0,
            0,
            0,
            None,
            None,
            0.0,
        ),
        ("week", WEEK, "all", "all", 200, 20, 150, 3, 1, 1000, 50.0, 150.0, 6.6667),
        (
            "week",
            date(2026, 2, 2),
            "all",
            "all",
            100,
            10,
            150,
            0,
            0,
            0,
            None,
            None,
            0.0,
        ),
    ]


def test_attributes_revenue_to_campaigns_by_model(rows_of):
    revenue_cols = [f"{model}_revenue" for model in ("ft", "lt", "lin", "pb")]
    assert rows_of(
        "campaign_attribution", "campaign_id", "touches", *revenue_cols, "pb_roas"
    ) == [
        ("(none)", 2, 0, 0, 250, 100, None),
        ("f", 1, 0, 1000, 250, 400, 8.0),
        ("s", 3, 1000, 0, 500, 500, 2.0),
    ]


def test_channels_are_ranked_within_cohort_and_course(rows_of):
    assert rows_of("cohort_course_attribution") == [
        (JANUARY, "Law", "Mail", 2, 1, 0, 0, 250, 100, 3),
        (JANUARY, "Law", "Search", 2, 1, 1000, 0, 500, 500, 1),
        (JANUARY, "Law", "Social", 1, 1, 0, 1000, 250, 400, 2),
    ]


def test_counts_lead_once_per_assisting_channel(rows_of):
    assert rows_of("channel_assists") == [
        ("Mail", "Search", 1, 1, 1, 0, 0),
        ("Mail", "Social", 1, 0, 1, 1, 1000),
        ("Search", "Social", 1, 1, 2, 1, 1000),
    ]


def test_reports_mismatch_between_lead_and_last_touch(rows_of):
    assert rows_of("dq_last_touch_mismatch") == [
        ("b", 2, "Mail", "Search", True, False, True)
    ]


def test_reports_each_crm_profile_mismatch(rows_of):
    assert rows_of("dq_profile_agreement") == [
        ("a", "lead_number", 1, 1),
        ("b", "label", 2, 2),
        ("b", "source", 2, 2),
        ("c", "no_profile", 3, None),
        ("z", "no_crm", None, 3),
    ]


def test_key_check_distinguishes_duplicates_conflicts_and_nulls(rows_of):
    assert rows_of("check_keys", where="repeated_keys > 0") == [
        ("crm_leads", 4, 0, 0, 3, 1, 2),
        ("touchpoints", 8, 1, 1, 6, 1, 2),
    ]


def test_reference_check_reports_orphaned_foreign_keys(rows_of):
    assert rows_of("check_references") == [
        ("crm_leads", "max_stage_reached", "7", 1),
        ("crm_leads", "utm_campaign", "gone", 1),
        ("lead_profiles", "prospect_id", "z", 1),
        ("touchpoints", "touch_date", "soon", 1),
    ]
