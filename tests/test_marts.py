"""Test marts against hand-computed cases and approximate aggregates against exact values."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

from journeykit.functions.dates import Calendar
from journeykit.marts import (
    campaigns,
    cohorts,
    commissions,
    estimates,
    funnel,
    kpis,
    queries,
)
from journeykit.sql_definitions import SqlDefinitions
from journeykit.warehouse.star import ExtractStar
from tests.builders import (
    collect_by_key,
    campaign,
    enrolled,
    make_lead,
    spend,
    make_touch,
)
from tests.sql_comparison import run_sql


def test_unit_costs_are_zero_without_spend_and_null_without_a_denominator(star_of):
    star = star_of(
        crm_leads=[
            make_lead("a", "mail"),
            enrolled("b", source="mail"),
            make_lead("c"),
            make_lead("d"),
        ],
        campaign_master=[campaign("search"), campaign("social", "Social")],
        ad_spend=[spend("search", "2.01"), spend("social", "100")],
    )
    assert collect_by_key(
        kpis.daily_channel_kpis(star), "channel_name", "cpl_inr", "cac_inr", "roas"
    ) == {
        "Mail": (0, 0, None),
        "Search": (1.01, None, 0),
        "Social": (None, None, 0),
    }


def test_stage_conversion_is_zero_if_no_leads_advance_and_null_after_an_empty_stage(
    star_of,
):
    star = star_of(
        crm_leads=[
            make_lead(f"p{n}", stage=stage) for n, stage in enumerate([1, 1, 2, 3])
        ]
    )
    (row,) = funnel.funnel_stage_conversion(star).collect()
    assert row[3:] == (4, 2, 50, 1, 50, 0, 0, 0, None, 0)


def test_cohort_matures_after_sixty_days(star_of):
    created_dates = ["2026-01-05", "2026-01-12", "2026-03-06"]
    star = star_of(crm_leads=[make_lead(day, created=day) for day in created_dates])
    statuses = [
        row.cohort_status for row in sorted(cohorts.weekly_cohorts(star).collect())
    ]
    assert statuses == ["MATURED", "MATURING", "MATURING"]
    horizons = [
        row.matured_days for row in sorted(cohorts.cohort_velocity(star).collect())
    ]
    assert horizons == [60, 30, 0]


def test_week_spanning_a_year_boundary_splits_into_two_cohorts(star_of):
    star = star_of(
        crm_leads=[make_lead(day, created=day) for day in ("2025-12-31", "2026-01-01")]
    )
    cross_year_star = ExtractStar(star.extracts, Calendar(date(2025, 12, 1), days=90))
    week_starts = collect_by_key(
        cohorts.weekly_cohorts(cross_year_star), "year_num", "week_start_date"
    )
    assert week_starts == dict.fromkeys([2025, 2026], date(2025, 12, 29))


def test_mean_lag_is_weighted_by_week_or_by_enrollments(star_of):
    next_day_leads = [enrolled(f"p{n}", on="2026-01-06") for n in range(3)]
    other_leads = [
        enrolled("y", created="2026-01-12", on="2026-01-22"),
        make_lead("z", created="2026-01-19"),
    ]
    cohorts_df = cohorts.weekly_cohorts(star_of(crm_leads=next_day_leads + other_leads))
    report_rows = [
        cohorts.cohort_maturity_report(cohorts_df, weighted).first()
        for weighted in (False, True)
    ]
    assert [row.avg_days_to_enroll for row in report_rows] == [5.5, 3.3]


def test_flight_dates_are_inclusive_and_open_flights_end_with_the_lead_window(star_of):
    touch_dates = ["2026-01-04", "2026-01-05", "2026-06-29", "2026-06-30"]
    star = star_of(
        crm_leads=[make_lead("a")],
        touchpoints=[
            make_touch("a", n, day=day, utm_campaign="short")
            for n, day in enumerate(touch_dates)
        ],
        campaign_master=[
            campaign("short", start_date="2026-01-05", end_date="2026-01-05"),
            campaign("open", start_date="2025-01-01"),
            campaign("unstarted"),
        ],
    )
    live_campaigns_df = campaigns.live_campaigns_per_touch(star)
    assert collect_by_key(
        live_campaigns_df,
        "touch_seq",
        "live_campaigns",
        "own_is_live",
        "sole_campaign_id",
    ) == {
        0: (1, False, "open"),
        1: (2, True, None),
        2: (1, False, "open"),
        3: (0, False, None),
    }
    flight_days_df = campaigns.campaign_day_spine(star).groupBy("campaign_id").count()
    assert collect_by_key(flight_days_df, "campaign_id", "count") == {
        "short": 1,
        "open": 180,
    }


def test_commissions_round_half_even_to_the_nearest_hundred(star_of):
    expected_gaps = {
        "14250": 14_000,
        "14350": 14_200,
        "14250.01": 14_100,
        "99999999.99": 99_999_800,
    }
    star = star_of(crm_leads=[enrolled(amount, amount) for amount in expected_gaps])
    audit_df = commissions.commission_vs_list(
        star, star.extracts["commission_rates"], default=200
    )
    assert collect_by_key(audit_df, "prospect_id", "gap_inr") == expected_gaps


def test_approx_reach_is_close_to_the_exact_distinct_count(
    spark, medium_dir, odd_dir, empty_dir
):
    for data_dir in (medium_dir, odd_dir, empty_dir):
        _, exact_rows = run_sql(
            SqlDefinitions().statement("exact_channel_reach"), data_dir
        )
        approx_rows = sorted(queries.approx_channel_reach(spark, data_dir).collect())
        for (*actual, approx_reach), (*expected, exact_reach) in zip(
            approx_rows, sorted(exact_rows), strict=True
        ):
            assert actual == expected
            assert abs(approx_reach - exact_reach) <= max(0.05 * exact_reach, 2)


def test_approx_reach_stays_within_tolerance_at_high_cardinality(spark, star_of):
    star = star_of()
    touchpoints_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS prospect_id",
        "'search' AS utm_source",
        "string(date_add(DATE '2026-01-01', int(id % 59))) AS touch_date",
    )
    reach_df = estimates.channel_reach(touchpoints_df, star.rules, star.calendar)
    (year_row,) = reach_df.filter("period_type = 'year'").collect()
    assert year_row.touch_rows == 600_000
    assert math.isclose(year_row.reach, 200_000, rel_tol=0.03)


def test_approx_quantiles_are_within_rank_tolerance(star_of):
    rng, size = random.Random(3), 30_000
    lags = [int(rng.expovariate(1 / 20)) % 200 - 3 for _ in range(size)]
    amounts = [Decimal(rng.randrange(-(10**5), 10**9)) / 100 for _ in range(size)]
    enrollment_dates = [str(date(2026, 1, 5) + timedelta(lag)) for lag in lags]
    records = [enrolled(str(n), amounts[n], enrollment_dates[n]) for n in range(size)]
    star = star_of(
        crm_leads=[
            *records,
            make_lead("open", "mail"),
            enrolled("one", source="social"),
        ]
    )

    rows = sorted(estimates.enrollment_quantiles(star).collect())

    assert [row[2:] for row in rows[5:]] == [(1, 15, 100)] * 5
    for row in rows[:5]:
        low, high = [
            min(size * (row.quantile_pct + d) // 100, size - 1) for d in (-1, 1)
        ]
        assert sorted(lags)[low] <= row.lag_days <= sorted(lags)[high]
        assert row.commission_inr in sorted(amounts)[low:high]
