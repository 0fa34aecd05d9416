"""Test the physical plan properties needed to scale to large and skewed inputs."""

import re

import pytest

from journeykit.catalog import discover_queries
from journeykit.operators import lookup
from journeykit.sources.lead_files import LeadFiles
from journeykit.warehouse.star import open_star_schema

QUERIES = discover_queries()
LAZY_REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("marts", "attribution")
    or name.startswith("dq_")
]


@pytest.fixture
def plan_of(spark, small_dir, many_partitions, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, small_dir).explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_reports_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    plan_of, name
):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan_of(name))


def test_report_scans_only_required_extracts_and_columns(plan_of):
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of("weekly_cohorts"))
    assert "utm_" not in read_schema and "received_at" not in read_schema


def test_channel_credit_scans_touches_once_and_uses_hash_aggregation(plan_of):
    plan = plan_of("channel_credit_by_model")
    assert plan.count("touchpoints.parquet") == 1
    nodes = [
        node
        for node in plan.split("\n\n")
        if "Keys [2]: [prospect_id, touch_seq]" in node
    ]
    assert len(nodes) == 2 and all(") HashAggregate" in node for node in nodes)


def test_journey_paths_truncates_long_journeys_before_the_shuffle(plan_of):
    assert re.search(r"row_number\(\), 99, Partial", plan_of("journey_paths"))


@pytest.mark.parametrize("name", ["touch_weights", "campaign_attribution"])
def test_touches_join_to_journeys_by_segment_without_a_window(plan_of, name):
    plan = plan_of(name)
    assert "hashpartitioning(prospect_id, segment" in plan and "Window" not in plan


@pytest.mark.parametrize("name", ["channel_attribution", "live_campaigns_per_touch"])
def test_tables_over_the_size_limit_are_not_broadcast(plan_of, monkeypatch, name):
    assert "BroadcastExchange" in plan_of(name)
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 100)
    assert "BroadcastExchange" not in plan_of(name)


def test_upload_lines_join_to_headers_without_a_shuffle(
    spark, medium_dir, many_partitions, monkeypatch, capsys
):
    lines_df = open_star_schema(spark, medium_dir).extracts["lead_file_lines"]
    monkeypatch.setattr(
        lookup, "BROADCAST_LIMIT_BYTES", lookup.estimate_size_bytes(lines_df) - 1
    )
    LeadFiles(lines_df).split_lines().explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_loaded_and_rejected_touches_share_one_materialized_result(
    spark, small_dir, capsys
):
    star = open_star_schema(spark, small_dir)
    for df, expected_raw_scans in zip(
        star.split_touches(star.leads()), (0, 1), strict=True
    ):
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert (
            plan.count("touchpoints.parquet") == expected_raw_scans
            and "crm_leads" not in plan
        )
