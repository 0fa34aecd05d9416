"""Test that queries match their SQL definitions on typical, edge-case and empty extracts."""

import pytest

from journeykit.catalog import discover_queries
from journeykit.operators import lookup
from journeykit.sql_definitions import SqlDefinitions
from tests.sql_comparison import assert_matches_sql

QUERIES = discover_queries()
DEFINITIONS = SqlDefinitions()


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, data_dir), DEFINITIONS.statement(name), data_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "campaign_attribution",
        "check_mapping_config",
        "export_lead_timeline",
        "ingest_lead_files",
        "live_campaigns_per_touch",
        "resequence_journeys",
        "upsert_campaigns",
        "warehouse_load",
    ],
)
def test_query_matches_sql_without_broadcast(
    spark, name, odd_dir, many_partitions, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", -1)
    assert_query_matches_sql(spark, name, odd_dir)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
