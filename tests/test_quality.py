"""Test the data quality checks on deliberately invalid data."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from journeykit.quality import mapping
from journeykit.quality.mapping import MappingError, validate_channel_mapping
from journeykit.quality.queries import check_warehouse_constraints
from journeykit.quality.reconcile import (
    reconcile,
    reconcile_source_manifest,
    reconcile_load,
    count_source_defects,
)
from journeykit.quality.suite import run_suite
from journeykit.runtime import create_local_df
from journeykit.sources.schemas import LONG, TEXT, schema
from journeykit.warehouse.load import WarehouseLoad
from journeykit.warehouse.store import Warehouse
from tests.builders import (
    collect_by_key,
    campaign,
    make_journey,
    make_lead,
    make_rule,
    spend,
    write_extracts,
)

UNNORMALIZED_TOUCHES_METRIC = "touchpoints_utm_source_case_whitespace"


def test_strict_mapping_reports_unknown_platforms_and_a_missing_fallback(star_of):
    def validate_strict(**rows):
        extracts = star_of(**rows).extracts
        return validate_channel_mapping(
            extracts["channel_map"], extracts["campaign_master"], strict=True
        )

    with pytest.raises(
        MappingError, match="no_fallback: 'Other'; unknown_platform: 'Radio'$"
    ):
        validate_strict(
            channel_map=[make_rule("s", "Search")],
            campaign_master=[campaign("c", "Radio")] * 2,
        )
    warnings_df = validate_strict(
        channel_map=[make_rule("o", "Other"), make_rule("O", "Search")]
    )
    assert warnings_df.collect() == [("source_conflict", 2, "O")]


def test_observed_defects_are_reconciled_with_expected_counts(spark, star_of):
    star = star_of(
        crm_leads=[make_lead("a", "SEARCH", record_no=1)] * 3,
        touchpoints=make_journey("a", "Search", " mail", "Mail", "unheard of"),
    )
    expected_counts = {
        "exact_duplicate_rows_removed": 2,
        UNNORMALIZED_TOUCHES_METRIC: 4,
        "other": 1,
    }
    expected_df = create_local_df(
        spark, expected_counts.items(), schema(metric=TEXT, value=LONG)
    )

    results = collect_by_key(
        reconcile(expected_df, count_source_defects(star)),
        "metric",
        "difference",
        "agrees",
    )

    assert [results[metric] for metric in expected_counts] == [
        (0, True),
        (-1, False),
        (None, False),
    ]


def test_suite_detects_post_load_corruption(spark, star_of, tmp_path):
    star = star_of(
        crm_leads=[make_lead("a")],
        touchpoints=make_journey("a", "search"),
        campaign_master=[campaign("c")],
        ad_spend=[spend("c", "1")],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    audit_log_df = WarehouseLoad(star.extracts, warehouse).run()
    duplicate_leads_df = warehouse.read("fact_leads").withColumn(
        "max_stage_key", lit(0)
    )
    warehouse.table("fact_leads").append(duplicate_leads_df)
    invalid_spend_df = warehouse.read("fact_spend").withColumn("clicks", lit(101))
    warehouse.table("fact_spend").replace(invalid_spend_df)
    warehouse.audit_log.replace(audit_log_df)

    results_df = run_suite(warehouse, str(tmp_path / "report"))

    failures = collect_by_key(
        results_df.filter("status = 'fail'"), "check_name", "result_count"
    )
    expected_failures = [
        "duplicate_prospects",
        "stage_out_of_range",
        "clicks_over_impressions",
    ]
    assert failures == dict.fromkeys(expected_failures, 1)
    failing_rows_df = spark.read.parquet(
        str(tmp_path / "report" / "duplicate_prospects" / "*")
    )
    assert failing_rows_df.collect() == [("a", 2)]
    violations_df = warehouse.violations().filter("violating_rows > 0")
    assert collect_by_key(violations_df, "constraint_name", "violating_rows") == {
        "fact_leads(lead_key)": 2,
        "fact_leads(prospect_id)": 2,
        "fact_leads(max_stage_key)": 1,
        "fact_spend: clicks within impressions": 1,
    }


def test_fresh_warehouse_satisfies_all_constraints(spark, small_dir):
    report_rows = check_warehouse_constraints(spark, small_dir).collect()
    assert Counter(row.kind for row in report_rows) == {
        "unique": 14,
        "foreign_key": 13,
        "check": 15,
    }
    assert {row.violating_rows for row in report_rows} == {0}


def test_constraint_report_lists_violations_that_would_fail_a_load(spark, tmp_path):
    duplicate_key_leads = [make_lead("a", record_no=1), make_lead("b", record_no=1)]
    report_df = check_warehouse_constraints(
        spark, write_extracts(tmp_path, crm_leads=duplicate_key_leads)
    )
    violations = collect_by_key(
        report_df.filter("violating_rows > 0"), "constraint_name", "violating_rows"
    )
    assert violations == {"fact_leads(lead_key)": 2}


def test_truncated_mapping_error_reports_the_omitted_count(star_of, monkeypatch):
    monkeypatch.setattr(mapping, "MOST_NAMED_IN_ERROR", 1)
    extracts = star_of(
        campaign_master=[campaign(name, name) for name in "xyz"]
    ).extracts
    with pytest.raises(MappingError, match="'x'; and 2 more$"):
        validate_channel_mapping(
            extracts["channel_map"], extracts["campaign_master"], strict=True
        )


def test_normalized_source_is_not_a_defect_regardless_of_rule_casing(star_of):
    star = star_of(
        channel_map=[make_rule("Typed In", "Direct")],
        crm_leads=[make_lead("a", "typed in"), make_lead("b", None)],
        touchpoints=make_journey("a", "typed in", "Typed In", "typed in\t", "UNLISTED"),
        ad_spend=[spend("c", "1", record_no=1)] * 3,
    )
    defect_counts = collect_by_key(count_source_defects(star), "metric", "value")
    assert (
        defect_counts["crm_utm_source_case_whitespace"],
        defect_counts[UNNORMALIZED_TOUCHES_METRIC],
    ) == (0, 3)
    assert defect_counts["touchpoints_exact_duplicate_rows"] == 0
    assert defect_counts["ad_spend_exact_duplicate_rows"] == 2


def test_reconciliation_reads_stored_tables_and_arbitrary_manifests(
    spark, star_of, tmp_path
):
    star = star_of(
        crm_leads=[make_lead("a", record_no=1)] * 2,
        touchpoints=make_journey("a", "Mail", "mail"),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    audit_log_df = WarehouseLoad(star.extracts, warehouse).run()
    warehouse.table("fact_touchpoints").replace(
        warehouse.read("fact_touchpoints").limit(1)
    )
    warehouse.audit_log.replace(audit_log_df)

    mismatches_df = reconcile_load(star.extracts, warehouse).filter("NOT agrees")
    assert mismatches_df.collect() == [("touches", 2, 1, -1, False)]

    manifest = {
        "seed": 1,
        "new": True,
        "crm_exact_duplicate_rows": 1,
        UNNORMALIZED_TOUCHES_METRIC: 3,
        "x": 5,
    }
    (path := tmp_path / "announced.json").write_text(json.dumps(manifest, indent=2))
    assert set(
        reconcile_source_manifest(str(path), star.extracts, warehouse).collect()
    ) == {
        ("crm_exact_duplicate_rows", 1, 1, 0, True),
        (UNNORMALIZED_TOUCHES_METRIC, 3, 1, -2, False),
        ("x", 5, None, None, False),
        ("crm_utm_source_case_whitespace", None, 0, None, False),
        ("crm_missing_utm_campaign_on_paid_leads", None, 1, None, False),
    }
