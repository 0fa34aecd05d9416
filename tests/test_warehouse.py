"""Test load rules on handwritten cases, and warehouse state after reruns and interrupted loads."""

import re
from datetime import date, datetime

import pytest

from journeykit.attribution.reports import channel_attribution, touch_weights
from journeykit.functions.dates import Calendar
from journeykit.marts.kpis import daily_channel_kpis
from journeykit.plans.exports import MARTS
from journeykit.plans.views import VIEW_NAMES, WarehouseSql
from journeykit.sources.extracts import ExtractFolder
from journeykit.warehouse.audit import compute_fact_totals
from journeykit.warehouse.incremental import CurrentLeads, FactHistory
from journeykit.warehouse.load import (
    FACT_EXTRACTS,
    LoadFailed,
    WarehouseLoad,
    load_scratch_warehouse,
)
from journeykit.warehouse.schema import DIMENSION_SCHEMAS, FACT_SCHEMAS, TABLE_SCHEMAS
from journeykit.warehouse.star import ExtractStar, open_star_schema
from journeykit.warehouse.store import Warehouse
from tests.builders import (
    collect_by_key,
    campaign,
    enrolled,
    make_lead,
    make_rule,
    spend,
    make_touch,
)
from tests.lost_executors import losing_shuffle_output
from tests.plans import count_shuffles
from tests.sql_comparison import assert_same_rows

MAY = date(2026, 5, 1)
IN_JUNE = datetime(2026, 6, 1)


def collect_tables(warehouse: Warehouse, table_names) -> dict[str, set]:
    return {name: set(warehouse.read(name).collect()) for name in table_names}


def stop(*_) -> None:
    raise ConnectionError("the cluster went away")


@pytest.fixture(scope="module")
def loaded(spark, odd_dir) -> Warehouse:
    return load_scratch_warehouse(spark, odd_dir)


def test_load_produces_same_tables_after_shuffle_output_loss(spark, odd_dir, loaded):
    with losing_shuffle_output(spark):
        recovered_warehouse = load_scratch_warehouse(spark, odd_dir)
    for name in TABLE_SCHEMAS:
        assert_same_rows(
            recovered_warehouse.read(name).collect(), loaded.read(name).collect()
        )


def test_rejected_records_get_first_applicable_reason(star_of):
    star = star_of(
        crm_leads=[
            make_lead("a"),
            make_lead(None, created="never"),
            make_lead("b", created="2025-12-31", stage=9),
            make_lead("b"),
            make_lead("c", stage=None),
            enrolled("d", on="2027-01-01"),
        ],
        touchpoints=[
            make_touch("a", 1),
            make_touch("a", None),
            make_touch("b", 1, day=""),
            make_touch("b", 2),
        ],
        campaign_master=[campaign("c1")],
        ad_spend=[spend("c1", "1", clicks=101), spend("c1", "1"), spend("C1", None)],
    )
    reasons = {
        "crm_leads": [
            "missing_key",
            "bad_date",
            "repeated_key",
            "bad_stage",
            "enrollment_rule",
        ],
        "touchpoints": ["missing_key", "bad_date", "orphan"],
        "ad_spend": ["bad_measure", "repeated_key", "unknown_campaign"],
    }
    rejected = star.quarantine().orderBy("record_no").collect()
    for table, expected in reasons.items():
        assert [row.reason for row in rejected if row.source_table == table] == expected
    assert star.touches().collect() == [("a", 1)]


def test_rules_are_case_insensitive_unless_exact_keys_is_set(star_of):
    star = star_of(
        crm_leads=[
            make_lead("a", " SEARCH"),
            make_lead("b", "Social"),
            make_lead("c", None),
        ]
    )
    exact_star = ExtractStar(star.extracts, exact_keys=True)
    others = {"b": "Social", "c": "Other"}
    assert dict(star.leads("channel_name").collect()) == {"a": "Search", **others}
    assert dict(exact_star.leads("channel_name").collect()) == {"a": "Other", **others}


def test_default_campaign_is_overridden_only_by_valid_record(star_of):
    master = [
        campaign("(none)", name="Own"),
        campaign("(unmapped)", "Nowhere", objective="Reach"),
    ]
    campaigns_df = star_of(campaign_master=master).campaigns.rows
    assert collect_by_key(
        campaigns_df, "campaign_id", "campaign_name", "channel_name", "objective"
    ) == {
        "(none)": ("Own", "Search", None),
        "(unmapped)": ("Unmapped / missing campaign", "Other", None),
    }


def test_merge_channels_preserves_existing_rows(spark, star_of, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for rules in (
        [make_rule("s", "Search")],
        [make_rule("s", "Search", "New"), make_rule("a", "Audio")],
    ):
        warehouse.merge_channels(star_of(channel_map=rules).rules)
    assert collect_by_key(
        warehouse.channels.rows, "channel_key", "channel_name", "channel_group"
    ) == {
        1: ("Other", "Other"),
        2: ("Search", "Paid"),
        3: ("Audio", "Paid"),
    }


def test_set_up_is_idempotent_and_extends_date_dimension(spark, tmp_path):
    for days in (3, 3, 5):
        warehouse = Warehouse(spark, str(tmp_path), Calendar(date(2027, 12, 30), days))
        warehouse.set_up()
    day_names = collect_by_key(warehouse.read("dim_date"), "date_key", "day_name")
    assert [day_names[key] for key in sorted(day_names)] == [
        "THU",
        "FRI",
        "SAT",
        "SUN",
        "MON",
    ]
    assert (
        collect_by_key(warehouse.read("dim_stage"), "stage_key", "stage_name")[5]
        == "Enrolled"
    )


@pytest.mark.parametrize("report", [daily_channel_kpis, channel_attribution])
def test_reports_match_between_warehouse_and_extracts(spark, loaded, odd_dir, report):
    assert_same_rows(
        report(loaded).collect(), report(open_star_schema(spark, odd_dir)).collect()
    )


def test_every_record_is_either_loaded_or_quarantined(spark, loaded, odd_dir):
    extracts = ExtractFolder(spark, odd_dir)
    for fact, name in zip(
        FACT_SCHEMAS, ("crm_leads", "touchpoints", "ad_spend"), strict=True
    ):
        records = set(extracts[name].collect())
        quarantined = loaded.quarantined(name).drop("copies", "reason").collect()
        assert set(quarantined) <= records
        assert loaded.read(fact).count() + len(quarantined) == len(records)
    rejected_df = (
        loaded.quarantine("campaign_master")
        .read()
        .filter("reason = 'unknown_platform'")
    )
    assert {row.platform for row in rejected_df.collect()} >= {"Nowhere"}


def test_date_range_read_prunes_month_partitions(loaded, capsys):
    start_date = date(2026, 2, 20)
    end_date = date(2026, 3, 10)
    df = loaded.read_days("fact_touchpoints", start_date, end_date)
    df.explain("formatted")
    assert re.search(
        r"PartitionFilters:.*>= 2026-02-01.*<= 2026-03-10", capsys.readouterr().out
    )
    touches = loaded.read("fact_touchpoints").collect()
    expected = [row for row in touches if start_date <= row.touch_day <= end_date]
    assert 0 < len(expected) < len(touches)
    assert_same_rows(df.drop("month_start_date").collect(), expected)


def test_sql_views_match_reports_and_reflect_later_loads(spark, odd_dir, tmp_path):
    extracts = ExtractFolder(spark, odd_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    views = WarehouseSql(warehouse)
    assert spark.table("v_touchpoint_weights").isEmpty()
    WarehouseLoad(extracts.received_before(MAY), warehouse).run()
    assert (
        spark.table("v_touchpoint_weights").count() == warehouse.touches().count() > 0
    )

    WarehouseLoad(extracts, Warehouse(spark, str(tmp_path))).run()
    for name, report in {**MARTS, "touch_weights": touch_weights}.items():
        actual_df = views.sql(f"SELECT * FROM {VIEW_NAMES[name]}")
        expected_df = report(warehouse)
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df.collect(), expected_df.collect())


def test_interrupted_load_is_not_visible_and_completes_on_restart(
    spark, loaded, odd_dir, tmp_path, monkeypatch
):
    extracts = ExtractFolder(spark, odd_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    WarehouseLoad(extracts.received_before(MAY), warehouse).run()
    initial_tables = collect_tables(warehouse, TABLE_SCHEMAS)

    failing_load = WarehouseLoad(extracts, warehouse)
    monkeypatch.setattr(failing_load, "replace_touches", stop)
    with pytest.raises(LoadFailed, match="went away"):
        failing_load.run()
    assert warehouse.table("fact_leads").version == 2
    assert collect_tables(warehouse, FACT_SCHEMAS).items() <= initial_tables.items()
    for fact, name in zip(FACT_SCHEMAS, FACT_EXTRACTS, strict=True):
        processed_count = (
            warehouse.read(fact).count() + warehouse.quarantined(name).count()
        )
        assert processed_count == extracts.received_before(MAY)[name].distinct().count()
    assert [row.load_no for row in warehouse.failed_loads.read().collect()] == [2]

    audit_log_df = WarehouseLoad(extracts, warehouse).run()
    assert_same_rows(audit_log_df.collect(), loaded.audit_log.read().collect())
    assert_same_rows(
        compute_fact_totals(warehouse).collect(), compute_fact_totals(loaded).collect()
    )
    for name, members in collect_tables(warehouse, DIMENSION_SCHEMAS).items():
        assert initial_tables[name] <= members


def test_load_with_constraint_violation_is_not_committed(spark, star_of, tmp_path):
    # Two distinct records with the same record_no would produce a duplicate lead_key.
    star = star_of(crm_leads=[make_lead("a", record_no=1), make_lead("b", record_no=1)])
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(LoadFailed, match=r"unique fact_leads\(lead_key\)"):
        WarehouseLoad(star.extracts, warehouse).run()
    assert warehouse.leads().isEmpty()


def test_strict_load_allows_duplicates_but_fails_on_invalid_records(
    spark, star_of, tmp_path
):
    star = star_of(
        crm_leads=[make_lead("a"), make_lead("a")],
        campaign_master=[campaign("c")],
        ad_spend=[spend("c", "-1"), spend("lost", "1")],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(LoadFailed, match="1 invalid records .*ad_spend"):
        WarehouseLoad(star.extracts, warehouse, strict=True).run()
    assert warehouse.leads().isEmpty()


def test_fact_totals_count_rows_with_dangling_foreign_keys(spark, odd_dir):
    warehouse = load_scratch_warehouse(spark, odd_dir)
    assert warehouse.violations().filter("violating_rows > 0").isEmpty()
    dim_channel = warehouse.table("dim_channel")
    dim_channel.replace(dim_channel.read().filter("channel_name <> 'Mail'"))

    dangling = collect_by_key(
        compute_fact_totals(warehouse), "table_name", "dangling_rows"
    )

    for fact in ("fact_leads", "fact_touchpoints"):
        assert (
            dangling[fact]
            == warehouse.read(fact).filter("channel_name = 'Mail'").count()
            > 0
        )
    assert dangling["fact_spend"] == 0


def test_append_backfills_orphans_and_recovers_from_failure(
    spark, star_of, tmp_path, monkeypatch
):
    star = star_of(
        crm_leads=[
            make_lead("early", stage=4, received_at=IN_JUNE),
            make_lead("early"),
            make_lead("late", received_at=IN_JUNE),
        ],
        touchpoints=[
            make_touch("early", 1),
            make_touch("late", 2),
            make_touch("early", 3, received_at=IN_JUNE),
        ],
    )
    history = FactHistory(spark, str(tmp_path))
    history.append_new(ExtractStar(star.extracts.received_before(MAY)))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(history.touches, "append", stop)
        history.append_new(star)
    history.append_new(star)
    history.append_new(star)

    leads = collect_by_key(
        history.leads.read(), "prospect_id", "lead_key", "max_stage_key", "load_no"
    )
    assert leads == {"early": (2, 1, 1), "late": (3, 1, 2)}
    touches = collect_by_key(history.touches.read(), "touch_seq", "lead_key", "load_no")
    assert touches == {1: (2, 1), 2: (3, 2), 3: (2, 2)}


def test_upsert_keeps_latest_valid_record_regardless_of_batch_order(
    spark, star_of, tmp_path
):
    records = [
        make_lead("a", stage=1),
        make_lead("a", stage=3),
        make_lead("a", stage=5),
        make_lead(None),
    ]
    crm_leads_df = star_of(crm_leads=records).extracts["crm_leads"]
    current_leads = CurrentLeads(spark, str(tmp_path))
    for batch_filter in ("record_no > 1", "record_no = 1", "record_no > 1"):
        current_leads.upsert(crm_leads_df.filter(batch_filter))

    (row,) = current_leads.changes_since(1).collect()
    assert (row.prospect_id, row.max_stage_key, row.merge_action) == (
        "a",
        3,
        "unchanged",
    )
    reasons = collect_by_key(current_leads.quarantine.read(), "record_no", "reason")
    assert reasons == {3: "enrollment_rule", 4: "missing_key"}


def test_views_shuffle_on_lead_key_instead_of_prospect_id(loaded, many_partitions):
    views = WarehouseSql(loaded)
    weights_df = views.sql("SELECT sum(weight_linear) FROM v_touchpoint_weights")
    attribution_df = views.sql("SELECT * FROM v_channel_attribution_comparison")
    for df in (weights_df, attribution_df):
        assert count_shuffles("prospect_id", df) == 0 < count_shuffles("lead_key", df)


def test_warehouse_attribution_shuffles_on_lead_key_instead_of_prospect_id(
    loaded, many_partitions
):
    df = channel_attribution(loaded)
    assert count_shuffles("prospect_id", df) == 0 < count_shuffles("lead_key", df)
