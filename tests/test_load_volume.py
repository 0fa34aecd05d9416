"""Test the shuffle and write volume of a warehouse load."""

import pyarrow.parquet as pq
import pytest

from journeykit.operators import lookup, segments
from journeykit.warehouse import facts
from journeykit.warehouse.audit import compute_fact_totals
from journeykit.warehouse.load import WarehouseLoad
from journeykit.warehouse.store import Warehouse
from tests.builders import (
    collect_by_key,
    campaign,
    make_journey,
    make_lead,
    spend,
    make_touch,
)
from tests.plans import count_shuffles, written_frames

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_touch_deduplication_and_join_share_one_shuffle(star_of):
    star = star_of(
        crm_leads=[make_lead("a")], touchpoints=make_journey("a", "search", "mail")
    )
    with written_frames() as written_dfs:
        star.split_touches(star.leads())
    assert count_shuffles("touch_seq", *written_dfs) == 1


def test_hot_touch_key_is_reduced_before_the_shuffle(star_of, monkeypatch):
    monkeypatch.setattr(segments, "CROWD_RECORDS", 10)
    deduped_df = facts.deduplicate_touches(
        star_of(touchpoints=[make_touch("a", 1)] * 20).extracts["touchpoints"]
    )
    assert count_shuffles("touch_date", deduped_df) == 0
    assert collect_by_key(deduped_df, "touch_seq", "record_no") == {1: 1}


def test_key_filter_false_positives_are_not_rejected(star_of, monkeypatch):
    monkeypatch.setattr(lookup, "FILTER_WORDS", 1)
    orphans = [make_touch("nobody", seq) for seq in range(200)]
    touches = [
        make_touch("a", 1),
        make_touch("a", 2),
        make_touch("a", 2),
        make_touch("a", None),
        *orphans,
    ]
    star = star_of(crm_leads=[make_lead("a")], touchpoints=touches)
    reasons = collect_by_key(star.split_touches(star.leads())[1], "record_no", "reason")
    assert reasons == {3: "repeated_key", 4: "missing_key"} | dict.fromkeys(
        range(5, 205), "orphan"
    )


def test_facts_are_compressed_and_audited_by_surrogate_key(spark, star_of, tmp_path):
    star = star_of(
        crm_leads=[make_lead("a"), make_lead("b")],
        touchpoints=[
            *make_journey("a", "search", "mail"),
            *make_journey("b", "search"),
        ],
        campaign_master=[campaign("c")],
        ad_spend=[spend("c", "1")],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    with written_frames() as written_dfs:
        WarehouseLoad(star.extracts, warehouse).run()
    assert count_shuffles("spend_date", *written_dfs) == 1
    parquet_path = next(tmp_path.glob("fact_touchpoints/*/*/*.parquet"))
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "ZSTD"

    warehouse.table("fact_leads").replace(
        warehouse.read("fact_leads").filter("prospect_id = 'b'")
    )
    warehouse.audit_log.replace(warehouse.audit_log.read())
    totals_df = compute_fact_totals(warehouse)
    assert count_shuffles("prospect_id", totals_df) == 0
    assert collect_by_key(totals_df, "table_name", "row_count", "dangling_rows")[
        "fact_touchpoints"
    ] == (3, 2)
