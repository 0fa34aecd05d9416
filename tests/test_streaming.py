"""Test streaming/batch parity with out-of-order input, restarts and a mid-batch failure."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from journeykit.sources.keyed_tables import KeyedTable
from journeykit.sources.tables import Table
from journeykit.sql_definitions import SqlDefinitions
from journeykit.streaming.attribution import ChannelAttribution
from journeykit.streaming.job import StreamJob
from journeykit.streaming.journeys import JourneyState
from journeykit.streaming.kpis import DailyChannelKpis
from journeykit.streaming.leads import LeadLoad
from journeykit.streaming.spend import SpendUpsert
from journeykit.streaming.touch_counts import CampaignTouchCounts
from journeykit.warehouse.star import open_star_schema
from tests.builders import (
    collect_by_key,
    campaign,
    enrolled,
    make_lead,
    make_rule,
    spend,
    make_touch,
    write_rows,
)
from tests.odd_extracts import make_edge_case_extracts
from tests.sql_comparison import assert_same_rows, run_sql

NUM_BATCHES = 3


def process_batch(job: StreamJob, **rows: list[dict]) -> None:
    """Write one file per input to the landing directory and process all available data."""
    landing_dir = Path(job.path, "landing")
    for name in job.inputs:
        file_no = len(list(landing_dir.glob(f"{name}/*")))
        write_rows(landing_dir / name / f"{file_no}.parquet", name, rows.get(name, []))
    job.catch_up(str(landing_dir))


def crash(*_) -> None:
    raise ConnectionError("the cluster went away")


@pytest.fixture
def odd_job(spark, odd_dir, tmp_path):
    return lambda job_cls: job_cls(open_star_schema(spark, odd_dir), str(tmp_path))


@pytest.fixture
def replay(monkeypatch):
    """Replay the edge-case extracts in random order, failing one write in the second batch."""

    def run(job: StreamJob, failing_table: Table | KeyedTable) -> None:
        extracts = make_edge_case_extracts()
        for name in job.inputs:
            random.Random(5).shuffle(extracts[name])
        for batch_index in range(NUM_BATCHES):
            batch = {
                name: extracts[name][batch_index::NUM_BATCHES] for name in job.inputs
            }
            if batch_index != 1:
                process_batch(job, **batch)
                continue
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(
                    failing_table,
                    "replace" if isinstance(failing_table, Table) else "upsert",
                    crash,
                )
                process_batch(job, **batch)

    return run


@pytest.fixture
def defined(odd_dir):
    """Return a function that selects columns from a SQL definition over the edge-case extracts."""

    def select(name: str, columns: list[str], where: str = "true") -> list[tuple]:
        statement = SqlDefinitions().statement(name)
        return run_sql(
            f"SELECT {', '.join(columns)} FROM ({statement}) WHERE {where}", odd_dir
        )[1]

    return select


def test_streamed_leads_and_quarantine_match_batch_load(odd_job, replay, defined):
    job = odd_job(LeadLoad)
    replay(job, job.quarantine)
    assert_same_rows(
        job.read().collect(), defined("load_fact_leads", job.read().columns)
    )
    rejected = defined(
        "quarantined_rows", ["record_no", "reason"], "source_table = 'crm_leads'"
    )
    assert collect_by_key(job.quarantine.read(), "record_no", "reason") == dict(
        rejected
    )


def test_spend_upsert_keeps_latest_valid_record(odd_job, replay, defined):
    job = odd_job(SpendUpsert)
    replay(job, job.quarantine)
    versions = defaultdict(list)
    for row in sorted(defined("spend_rows", job.read().columns[:-1], "fault IS NULL")):
        versions[row[:2]].append(row)
    expected = [(*rows[-1], rows[-1][-1] - rows[0][-1]) for rows in versions.values()]
    assert_same_rows(job.read().collect(), expected)
    invalid = defined("spend_rows", ["record_no", "fault"], "fault IS NOT NULL")
    assert collect_by_key(job.quarantine.read(), "record_no", "reason") == dict(invalid)


def test_touch_records_are_counted_exactly_once(odd_job, replay, defined):
    job = odd_job(CampaignTouchCounts)
    replay(job, job.counted)
    columns = [
        "campaign_tag",
        "touch_day",
        "received_at::DATE - touch_day",
        "record_no",
    ]
    records = set(defined("touch_rows", columns, "touch_day IS NOT NULL"))
    counts = Counter(record[:2] for record in records)
    late_counts = Counter(record[:2] for record in records if record[2] > 1)
    assert_same_rows(
        job.read().collect(), [(*key, counts[key], late_counts[key]) for key in counts]
    )


@pytest.mark.parametrize("failing", ["mart", "leads"])
def test_streamed_kpis_match_batch_mart(odd_job, replay, defined, failing):
    job = odd_job(DailyChannelKpis)
    replay(job, getattr(job, failing))
    assert_same_rows(
        job.read().collect(), defined("daily_channel_kpis", job.read().columns)
    )


def test_journey_summaries_match_full_recompute_with_compaction(
    odd_job, replay, defined
):
    job = odd_job(JourneyState)
    for table in (job.summaries, job.legs.segments, job.legs.touches):
        table.max_folders = 1
    replay(job, job.legs.segments)

    journeys = defaultdict(list)
    columns = ["prospect_id", "touch_seq", "channel_name", "is_paid", "touch_day"]
    for prospect_id, _, *rest in sorted(defined("prospect_touches", columns)):
        journeys[prospect_id].append(rest)
    expected = []
    for prospect_id, touches in journeys.items():
        channels, paid_flags, days = zip(*touches, strict=True)
        endpoints = (channels[0], channels[-1], min(days), max(days))
        expected.append((prospect_id, len(days), sum(paid_flags), *endpoints))
    assert_same_rows(job.read().collect(), expected)


def test_streamed_attribution_matches_batch_report(odd_job, replay, defined):
    job = odd_job(ChannelAttribution)
    replay(job, job.totals)
    assert_same_rows(
        job.read().collect(), defined("channel_attribution", job.read().columns)
    )


def test_kpis_drop_fully_retracted_rows_and_keep_zero_valued_rows(star_of, tmp_path):
    job = DailyChannelKpis(
        star_of(campaign_master=[campaign("c", "Social")]), str(tmp_path)
    )
    zero_spend = spend("c", "0", impressions=0, clicks=0)
    process_batch(job, crm_leads=[make_lead("a", record_no=9)], ad_spend=[zero_spend])
    assert collect_by_key(job.read(), "channel_name", "leads_generated") == {
        "Search": 1,
        "Social": 0,
    }
    process_batch(job, crm_leads=[make_lead("a", stage=None, record_no=8)])
    assert collect_by_key(job.read(), "channel_name", "leads_generated") == {
        "Social": 0
    }


def test_record_is_retracted_from_original_channel_after_rules_change(
    star_of, tmp_path
):
    process_batch(
        DailyChannelKpis(star_of(), str(tmp_path)),
        crm_leads=[make_lead("a", record_no=9)],
    )
    job = DailyChannelKpis(
        star_of(channel_map=[make_rule("search", "Renamed")]), str(tmp_path)
    )
    process_batch(job, crm_leads=[make_lead("a", record_no=8)])
    assert collect_by_key(job.read(), "channel_name", "leads_generated") == {
        "Renamed": 1
    }


def test_backlog_can_be_processed_one_file_per_batch(star_of, tmp_path):
    for file_no, record_no in enumerate([1, 2, 1]):
        rows = [make_touch("a", 1, record_no=record_no)]
        write_rows(tmp_path / "touchpoints" / f"{file_no}.parquet", "touchpoints", rows)
    job = CampaignTouchCounts(star_of(), str(tmp_path / "state"))
    job.catch_up(str(tmp_path), max_files=1)
    assert job.counts.version == 3
    assert collect_by_key(job.read(), "campaign_tag", "touches", "late_touches") == {
        "(unmapped)": (2, 0)
    }


def test_journey_is_removed_when_its_only_touch_is_retracted(star_of, tmp_path):
    job = JourneyState(star_of(), str(tmp_path))
    process_batch(job, touchpoints=[make_touch("a", 1, record_no=9)])
    assert collect_by_key(job.read(), "prospect_id", "last_channel") == {"a": "Search"}
    process_batch(job, touchpoints=[make_touch("a", 1, day="never", record_no=8)])
    assert job.read().isEmpty()


def test_attribution_handles_late_arriving_leads_and_retractions(star_of, tmp_path):
    job = ChannelAttribution(star_of(), str(tmp_path))
    steps = [
        ({"touchpoints": [make_touch("a", 2, record_no=1)]}, {}),
        ({"crm_leads": [enrolled("a", record_no=9)]}, {"Search": 100}),
        (
            {"touchpoints": [make_touch("a", 1, "mail", record_no=2)]},
            {"Search": 0, "Mail": 100},
        ),
        ({"crm_leads": [make_lead("a", created="never", record_no=8)]}, {}),
    ]
    for batch, expected_revenue in steps:
        process_batch(job, **batch)
        assert (
            collect_by_key(job.read(), "channel_name", "ft_revenue") == expected_revenue
        )


def test_batch_is_read_once_and_scans_only_matching_buckets(
    star_of, tmp_path, monkeypatch
):
    job = ChannelAttribution(star_of(), str(tmp_path))
    prospect_ids = list(map(str, range(60)))
    process_batch(
        job,
        crm_leads=[*map(enrolled, prospect_ids)],
        touchpoints=[make_touch(pid, 1) for pid in prospect_ids],
    )
    scanned_buckets = defaultdict(set)
    original_scan = KeyedTable._scan

    def scan_spy(table: KeyedTable, folders):
        df = original_scan(table, folders)
        scanned_buckets[table] |= {file.split("/")[-3] for file in df.inputFiles()}
        return df

    monkeypatch.setattr(KeyedTable, "_scan", scan_spy)
    landing_dir = tmp_path / "landing"
    late_touch = make_touch("7", 0, "mail", record_no=99)
    write_rows(
        landing_dir / "touchpoints" / "late.parquet", "touchpoints", [late_touch]
    )
    query = job.start(job.deliveries(str(landing_dir)))
    query.awaitTermination()

    assert sum(progress.numInputRows for progress in query.recentProgress) == 1
    assert [len(buckets) for buckets in scanned_buckets.values()] == [1, 1, 1]
    assert collect_by_key(job.read(), "channel_name", "ft_revenue") == {
        "Search": 5900,
        "Mail": 100,
    }
