"""Tests for the number of shuffles per streaming micro-batch."""

from journeykit.streaming.journeys import JourneyLegs
from tests.builders import collect_by_key, make_journey
from tests.plans import count_shuffles, written_frames


def test_batch_shuffles_touches_once_per_table(star_of, tmp_path, many_partitions):
    star = star_of(touchpoints=make_journey("a", "search", "mail", "search"))
    legs = JourneyLegs(star, str(tmp_path), buckets=8)
    touches_df = star.extracts["touchpoints"]
    with written_frames() as written_dfs:
        legs.apply(touches_df, batch_no=1)
    assert count_shuffles("prospect_id", *written_dfs) == 2
    stored_df = legs.of(touches_df.select("prospect_id"), as_of=1)
    assert collect_by_key(stored_df, "channel_name", "touches") == {
        "Search": 2,
        "Mail": 1,
    }
