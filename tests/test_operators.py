"""Test the generic operators against brute-force results on multi-partition inputs."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from journeykit.operators import lookup
from journeykit.operators.constraints import (
    CheckConstraint,
    TableColumns,
    ConstraintError,
    KeyConstraint,
    count_check_violations,
    enforce_constraints,
    count_key_violations,
)
from journeykit.operators.dedupe import count_duplicates, keep_first, keep_last
from journeykit.operators.lookup import BROADCAST_LIMIT_BYTES, Lookup, semi_join
from journeykit.operators.merge import merge_dimension
from journeykit.operators.ordering import (
    add_file_row_numbers,
    add_row_numbers,
    add_row_numbers_by_group,
    with_preceding_aggregates,
)
from journeykit.operators.segments import join_by_segment, with_journey_position
from journeykit.runtime import create_local_df
from journeykit.sources.schemas import INT, LONG, TEXT, schema
from tests.builders import collect_by_key

pytestmark = pytest.mark.usefixtures("many_partitions")


def largest_partition_share(df) -> float:
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_deduplication_keeps_whole_records_including_nulls(spark):
    records = [(2, "k", "late", None), (1, "k", None, "early"), (1, "k", None, "early")]
    df = create_local_df(
        spark, records, schema(record_no=LONG, key=TEXT, a=TEXT, b=TEXT)
    )
    assert collect_by_key(keep_first(df, ["key"]), "record_no", "a", "b") == {
        1: (None, "early")
    }
    assert collect_by_key(keep_last(df, ["key"]), "record_no", "a", "b") == {
        2: ("late", None)
    }
    assert collect_by_key(count_duplicates(df), "record_no", "copies") == {1: 2, 2: 1}


def test_salted_lookup_matches_broadcast_and_distributes_a_hot_key(spark):
    facts_df = spark.range(4000, numPartitions=16).selectExpr(
        "id", "if(id < 3990, 0, id) AS key"
    )
    lookup_df = spark.range(0, 4000, 2).selectExpr("id AS key", "-id AS value")
    broadcast_df = Lookup.of(lookup_df, "key").attach(facts_df, "value")
    salted_df = Lookup(lookup_df, ("key",), BROADCAST_LIMIT_BYTES + 1).attach(
        facts_df, "value"
    )
    assert collect_by_key(salted_df, "id", "value") == collect_by_key(
        broadcast_df, "id", "value"
    )
    assert largest_partition_share(salted_df) < 0.4


@pytest.mark.parametrize("few_keys_bytes", [10**9, 0])
def test_semi_join_is_exact_with_and_without_broadcast(
    spark, monkeypatch, few_keys_bytes
):
    monkeypatch.setattr(lookup, "FEW_KEYS_BYTES", few_keys_bytes)
    df = spark.range(3000).selectExpr("-id AS value", "string(id % 7) AS text", "id")
    keys_df = spark.range(0, 9000, 5).selectExpr(
        "int(id % 4000) AS id", "nullif(string(id % 7), '3') AS text"
    )
    join_keys = {(n % 4000, n % 7) for n in range(0, 9000, 5) if n % 7 != 3}
    expected = [(-n, str(n % 7), n) for n in range(3000) if (n, n % 7) in join_keys]
    assert sorted(semi_join(df, keys_df).collect()) == sorted(expected)


def test_rows_are_numbered_across_partitions_despite_heavy_ties(spark):
    rng = random.Random(1)
    records = [(n, rng.choice([0, 0, rng.randrange(50)]), n % 2) for n in range(900)]
    df = create_local_df(spark, records, schema(id=LONG, score=LONG, side=INT))
    sorted_records = sorted(records, key=lambda record: (-record[1], record[0]))

    numbered_df, row_count = add_row_numbers(df, [desc("score"), "id"], "place")
    assert row_count == 900
    assert collect_by_key(numbered_df, "place", "id") == {
        n: r[0] for n, r in enumerate(sorted_records, start=1)
    }

    numbered_df, group_sizes = add_row_numbers_by_group(
        df, ["side"], [desc("score"), "id"], "place"
    )
    odd_ids = [record[0] for record in sorted_records if record[2]]
    assert group_sizes == {(0,): 450, (1,): 450}
    assert collect_by_key(numbered_df.filter("side = 1"), "place", "id") == dict(
        enumerate(odd_ids, start=1)
    )


def test_file_row_numbers_are_consecutive_across_splits(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    files = {
        name: [f"{name}{n}" for n in range(size)]
        for name, size in (("a", 3), ("b", 700))
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    lines_df = spark.read.text(str(tmp_path))

    numbered_df = add_file_row_numbers(lines_df, "place")
    # Change the file splits, as happens when executors are added or removed.
    settings({"spark.sql.files.maxPartitionBytes": "700"})
    lines_by_number = collect_by_key(numbered_df, "place", "value")
    assert lines_by_number == dict(enumerate(files["a"] + files["b"], start=1))
    per_file_numbers = collect_by_key(
        add_file_row_numbers(lines_df, "place", per_file=True), "value", "place"
    )
    assert per_file_numbers == {
        line: int(line[1:]) + 1 for line in lines_by_number.values()
    }


def test_preceding_aggregates_accumulate_across_partitions_of_a_skewed_group(spark):
    rng = random.Random(2)
    values = {name: [rng.randrange(-50, 900) for _ in range(20)] for name in "abcxyz"}
    values["hot"] = [rng.randrange(-50, 900) for _ in range(800)]
    records = [
        (name, n, value) for name in values for n, value in enumerate(values[name])
    ]
    rng.shuffle(records)
    df = create_local_df(spark, records, schema(name=TEXT, n=INT, value=LONG))

    result_df = with_preceding_aggregates(
        df, "name", ["n"], total=(F.sum, "value"), peak=(F.max, "value")
    )

    actual = {(row.name, row.n): (row.total, row.peak) for row in result_df.collect()}
    for name, series in values.items():
        expected = [
            (None, None),
            *zip(accumulate(series), accumulate(series, max), strict=True),
        ]
        assert [actual[name, n] for n in range(len(series))] == expected[:-1]
    assert largest_partition_share(result_df.filter("total IS NOT NULL")) < 0.6


def test_segment_join_distributes_a_long_journey_across_partitions(spark):
    touches_df = spark.range(30_000).selectExpr(
        "if(id < 29990, 'kiosk', 'stranger') AS prospect_id",
        "int(id * 9 - 5000) AS touch_seq",
    )
    leads_df = create_local_df(
        spark, [("kiosk", 1), ("untouched", 2)], schema(prospect_id=TEXT, key=INT)
    )

    joined_df = join_by_segment(touches_df, leads_df, "left")
    assert collect_by_key(joined_df.groupBy("key").count(), "key", "count") == {
        1: 29_990,
        None: 10,
    }
    assert largest_partition_share(joined_df) < 0.3

    positions_df = with_journey_position(touches_df, leads_df)
    endpoints = collect_by_key(
        positions_df.filter("opens + closes > 0"), "touch_seq", "opens", "total_touches"
    )
    assert endpoints == {-5000: (1, 29_990), 29_989 * 9 - 5000: (0, 29_990)}
    assert largest_partition_share(positions_df) < 0.3


@pytest.mark.parametrize(
    ("update", "expected"),
    [
        (
            False,
            {"a": (7, "old", "kept"), "s": (2, None, "kept"), "z": (4, "z", "kept")},
        ),
        (
            True,
            {
                "a": (7, None, "updated"),
                "s": (2, None, "unchanged"),
                "z": (4, "z", "absent"),
            },
        ),
    ],
)
def test_merge_preserves_surrogate_keys_and_is_idempotent(spark, update, expected):
    existing_rows = [(7, "a", "old"), (2, "s", None), (4, "z", "z")]
    existing_df = create_local_df(
        spark, existing_rows, schema(key=LONG, id=TEXT, name=TEXT)
    )
    incoming_rows = [("c", "x"), ("a", None), ("b", "y"), ("s", None)]
    incoming_df = create_local_df(spark, incoming_rows, schema(id=TEXT, name=TEXT))

    merged_df = merge_dimension(existing_df, incoming_df, "id", "key", update)
    expected_inserts = {"b": (8, "y", "inserted"), "c": (9, "x", "inserted")}
    assert (
        collect_by_key(merged_df, "id", "key", "name", "merge_action")
        == expected | expected_inserts
    )

    rerun_df = merge_dimension(
        merged_df.select(*existing_df.columns), incoming_df, "id", "key", update
    )
    assert collect_by_key(rerun_df, "id", "key", "name") == collect_by_key(
        merged_df, "id", "key", "name"
    )


def test_constraint_violations_are_counted_and_reported_by_name(spark):
    child_rows = [(1, "a", "bc"), (9, "ab", "c"), (9, "x", None), (None, "x", None)]
    tables = {
        "parent": create_local_df(
            spark, [(1,), (2,), (2,), (None,), (None,)], schema(id=INT)
        ),
        "child": create_local_df(
            spark, child_rows, schema(parent_id=LONG, a=TEXT, b=TEXT)
        ),
    }
    keys = [
        KeyConstraint(
            TableColumns("parent", ("id",)),
            children=(TableColumns("child", ("parent_id",)),),
        ),
        KeyConstraint(TableColumns("child", ("a", "b"))),
    ]
    checks = [
        CheckConstraint("parent", "small", "id < 2"),
        CheckConstraint("child", "named", "a <> ''"),
    ]
    violations_df = count_key_violations(tables, keys).union(
        count_check_violations(tables, checks)
    )

    assert collect_by_key(violations_df, "constraint_name", "violating_rows") == {
        "parent(id)": 2,
        "child(parent_id)": 2,
        "child(a, b)": 0,
        "parent: small": 2,
        "child: named": 0,
    }
    with pytest.raises(
        ConstraintError, match=r"foreign_key child\(parent_id\): 2 rows"
    ):
        enforce_constraints(violations_df)
