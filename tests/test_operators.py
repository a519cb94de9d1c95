"""Tests for the generic operators, using brute-force references and skewed data where a third of rows share a key."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import ceil

import pytest
from pyspark.sql.functions import (
    lit,
    spark_partition_id,
    timestamp_micros,
    timestamp_seconds,
)

from farehouse.operators.history import find_history_violations, versions_as_of
from farehouse.operators.lookup import Lookup
from farehouse.operators.multisets import find_new_rows
from farehouse.operators.ranking import (
    nulls_last,
    exact_quantiles,
    with_row_numbers,
    with_running_totals,
)
from farehouse.operators.spells import sessionize
from farehouse.quality.gates import QualityError, require_same_rows
from farehouse.session import create_small_df
from tests.datasets import collect_sorted_rows
from tests.running import get_query_plan


def make_skewed_df(spark, hot_key="0"):
    """Return 3,000 rows in 30 partitions, with ``hot_key`` in every third row and unique keys in the rest."""
    return spark.range(3000, numPartitions=30).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )


def test_broadcast_and_salted_lookup_joins_return_same_results(either_spark):
    names_df = create_small_df(
        either_spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (3, "e")],
        "id long, name string",
    )
    lookup = Lookup(names_df, "id")
    facts_df = make_skewed_df(either_spark).union(
        create_small_df(either_spark, [(None,)], "key long")
    )
    name_counts = Counter(
        row.name for row in lookup.attach(facts_df, "key", {"name": "name"}).collect()
    )
    assert name_counts == {"a": 1000, "b": 1000, "c": 1, None: 2000}
    assert lookup.matched(facts_df, "key").count() == 1001
    assert lookup.unmatched(facts_df, "key").count() == 2000


def test_small_lookup_is_broadcast_without_shuffling_facts(spark):
    plan = get_query_plan(
        Lookup(spark.range(10), "id").attach(make_skewed_df(spark), "key", {"id": "id"})
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_broadcast_threshold_uses_byte_size_not_row_count(spark):
    session = spark.newSession()
    session.conf.set("spark.farehouse.lookup.maxBroadcastBytes", "1000")
    assert Lookup(session.range(2).withColumn("text", lit("x")), "id").is_broadcast
    large_lookup = Lookup(session.range(2).withColumn("text", lit("x" * 600)), "id")
    assert "SortMergeJoin" in get_query_plan(
        large_lookup.attach(make_skewed_df(session), "key", {"text": "text"})
    )


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_large_lookup_spreads_hot_key_across_partitions(spark, hot):
    session = spark.newSession()
    settings = {
        "farehouse.lookup.maxBroadcastBytes": 0,
        "farehouse.lookup.rowsPerTask": 50,
    }
    settings |= {
        "sql.shuffle.partitions": 32,
        "sql.adaptive.enabled": False,
        "sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in settings.items():
        session.conf.set(f"spark.{key}", value)
    joined_df = Lookup(session.range(3000), "id").attach(
        make_skewed_df(session, hot), "key", {"id": "id"}
    )
    rows_per_partition = Counter(joined_df.select(spark_partition_id()).collect())
    assert rows_per_partition.total() == 3000 and max(rows_per_partition.values()) < 400


def test_row_numbers_are_consecutive_and_follow_sort_order(either_spark):
    numbered_rows = collect_sorted_rows(
        with_row_numbers(
            make_skewed_df(either_spark, "NULL"), nulls_last(["key"]), "position"
        )
    )
    expected_keys = [key for key in range(3000) if key % 3] + [None] * 1000
    assert numbered_rows == list(enumerate(expected_keys, start=1))


@pytest.mark.parametrize(
    ("group_by", "groups"),
    [(["grp"], [range(250), range(250, 300)]), ([], [range(300)])],
)
def test_running_totals_accumulate_across_partitions(
    spark_as_for_large_data, group_by, groups
):
    df = spark_as_for_large_data.range(300).selectExpr(
        "IF(id < 250, NULL, 1) AS grp", "id", "id % 7 - 2 AS weight"
    )
    totals_df = with_running_totals(df, group_by, ["id"], ["weight"])
    expected = []
    for ids in groups:
        running_totals = list(accumulate(row_id % 7 - 2 for row_id in ids))
        expected += [
            (row_id, running_total, running_totals[-1])
            for row_id, running_total in zip(ids, running_totals)
        ]
    assert (
        collect_sorted_rows(totals_df, "id", "running_weight", "group_weight")
        == expected
    )


def test_exact_quantiles_match_nearest_rank_values(either_spark):
    rng = random.Random(2)
    groups = {
        group: sorted(rng.randrange(50) for _ in range(size))
        for group, size in enumerate([1, 2, 7, 100, 900])
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    quantiles = {
        "low": Fraction(1, 4),
        "middle": Fraction(1, 2),
        "high": Fraction(99, 100),
    }
    actual_df = exact_quantiles(
        create_small_df(either_spark, rows, "grp int, value int"),
        ["grp"],
        "value",
        quantiles,
    )
    assert collect_sorted_rows(actual_df) == [
        (
            group,
            len(values),
            *(
                values[ceil(quantile * len(values)) - 1]
                for quantile in quantiles.values()
            ),
        )
        for group, values in groups.items()
    ]


def test_sessionize_groups_consecutive_events_within_max_gap(spark):
    rng = random.Random(3)
    timestamps = sorted(rng.randrange(-1000, 1000) for _ in range(400))
    expected_sessions = [[timestamps[0]]]
    for timestamp in timestamps[1:]:
        if timestamp - expected_sessions[-1][-1] > 10:
            expected_sessions.append([])
        expected_sessions[-1].append(timestamp)
    events_df = create_small_df(
        spark, [(1, timestamp) for timestamp in timestamps], "key int, time long"
    )
    sessions_df = sessionize(
        events_df.withColumn("time", timestamp_micros("time")), ["key"], "time", 10
    )
    actual_df = sessions_df.selectExpr(
        "unix_micros(first_time) AS first", "unix_micros(last_time) AS last", "events"
    )
    assert collect_sorted_rows(actual_df) == [
        (session[0], session[-1], len(session)) for session in expected_sessions
    ]


def test_find_new_rows_uses_null_safe_equality(spark):
    incoming_df = create_small_df(
        spark, [(1, None), (None, 1), (None, 1), (2, 2)], "a int, b int"
    )
    existing_df = create_small_df(
        spark, [(None, 1, "x"), (2, 2, "y")], "b int, a int, other string"
    )
    assert collect_sorted_rows(find_new_rows(incoming_df, existing_df)) == [(None, 1)]


@pytest.mark.parametrize(
    "values", [[1, 1, 2, 2, 2], [1, 2, 2, 2], [3, 3, 2, 2], [1, 1, 2, None]]
)
def test_checksums_detect_missing_duplicated_and_changed_rows(spark, values):
    def make_df(numbers):
        return create_small_df(
            spark, [("g", number) for number in numbers], "grp string, number int"
        )

    require_same_rows(make_df(values), make_df(values[::-1]), ["grp"])
    with pytest.raises(QualityError):
        require_same_rows(make_df([1, 1, 2, 2]), make_df(values), ["grp"])


def make_history_df(spark, versions):
    df = create_small_df(
        spark, versions, "key string, start_date int, end_date int, is_current boolean"
    )
    return df.withColumns(
        {name: timestamp_seconds(name) for name in ("start_date", "end_date")}
    )


def test_find_history_violations_reports_each_violation_type(spark):
    versions_by_key = {
        "sound": [(1, 2, False), (2, None, True)],
        "gap": [(1, 2, False), (3, None, True)],
        "overlap": [(1, None, True), (2, None, True)],
        "repeated_version": [(1, None, True), (1, None, True)],
        "wrong_current_flag": [(1, None, False)],
        "no_current_version": [(1, 2, False)],
        "backwards": [(2, 1, False)],
        None: [(1, None, True)],
    }
    history_df = make_history_df(
        spark,
        [
            (key, *version)
            for key, versions in versions_by_key.items()
            for version in versions
        ],
    )
    assert set(
        collect_sorted_rows(find_history_violations(history_df, "key"), "key", "fault")
    ) == {
        *((key, key) for key in versions_by_key.keys() - {"sound", "backwards", None}),
        ("backwards", "empty_period"),
        ("backwards", "no_current_version"),
        (None, "null_key"),
    }


def test_versions_as_of_is_start_inclusive_and_end_exclusive(spark):
    history_df = make_history_df(spark, [("old", 1, 3, False), ("new", 3, None, True)])
    valid_keys = [
        [
            row.key
            for row in versions_as_of(
                history_df, timestamp_seconds(lit(time))
            ).collect()
        ]
        for time in range(5)
    ]
    assert valid_keys == [[], ["old"], ["old"], ["new"], ["new"]]
