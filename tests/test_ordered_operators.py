"""Check the ordered operators against brute force, using both plain windows and groups split into chunks."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import support
from tests.support import override_hot_key_threshold, records
from tracklore.operators import asof, sequences
from tracklore.operators.joins import HOT_KEY_ROWS, join_with_hot_keys, join_salted
from tracklore.operators.numbering import number_rows
from tracklore.operators.picks import mode_per_group, with_group_share
from tracklore.operators.quantiles import exact_quantiles
from tracklore.operators.sequences import Sequences
from tracklore.session import MAX_BROADCAST_ROWS

MAX_NAMED_GROUPS = 100


@pytest.fixture(autouse=True)
def few_named_groups(monkeypatch):
    monkeypatch.setattr(sequences, "MAX_NAMED_GROUPS", MAX_NAMED_GROUPS)


@pytest.fixture(params=[1_000_000, 5], ids=["plain", "split"])
def group_limit(spark, request):
    with override_hot_key_threshold(spark, request.param):
        yield request.param


def random_sequences(sizes: list[int]) -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (f"key {key}", time, rng.choice([None, None, rng.randrange(100)]))
        for key, size in enumerate(sizes)
        for time in rng.sample(range(-100, 100), size)
    ]
    return rng.sample(rows, len(rows))


def test_small_groups_use_plain_window_regardless_of_hot_key_count(spark):
    df = spark.createDataFrame(
        random_sequences([6] * (MAX_NAMED_GROUPS + 1) + [5, 1]),
        "key string, time int, value int",
    )
    with override_hot_key_threshold(spark, 5):
        ordering = Sequences.of(df, ["key"], ["time"], F.floor(F.col("time") / 7))
    assert df.filter(~ordering.is_long).count() == 6
    assert all(
        row.times == sorted(row.times)
        for row in ordering.to_lists(df, F.col("time"), "times").collect()
    )


@pytest.mark.parametrize(
    "sizes", [[1, 4, 90], [6] * (MAX_NAMED_GROUPS + 1)], ids=["one long", "many long"]
)
@pytest.mark.parametrize("backwards", [False, True])
def test_look_back_aggregates_all_preceding_rows(spark, group_limit, sizes, backwards):
    rows = random_sequences(sizes)
    df = spark.createDataFrame(rows, "key string, time int, value int")
    ordering = Sequences.of(df, ["key"], ["time"], F.floor(F.col("time") / 7))
    assert (ordering.is_long is None) == (group_limit > max(sizes))

    ordering = ordering.reversed() if backwards else ordering
    results = records(
        ordering.look_back(
            df, {"last": F.col("value")}, {"total": F.col("value")}, "position"
        )
    )
    assert len(results) == len(rows)
    for result in results:
        group = sorted(
            (row for row in rows if row[0] == result["key"]),
            key=lambda row: row[1],
            reverse=backwards,
        )
        position = [row[1] for row in group].index(result["time"])
        values = [row[2] for row in group[:position] if row[2] is not None]
        assert (result["position"], result["total"], result["last"]) == (
            position,
            sum(values),
            [None, *values][-1],
        )


def test_deduplication_keeps_lowest_tiebreaker_and_drops_null_times(spark, group_limit):
    rows = [("stuck", 5, line) for line in range(30, 0, -1)] + [
        ("stuck", None, 0),
        ("stuck", 9, 99),
        ("lost", None, 1),
    ]
    df = spark.createDataFrame(rows, "key string, time int, line int")
    deduplicated = Sequences.of(df, ["key"], ["time"], F.col("time")).drop_repeats(
        df, "line"
    )
    assert sorted(map(tuple, deduplicated.collect())) == [
        ("stuck", 5, 1),
        ("stuck", 9, 99),
    ]


def test_to_lists_collects_entire_groups_in_order(spark, group_limit):
    rows = random_sequences([1, 60])
    df = spark.createDataFrame(rows, "key string, time int, value int")
    ordering = Sequences.of(df, ["key"], ["time"], F.floor(F.col("time") / 7))
    values_by_key = dict(ordering.to_lists(df, F.col("value"), "values").collect())
    assert values_by_key == {
        key: [row[2] for row in sorted(rows) if row[0] == key]
        for key in ("key 0", "key 1")
    }


def test_asof_join_matches_latest_preceding_row_regardless_of_age(spark, group_limit):
    rng = random.Random(2)
    left = [
        (number, rng.choice("abc"), rng.choice([None, *range(60)]))
        for number in range(120)
    ]
    right = [
        (rng.choice("abd"), rng.randrange(10, 60, 15), number) for number in range(14)
    ] + [("a", None, 99)]
    joined = asof.asof_join(
        spark.createDataFrame(left, "number int, key string, time int"),
        spark.createDataFrame(right, "key string, time int, offer int"),
        ["key"],
        "time",
        "offer",
        F.floor(F.col("time") / 4),
    )

    def get_latest_offer(key, time):
        offers = [
            (offer_time, offer)
            for offer_key, offer_time, offer in right
            if offer_key == key
            and None not in (offer_time, time)
            and offer_time <= time
        ]
        return max(offers)[1] if offers else None

    assert [row["offer"] for row in records(joined, "number")] == [
        get_latest_offer(key, time) for _, key, time in left
    ]


def test_interval_lookup_bounds_are_inclusive_for_short_and_very_long_intervals(spark):
    spans = [
        (-1_000, -1, "before"),
        (899, 2_700, "short"),
        (5_000, 4_000, "reversed"),
        (10_000, 10**11, "endless"),
    ]
    seconds = [None, 4_500, 10**9] + [
        bound + offset
        for *bounds, _ in spans
        for bound in bounds
        for offset in (-1, 0, 1)
    ]
    df = spark.createDataFrame(
        [(key, second) for key in "ab" for second in seconds],
        "key string, second bigint",
    )
    intervals = spark.createDataFrame(
        [("a", *span) for span in spans],
        "key string, first_second bigint, last_second bigint, name string",
    )
    results = asof.interval_lookup(
        df, F.col("second"), intervals, ["key"], "name"
    ).collect()
    assert len(results) == 2 * len(seconds)
    for key, second, name in results:
        matching_names = [
            span[2]
            for span in spans
            if key == "a" and second is not None and span[0] <= second <= span[1]
        ]
        assert [name] == (matching_names or [None])


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.one_of(st.just(0.0), st.floats(-1e9, 1e9)), min_size=12, max_size=60)
)
def test_quantiles_are_exact_for_skewed_distributions(spark, values):
    groups = {
        "drawn": values,
        "lone": [3.0],
        "crowded": [step * 1e-9 for step in range(40)] + [1e6],
    }
    rows = [(key, value) for key, group in groups.items() for value in [None, *group]]
    probabilities = {"lowest": 0, "third": 1 / 3, "median": 0.5, "highest": 1}
    with override_hot_key_threshold(spark, 5):
        result = exact_quantiles(
            spark.createDataFrame(rows, "key string, value double"),
            ["key"],
            "value",
            probabilities,
        )
    expected = {
        key: pytest.approx(list(np.quantile(group, list(probabilities.values()))))
        for key, group in groups.items()
    }
    assert {key: quantiles for key, *quantiles in result.collect()} == expected


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(300_000).select(F.sha1(F.col("id").cast("string")).alias("name"))
    numbered = number_rows(df, ["name"], "number", start=7).toArrow().sort_by("name")
    assert numbered["number"].to_pylist() == list(range(7, 300_007))


def test_mode_ignores_nulls_and_breaks_ties_by_lowest_value(spark):
    rows = [
        (1, None),
        (1, None),
        (1, None),
        (1, "b"),
        (1, "b"),
        (1, "B"),
        (1, "B"),
        (1, "A"),
        (2, None),
    ]
    modes = mode_per_group(
        spark.createDataFrame(rows, "key int, value string"),
        ["key"],
        F.col("value"),
        "top",
    )
    assert dict(modes.collect()) == {1: "B", 2: None}


def test_group_share_is_null_when_total_is_zero(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 0)], "key string, amount int")
    shares = records(with_group_share(df, ["key"], "amount", "share"), "amount")
    assert [row["share"] for row in shares] == [None, 0.25, 0.75]


@pytest.mark.parametrize(
    "broadcast_rows", [1_000, 10], ids=["all keys broadcast", "only the busiest"]
)
def test_hot_key_join_matches_plain_join(spark, broadcast_rows):
    df = spark.range(3 * HOT_KEY_ROWS + 50).selectExpr(
        "id", f"if(id < {3 * HOT_KEY_ROWS}, id % 3, id) AS key"
    )
    counts = df.groupBy("key").count().filter("key % 7 != 6")
    with support.settings(spark, {MAX_BROADCAST_ROWS: broadcast_rows}):
        support.assert_same_rows(
            join_with_hot_keys(df, counts, "key", "count"), df.join(counts, "key")
        )


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark):
    left = spark.range(3_000).selectExpr(
        "id", "if(id < 2000, 0, nullif(id, 2500)) AS key"
    )
    right = spark.range(5_400).selectExpr("id div 2 AS key", "array(id) AS payload")
    with support.override_hot_key_threshold(spark, 400):
        joined = join_salted(left, right, "key")
    support.assert_same_rows(joined, left.join(right, "key"))
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = (
            joined.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 2_000
