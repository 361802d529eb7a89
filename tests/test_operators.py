"""Test skew-resistant operators against naive implementations when one key holds at least a third of the rows."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    row_number,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from cardscope.operators.components import connected_components
from cardscope.operators.joins import align_counts, join_within_days
from cardscope.operators.ranking import amount_bucket, exact_median, with_rank_range
from cardscope.operators.sequences import with_preceding_aggregates
from cardscope.operators.skew import HotKeys, salted_join
from tests.support import assert_same_rows, at, create_df, collect_rows, settings

HOT_KEY = 0
# Force shuffle joins, as on large tables, and disable AQE partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            rng.choice(
                [HOT_KEY, HOT_KEY, None, rng.randrange(400), rng.randrange(400)]
            ),
            at("2024-01-01") + timedelta(minutes=rng.randrange(30_000)),
            rng.choice(
                [None, Decimal(0), Decimal(rng.randint(-2_000, 90_000)) / 10_000 + 3]
            ),
        )
        for n in range(15_000)
    ]
    return create_df(
        spark, "id long, key long, time timestamp_ntz, amount decimal(18,4)", rows
    )


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_hot_keys_are_salted(events):
    salt_counts = dict(
        collect_rows(events.select("key", HotKeys(events, ["key"]).spread).distinct())
    )
    assert {key for key, salt_count in salt_counts.items() if salt_count > 1} == {
        HOT_KEY,
        None,
    }
    assert not HotKeys(events, ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    labels = [
        (HOT_KEY, "a"),
        (HOT_KEY, "b"),
        (None, "c"),
        *((key, "d") for key in range(1, 400, 2)),
    ]
    dimension_df = create_df(spark, "key long, label string", labels)
    assert_same_rows(
        salted_join(events, dimension_df, ["key"], how),
        events.join(dimension_df, "key", how),
    )


def test_salted_join_matches_keys_of_narrower_type(spark, events):
    dimension_df = create_df(spark, "key int, label string", [(HOT_KEY, "a"), (5, "b")])
    assert (
        salted_join(events, dimension_df, ["key"]).count()
        == events.join(dimension_df, "key").count()
    )


def test_salted_join_rejects_full_outer_join(events):
    with pytest.raises(ValueError, match="full"):
        salted_join(events, events, ["key"], "full")


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    fact_df = spark.range(0, 30_000, 1, 32).select(
        when(col("id") % 3 > 0, col("id")).otherwise(HOT_KEY).alias("key")
    )
    dimension_df = fact_df.groupBy("key").agg(count("*").alias("rows"))
    with settings(spark, LARGE_SCALE_CONF):
        assert get_max_partition_fraction(fact_df.join(dimension_df, "key")) > 0.33
        assert (
            get_max_partition_fraction(salted_join(fact_df, dimension_df, ["key"]))
            < 0.12
        )


def test_running_aggregates_match_window_functions(events):
    df = events.filter("key is not null")
    event_struct = struct("time", "id", "amount")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*",
        coalesce(F.sum("amount").over(preceding_window), lit(0)),
        F.max(event_struct).over(preceding_window),
    )
    actual_df = with_preceding_aggregates(
        df,
        ["key"],
        "time",
        ["id"],
        {"spent": col("amount")},
        {"previous": event_struct},
    )
    assert sorted(collect_rows(actual_df)) == sorted(collect_rows(expected_df))


def test_running_aggregates_distribute_hot_key_across_partitions(spark, events):
    with settings(spark, LARGE_SCALE_CONF):
        numbered_df = with_preceding_aggregates(
            events.filter("key is not null"), ["key"], "time", ["id"], {"n": lit(1)}
        )
        assert get_max_partition_fraction(numbered_df.filter("n >= 0")) < 0.12


def test_ranks_match_window_functions(events):
    df = events.filter("amount is not null")
    sort_key = struct("amount", "id")
    ranked_df = with_rank_range(df, ["key"], sort_key, amount_bucket("amount"), lit(1))
    key_window = Window.partitionBy("key")
    expected_df = df.select(
        "id",
        row_number().over(key_window.orderBy(sort_key)),
        count("*").over(key_window),
    )
    assert_same_rows(ranked_df.select("id", "first_rank", "group_size"), expected_df)


def test_median_is_exact_for_hot_regular_and_null_keys(events):
    amounts_by_key = defaultdict(list)
    for row in events.filter("amount is not null").collect():
        amounts_by_key[row.key].append(row.amount)
    expected = [
        (key, statistics.median(values)) for key, values in amounts_by_key.items()
    ]
    assert_same_rows(exact_median(events, ["key"], "amount", "median"), expected)


def test_hot_key_median_interpolates_across_buckets(spark):
    df = create_df(
        spark,
        "key long, amount decimal(18,4)",
        [(1, Decimal(-5)), (1, Decimal(900))] * 500,
    )
    assert collect_rows(exact_median(df, ["key"], "amount", "median")) == [
        (1, Decimal("447.5"))
    ]


@pytest.mark.parametrize("days", [0, 3])
def test_join_within_days_matches_range_join(events, days):
    anchors_df = events.filter("id < 60").select("key", col("time").alias("opened"))
    anchors_df = anchors_df.union(anchors_df).union(
        anchors_df.withColumn("opened", lit(None))
    )
    day_offset = datediff(to_date("time"), to_date("opened"))
    expected_df = anchors_df.join(
        events.withColumnRenamed("key", "other"),
        (col("key") == col("other")) & day_offset.between(0, days),
        "left",
    ).select("key", "opened", "id", "time", "amount", day_offset)
    assert_same_rows(
        join_within_days(anchors_df, events, "key", "opened", "time", days), expected_df
    )


def test_align_counts_does_not_match_null_keys(spark):
    left_df = create_df(spark, "site string, issued long", [("MLA", 1), (None, 2)])
    right_df = create_df(
        spark, "site string, customers long", [("MLA", 3), ("MLB", 4), (None, 5)]
    )
    expected = [("MLA", 1, 3), ("MLB", 0, 4), (None, 2, 0), (None, 0, 5)]
    assert_same_rows(align_counts(left_df, right_df, ["site"]), expected)


@pytest.mark.parametrize("broadcast_rows", [400, 10**6])
def test_connected_components_of_long_chain_star_and_pairs(spark, broadcast_rows):
    chain = list(range(600))
    star = list(range(1000, 1700))
    pairs = [[n, n + 1] for n in range(-40, 0, 2)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((leaf, star[0]) for leaf in star),
        *pairs,
        *pairs,
        (5000, 5000),
    ]
    components_df = connected_components(
        create_df(spark, "node long, neighbour long", edges), broadcast_rows
    )

    nodes_by_component = defaultdict(list)
    for node, component in sorted(collect_rows(components_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted([chain, star, *pairs])
    assert all(component in nodes for component, nodes in nodes_by_component.items())
