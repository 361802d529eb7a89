"""Test the physical plan properties that queries need to scale to large tables."""

import re

import pytest
from pyspark.sql.functions import col, count_if, to_date

from cardscope import Portfolio, Source
from cardscope.catalog import discover_queries
from cardscope.operators import spend
from cardscope.operators.membership import bloom_might_contain
from cardscope.plans.marts import (
    MARTS,
    MartSettings,
    build_adoption_rate,
    proposal_cells,
)
from cardscope.sources.schemas import EVENT_TIME
from tests.support import WINDOW, assert_same_rows, get_query_plan, settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}
QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__.split(".")[1] in ("plans", "operators", "quality", "analytics")
}


@pytest.fixture
def mart_plan(spark, example_dir):
    with settings(spark, NO_BROADCAST_CONF):
        yield lambda name: get_query_plan(
            MARTS[name].build(
                Portfolio.in_folder(spark, example_dir), MartSettings(WINDOW)
            )
        )


@pytest.mark.parametrize("name", MARTS)
def test_mart_scans_each_table_once_with_date_pushdown_and_column_pruning(
    mart_plan, name
):
    plan = mart_plan(name)
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan)
    assert len(pushed_filters) == len(MARTS[name].reads)
    for bound in ("GreaterThanOrEqual", "LessThan"):
        assert all(
            re.search(rf"{bound}\(\w+_at,", filters) for filters in pushed_filters
        )
    scanned_columns = {
        frozenset(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    }
    assert scanned_columns == set(map(frozenset, MARTS[name].reads.values()))


@pytest.mark.parametrize("name", MARTS)
def test_mart_aggregates_before_every_shuffle(mart_plan, name):
    all_nodes = re.findall(r"(\w+) +\(\d+\)", mart_plan(name).split("\n\n")[0])
    nodes = [node for node in all_nodes if node not in ("Project", "Filter")]
    assert all(
        parent == "HashAggregate"
        for parent, node in zip(nodes, nodes[1:], strict=False)
        if node == "parquet"
    )


def test_early_spend_purchase_scan_ends_thirty_days_after_window(mart_plan):
    assert "LessThan(op_at,2024-03-31T00:00)" in mart_plan("early_spend")


def test_adoption_from_shared_proposal_cells_matches_mart(spark, odd_dir):
    portfolio = Portfolio.in_folder(spark, odd_dir)
    mart_settings = MartSettings(WINDOW)
    issuance_df, adoption_df = (
        MARTS[name].build(portfolio, mart_settings)
        for name in ("monthly_issuance", "adoption_rate")
    )
    assert_same_rows(
        build_adoption_rate(proposal_cells(portfolio.proposals, WINDOW), issuance_df),
        adoption_df,
    )


@pytest.mark.parametrize("name", ["kpi_display", "kpis_per_saved_slice"])
def test_headline_kpis_reuse_materialized_cells_without_rescanning_proposals(
    spark, example_dir, name
):
    input_files = " ".join(QUERIES[name](spark, example_dir).inputFiles())
    assert "proposal-cells" in input_files and "proposals.parquet" not in input_files


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(200_000).where(
        bloom_might_contain(spark.range(0, 200_000, 4), col("id"), expected_keys=50_000)
    )
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") % 4 == 0), count_if(col("id") % 4 > 0)
    ).first()
    assert true_positives == 50_000 and false_positives < 500


def test_prefiltering_purchases_preserves_account_spend(spark, odd_dir, monkeypatch):
    portfolio = Portfolio.in_folder(spark, odd_dir)
    baseline_df = spend.account_spend(portfolio.accounts, portfolio.purchases, WINDOW)
    monkeypatch.setattr(spend, "PREFILTER_BYTES", 0)
    prefiltered_df = spend.account_spend(
        portfolio.accounts, portfolio.purchases, WINDOW
    )
    assert "Subquery" in get_query_plan(
        prefiltered_df
    ) and "Subquery" not in get_query_plan(baseline_df)
    assert_same_rows(prefiltered_df, baseline_df)


def test_date_partition_pruning_preserves_mart_results(spark, example_dir, tmp_path):
    portfolio = Portfolio.in_folder(spark, example_dir)
    partitioned_sources = {}
    for table, time_col in EVENT_TIME.items():
        portfolio.read(table).withColumn("dt", to_date(time_col)).write.partitionBy(
            "dt"
        ).parquet(f"{tmp_path}/{table}")
        partitioned_sources[table] = Source(f"{tmp_path}/{table}", date_partition="dt")
    for mart in MARTS.values():
        pruned_df = mart.build(
            Portfolio(spark, partitioned_sources), MartSettings(WINDOW)
        )
        assert len(
            re.findall(
                r"PartitionFilters: .*dt#\d+ >= .*dt#\d+ <= ", get_query_plan(pruned_df)
            )
        ) == len(mart.reads)
        assert_same_rows(pruned_df, mart.build(portfolio, MartSettings(WINDOW)))


def test_bucketed_sources_shuffle_only_for_final_aggregation(spark, odd_dir, tmp_path):
    portfolio = Portfolio.in_folder(spark, odd_dir)
    bucketed_sources = {}
    for table, key in (
        ("proposals", "customer_id"),
        ("accounts", "account_id"),
        ("purchases", "account_id"),
    ):
        portfolio.read(table).write.bucketBy(4, key).saveAsTable(
            f"bucketed_{table}", path=f"{tmp_path}/{table}"
        )
        bucketed_sources[table] = Source(f"bucketed_{table}", "table")
    with settings(spark, NO_BROADCAST_CONF):
        for name in ("first_vs_repeat", "early_spend"):
            plan = get_query_plan(
                MARTS[name].build(
                    Portfolio(spark, bucketed_sources), MartSettings(WINDOW)
                )
            )
            assert re.findall(r"hashpartitioning\((\w+)", plan) == ["month"]


def test_top_spenders_applies_window_group_limit_before_shuffle(spark, example_dir):
    # The limit of 11 covers the top ten accounts plus the monthly total row.
    assert re.search(
        r"row_number\(\), 11, Partial",
        get_query_plan(QUERIES["top_spenders"](spark, example_dir)),
    )


def test_site_filter_is_pushed_down_to_scan(spark, example_dir):
    with settings(spark, NO_BROADCAST_CONF):
        assert "In(site, [MLA,MLB])" in get_query_plan(
            QUERIES["slice_by_product"](spark, example_dir)
        )


@pytest.mark.parametrize("name", QUERIES)
def test_query_requires_no_python_udf_cartesian_join_or_broadcast(
    spark, example_dir, name
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(QUERIES[name](spark, example_dir))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop|Broadcast", plan)
