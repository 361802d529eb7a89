"""Tests for queries on date-partitioned catalog tables with custom column mappings."""

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

import pytest
from pyspark.sql.functions import to_date, trunc

from cardscope import Portfolio, Source, Store
from cardscope.analytics.sql import SITE_SCORECARD
from cardscope.catalog import run_query
from cardscope.cli import main
from cardscope.sources.schemas import EVENT_TIME
from tests.support import assert_matches_sql, get_query_plan, settings
from tests.test_queries_match_sql import (
    NONDETERMINISTIC_QUERIES,
    QUERIES,
    get_reference_sql,
)

# Queries that prune partitions but also need rows from outside the report window.
UNWINDOWED_QUERIES = """account_activity_flows account_month_snapshots account_spend account_usage_profile activation_curve
    activity_projection cohort_sizes cohort_vintage conversion_funnel daily_transaction_anomalies double_charge_impact
    duplicate_account_impact early_spend_horizons first_seen issuance_attribution proposal_cooldown
    purchase_account_audit refund_matches rolling_30_day_activity slice_by_product trailing_months_backfill
    volume_bridge volume_by_product""".split()


@pytest.fixture(scope="module")
def warehouse(spark, odd_dir, tmp_path_factory) -> Portfolio:
    portfolio = Portfolio.in_folder(spark, odd_dir)
    sources = {}
    for table, event_time_col in EVENT_TIME.items():
        catalog_table = f"{table}_{uuid.uuid4().hex}"
        column_mapping = {event_time_col: "EVENT_TS", "site": "COUNTRY"}
        df = portfolio.read_with_load_time(table).withColumn(
            "ym", trunc(to_date(event_time_col), "month")
        )
        path = str(tmp_path_factory.mktemp("warehouse") / table)
        df.withColumnsRenamed(column_mapping).write.saveAsTable(
            catalog_table, partitionBy="ym", path=path
        )
        sources[table] = Source(
            catalog_table,
            "table",
            column_mapping,
            date_partition="ym",
            partition_grain="month",
        )
    return portfolio.with_sources(**sources)


def test_partition_pruning_preserves_results(warehouse, odd_dir):
    assert set(UNWINDOWED_QUERIES) <= QUERIES.keys() - NONDETERMINISTIC_QUERIES
    serial_listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"
    }
    with settings(warehouse.spark, serial_listing_conf), ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda name: assert_matches_sql(
                    run_query(name, warehouse), odd_dir, get_reference_sql(name)
                ),
                UNWINDOWED_QUERIES,
            )
        )


@pytest.mark.parametrize(
    ("name", "ranges"),
    [
        ("slice_by_card", [("2023-05-01", "2023-11-30")]),
        ("purchase_account_audit", [("2023-03-01", "2024-02-29")]),
        ("rolling_30_day_activity", [("2023-01-01", "2024-02-29")]),
        (
            "site_scorecard",
            [
                (start, "2024-02-29")
                for start in ("2020-01-01", "2022-03-01", "2023-03-01")
            ],
        ),
    ],
)
def test_query_prunes_partitions_to_required_months(warehouse, name, ranges):
    with settings(warehouse.spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(run_query(name, warehouse))
    assert (
        sorted(set(re.findall(r"PartitionFilters: .* >= ([\d-]+).* <= ([\d-]+)", plan)))
        == ranges
    )


def test_catalog_table_is_replayed_as_a_stream(warehouse, odd_dir):
    assert_matches_sql(
        run_query("stream_monthly_volume", warehouse),
        odd_dir,
        get_reference_sql("stream_monthly_volume"),
    )


def test_cli_runs_query_with_sources_config(warehouse, odd_dir, tmp_path):
    (tmp_path / "sources.json").write_text(
        json.dumps({t: asdict(warehouse.sources[t]) for t in EVENT_TIME})
    )
    cli_args = [
        "--sources",
        f"{tmp_path}/sources.json",
        "--run-date",
        "2024-03-15",
        "--out",
        f"{tmp_path}/out",
    ]
    assert main(["query", "site_scorecard", *cli_args]) == 0
    assert_matches_sql(
        Store(warehouse.spark, tmp_path / "out/result").read("site_scorecard"),
        odd_dir,
        SITE_SCORECARD,
    )
