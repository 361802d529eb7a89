import json
from dataclasses import asdict
from decimal import Decimal
from pathlib import Path

import pytest

from cardscope import Portfolio, ReportWindow, Slice, Source, Store
from cardscope.cli import main
from cardscope.jobs import queries
from cardscope.jobs.extracts import EXTRACT, RECORDS, extract_approved_purchases
from cardscope.jobs.refresh import (
    ROWS,
    RefreshRun,
    get_mart_store,
    read_published_marts,
    refresh,
)
from cardscope.jobs.report import publish_report
from cardscope.periods import DEFAULT_RUN_DATE
from cardscope.plans.marts import MARTS
from cardscope.plans.sql import FIRST_VS_REPEAT
from cardscope.quality.queries import mart_reconciliation
from cardscope.quality.reconciliation import ReconciliationError
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_input_df,
    parse_date,
    collect_rows,
)


@pytest.fixture
def portfolio(spark, example_dir):
    return Portfolio.in_folder(spark, example_dir)


@pytest.fixture(scope="module")
def mart_dir(spark, example_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("marts"))
    assert (
        main(
            [
                "refresh",
                "--data",
                example_dir,
                "--out",
                output_dir,
                "--run-date",
                "2024-03-15",
            ]
        )
        == 0
    )
    return output_dir


def collect_by_mart(status_df, column: str) -> dict:
    return dict(collect_rows(status_df.select("mart", column)))


def failed(status_df) -> set[str]:
    return {
        mart
        for mart, has_failed in collect_by_mart(status_df, "failed").items()
        if has_failed
    }


@pytest.mark.parametrize("mart", MARTS)
def test_published_mart_is_sorted_and_has_export_and_metadata(spark, mart_dir, mart):
    store = get_mart_store(spark, mart_dir, mart)
    keys = collect_rows(store.read(ROWS).select(*MARTS[mart].key))
    assert keys == sorted(
        keys, key=lambda key: [(value is not None, value) for value in key]
    )
    assert_same_rows(store.read(RECORDS), store.read(ROWS))
    assert store.properties["row_count"] == len(keys) > 0
    assert store.properties["arguments"]["window"] == {
        "start": "2023-03-01",
        "end": "2024-02-29",
    }
    assert store.properties["refreshed_at"]


def test_rerunning_completed_refresh_recomputes_all_marts(spark, portfolio, tmp_path):
    first_status_df = refresh(portfolio, DEFAULT_RUN_DATE, tmp_path)
    marts_before = read_published_marts(spark, tmp_path)
    second_status_df = refresh(portfolio, DEFAULT_RUN_DATE, tmp_path)
    assert collect_by_mart(second_status_df, "published_by_run") == dict.fromkeys(
        MARTS, 2
    )
    assert collect_by_mart(second_status_df, "row_count") == collect_by_mart(
        first_status_df, "row_count"
    )
    for mart, mart_df in read_published_marts(spark, tmp_path).items():
        assert_same_rows(mart_df, marts_before[mart])


def test_unreadable_source_empties_only_dependent_marts(spark, portfolio, tmp_path):
    refresh(portfolio, DEFAULT_RUN_DATE, tmp_path)
    marts_before = read_published_marts(spark, tmp_path)
    broken_portfolio = portfolio.with_sources(
        purchases=Source(str(tmp_path / "nowhere"))
    )
    status_df = refresh(broken_portfolio, DEFAULT_RUN_DATE, tmp_path)

    assert failed(status_df) == {"monthly_volume", "early_spend"}
    assert "nowhere" in collect_by_mart(status_df, "error")["early_spend"]
    for mart, mart_df in read_published_marts(spark, tmp_path).items():
        assert mart_df.schema == marts_before[mart].schema
        assert_same_rows(
            mart_df, [] if mart in failed(status_df) else marts_before[mart]
        )
    assert get_mart_store(spark, tmp_path, "early_spend").read(RECORDS).isEmpty()


def test_missing_column_fails_only_dependent_marts(portfolio, tmp_path):
    portfolio.purchases.drop("card_type").write.parquet(str(tmp_path / "purchases"))
    broken_portfolio = portfolio.with_sources(
        purchases=Source(str(tmp_path / "purchases"))
    )
    status_df = refresh(broken_portfolio, DEFAULT_RUN_DATE, tmp_path / "out")
    assert failed(status_df) == {"monthly_volume"}
    assert "card_type" in collect_by_mart(status_df, "error")["monthly_volume"]


def test_write_failure_is_isolated_and_sets_exit_code(spark, portfolio, tmp_path):
    # The customer ID is deliberately malformed; the error surfaces only when the rows are read.
    (tmp_path / "p.csv").write_text(
        "customer_id,site,product_id,created_at\nnobody,MLB,1,2023-05-01\n"
    )
    sources = portfolio.with_sources(
        proposals=Source(str(tmp_path / "p.csv"), "csv")
    ).sources
    (tmp_path / "s.json").write_text(
        json.dumps({table: asdict(source) for table, source in sources.items()})
    )
    cli_args = [
        "--sources",
        f"{tmp_path}/s.json",
        "--out",
        f"{tmp_path}/out",
        "--run-date",
        "2024-03-15",
    ]
    assert main(["refresh", *cli_args]) == 1
    assert failed(Store(spark, tmp_path / "out/status").read("status")) == {
        "first_vs_repeat",
        "adoption_rate",
    }


def test_restart_skips_published_marts_and_ignores_uncommitted_data(
    spark, portfolio, mart_dir, tmp_path
):
    interrupted_run = RefreshRun(portfolio, DEFAULT_RUN_DATE, tmp_path)
    interrupted_run.publish("monthly_issuance")
    volume_df = MARTS["monthly_volume"].build(portfolio, interrupted_run.settings)
    interrupted_run.stores["monthly_volume"].table(ROWS, like=volume_df).stage(
        volume_df
    )
    with pytest.raises(FileNotFoundError):
        get_mart_store(spark, tmp_path, "monthly_volume").read(ROWS)

    status_df = refresh(portfolio, DEFAULT_RUN_DATE, tmp_path)
    assert collect_by_mart(status_df, "published_by_run") == {
        **dict.fromkeys(MARTS, 2),
        "monthly_issuance": 1,
    }
    assert get_mart_store(spark, tmp_path, "monthly_issuance").version == 1
    for mart, mart_df in read_published_marts(spark, tmp_path).items():
        assert_same_rows(mart_df, get_mart_store(spark, mart_dir, mart).read(ROWS))


def test_restart_with_different_arguments_marks_all_marts_pending(
    portfolio, odd_dir, tmp_path
):
    RefreshRun(portfolio, DEFAULT_RUN_DATE, tmp_path).publish("monthly_issuance")
    other_portfolio = Portfolio.in_folder(portfolio.spark, odd_dir)
    assert RefreshRun(portfolio, parse_date("2024-03-16"), tmp_path).pending == list(
        MARTS
    )
    assert RefreshRun(other_portfolio, DEFAULT_RUN_DATE, tmp_path).pending == list(
        MARTS
    )


def test_report_reads_only_published_marts(spark, mart_dir, tmp_path):
    report_df = publish_report(spark, mart_dir, Slice(sites=("MLM",)), tmp_path)
    kpis = dict(
        collect_rows(report_df.filter("panel = 'kpis'").select("category", "value"))
    )
    assert (kpis["issued"], kpis["volume_usd"]) == (1, -2.5)
    assert_same_rows(Store(spark, tmp_path).read("report"), report_df)


def test_json_export_preserves_unicode_nulls_and_numbers(spark, odd_dir):
    export_df = queries.mart_json_export(spark, odd_dir)
    assert_matches_sql(export_df.drop("record"), odd_dir, FIRST_VS_REPEAT)
    rows = [row.asDict() for row in export_df.collect()]
    records = [row.pop("record") for row in rows]
    assert [json.loads(record) for record in records] == rows
    assert any("México" in record for record in records)


def test_extract_overwrites_only_target_month_partition(spark, portfolio, store):
    extract_approved_purchases(
        portfolio.purchases, ReportWindow.trailing(DEFAULT_RUN_DATE), store
    )
    table_before = store.table(EXTRACT)
    assert [Path(path).name for path in table_before.paths] == [
        "part=2023-03",
        "part=2023-04",
        "part=2024-02",
    ]

    corrected_df = create_input_df(
        spark, "purchases", "1,MLB,,purchase,approved,0.0001,2023-04-30 10:00"
    )
    extract_approved_purchases(
        corrected_df,
        ReportWindow(parse_date("2023-04-09"), parse_date("2023-04-09")),
        store,
    )
    table_after = store.table(EXTRACT)
    other_months = ["2023-03", "2024-02"]
    assert table_after.only(other_months).paths == table_before.only(other_months).paths
    assert collect_rows(table_after.only(["2023-04"]).read().select("amount_usd")) == [
        (Decimal("0.0001"),)
    ]


def test_reconciliation_error_reports_mismatched_counts(
    spark, example_dir, empty_dir, mart_dir
):
    assert mart_reconciliation(spark, example_dir, mart_dir=mart_dir).count() > 0
    with pytest.raises(
        ReconciliationError,
        match="accounts has 0 rows for monthly_issuance, which counts 7",
    ):
        mart_reconciliation(spark, empty_dir, mart_dir=mart_dir)


def test_cli_report_query_and_list_commands(
    spark, example_dir, mart_dir, tmp_path, capsys
):
    assert (
        main(
            [
                "report",
                "--marts",
                mart_dir,
                "--out",
                f"{tmp_path}/r",
                "--card-type",
                "virtual",
            ]
        )
        == 0
    )
    assert "148.0" in capsys.readouterr().out
    query_args = [
        "query",
        "kpi_totals",
        "--data",
        example_dir,
        "--run-date",
        "2024-03-15",
    ]
    assert main([*query_args, "--out", f"{tmp_path}/q"]) == 0
    assert collect_rows(Store(spark, tmp_path / "q/result").read("kpi_totals")) == [
        (8, 5, 3, 6, 175.01)
    ]
    assert main(["list"]) == 0
    assert "stream_purchase_bursts" in capsys.readouterr().out
