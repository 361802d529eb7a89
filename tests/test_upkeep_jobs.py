"""Tests for jobs that maintain multiple tables in one store: rolling marts, merged feeds, snapshots and erasure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardscope import Batch, Portfolio, Store
from cardscope.cli import main
from cardscope.incremental.queries import account_month_snapshots
from cardscope.incremental.snapshots import SNAPSHOTS
from cardscope.jobs import feeds, queries
from cardscope.jobs.erasure import PROPOSALS, RECORD, ErasableProposalStore
from cardscope.jobs.refresh import FailedMartError
from cardscope.jobs.rolling import LiveReport
from cardscope.operators.sql import for_window
from cardscope.plans.marts import MARTS, MartSettings
from cardscope.plans.sql import full_report
from cardscope.sources.validation import QUARANTINE
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_input_df,
    parse_date,
    write_tables,
)
from tests.worked_example import TABLES


def test_nightly_update_advances_window_and_is_idempotent(spark, example_dir, tmp_path):
    for run_date in ("2024-03-15", "2024-04-15", "2024-04-15", "2024-03-15"):
        assert (
            main(
                [
                    "update",
                    "--data",
                    example_dir,
                    "--out",
                    str(tmp_path),
                    "--run-date",
                    run_date,
                ]
            )
            == 0
        )
    store = Store(spark, tmp_path)
    april_settings = MartSettings.for_run(parse_date("2024-04-15"))
    assert (store.version, store.properties["window"]) == (
        2,
        "2023-04-01 to 2024-03-31",
    )
    for name, mart in MARTS.items():
        assert_same_rows(
            store.read(name),
            mart.build(Portfolio.in_folder(spark, example_dir), april_settings),
        )


def test_report_window_advances_monotonically_without_new_batches(
    spark, example_dir, store
):
    run_dates = [parse_date("2024-03-15")]
    job = LiveReport(store, lambda: run_dates[-1])
    job.apply(
        Batch("all"), *map(Portfolio.in_folder(spark, example_dir).read, job.INPUTS)
    )
    for run_date in ("2024-03-31", "2024-04-01", "2024-03-20"):
        run_dates.append(parse_date(run_date))
        job.roll()
    assert store.version == 2
    assert_matches_sql(job.as_published_on(run_dates[0]), example_dir, full_report())
    assert_matches_sql(
        job.current(),
        example_dir,
        for_window(full_report(), "2023-04-01", "2024-03-31"),
    )


def test_report_fails_when_upstream_mart_fails(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", TABLES)
    Path(data_dir, "purchases.parquet").write_text("corrupted on purpose for this test")
    with pytest.raises(FailedMartError, match="monthly_volume"):
        queries.dashboard_report(spark, data_dir, out_dir=tmp_path / "marts")
    assert (
        main(["report", "--marts", f"{tmp_path}/marts", "--out", f"{tmp_path}/report"])
        == 1
    )
    assert not (tmp_path / "report").exists()


@pytest.fixture
def with_feeds(spark, tmp_path) -> Portfolio:
    # Synthetic feed records; the second message and second line are intentionally malformed.
    messages = [{"message_id": 1, "payload": '{"customer_id": 7}'}] * 3 + [
        {"message_id": 2, "payload": "{"}
    ] * 2
    lines = [
        {"line_id": line_id, "raw_line": text}
        for line_id, text in enumerate(["7||||||", "7|", "7||||||"])
    ]
    changes = "1,1,insert,7\n2,1,update,7\n2,1,update,7\n3,2,insert,8\n4,2,delete"
    tables = {
        "proposal_feed": messages,
        "purchase_export": lines,
        "purchase_changes": changes,
    }
    return Portfolio.in_folder(
        spark,
        write_tables(
            tmp_path / "data", {"proposals": "7\n7", "purchases": "7", **tables}
        ),
    )


def test_merge_feeds_reconciles_row_counts_and_is_idempotent(with_feeds, store):
    feeds.merge_feeds(with_feeds, store)
    merged = feeds.merge_feeds(with_feeds, store)
    assert (merged.proposals.count(), merged.purchases.count()) == (3, 4)
    assert_same_rows(
        store.read(QUARANTINE),
        [("proposal_feed", 2, "{", "malformed"), ("purchase_export", 1, "7|", "shape")],
    )
    expected = {
        "proposals": {"received": 2, "kept": 2},
        "purchases": {"received": 1, "kept": 1},
        "proposal_feed": {"received": 5, "kept": 1, "rejected": 1, "redelivered": 3},
        "purchase_export": {"received": 3, "kept": 2, "rejected": 1},
        "purchase_changes": {
            "received": 5,
            "kept": 1,
            "redelivered": 1,
            "superseded": 2,
            "deleted": 1,
        },
    }
    assert_same_rows(
        store.read(feeds.RECONCILIATION_TABLE),
        [(src, *kv) for src, counts in expected.items() for kv in counts.items()],
    )


def test_row_count_mismatch_prevents_publishing_feeds(with_feeds, store, monkeypatch):
    original_parse_lines = feeds.parse_lines
    monkeypatch.setattr(
        feeds,
        "parse_lines",
        lambda lines: original_parse_lines(lines).filter("line_id > 0"),
    )
    with pytest.raises(feeds.RowCountMismatchError, match="'purchase_export': 1"):
        feeds.merge_feeds(with_feeds, store)
    assert store.version == 0


def test_closed_month_snapshots_are_not_rewritten_by_later_loads(spark, tmp_path):
    out_dir = tmp_path / "out"
    account_month_snapshots(
        spark,
        write_tables(tmp_path / "a", {"accounts": "1,MLB,1,2024-02-01"}),
        out_dir=out_dir,
    )
    february_paths = Store(spark, out_dir).table(SNAPSHOTS).paths
    restated_dir = write_tables(
        tmp_path / "b", {"accounts": "1,MLB,1,2024-02-01\n1,MLB,5,2024-02-02"}
    )
    result = account_month_snapshots(
        spark, restated_dir, parse_date("2024-04-15"), out_dir
    )
    assert_same_rows(
        result.select("month", "product_id"), [("2024-02", 1), ("2024-03", 5)]
    )
    assert (
        Store(spark, out_dir).table(SNAPSHOTS).only(["2024-02"]).paths == february_paths
    )


OFFERS = """
    1,MLB,1,2022-03-14 23:59:59  # expired, with a repeated and an undated row
    1,MLB,1,2022-03-14 23:59:59
    1,,1,
    2,MLB,1,2022-03-01           # has a later offer elsewhere
    2,MLM,2,2022-03-15
    3,MLB,1,2022-03-01           # holds a card
    4,,1,                        # only undated
    ,MLB,1,2022-03-01
"""


def test_erasure_removes_rows_from_disk_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", {"proposals": OFFERS, "account_holders": ",3,\n9,,"}
    )
    out_dir = tmp_path / "out"
    for _ in range(2):
        summary = queries.expired_prospect_erasure(spark, data_dir, out_dir=out_dir)
        assert_same_rows(
            summary,
            [
                ("2022-03", "MLB", 2, 3, 1),
                ("2022-03", "MLM", 0, 1, 0),
                (None, None, 1, 1, 1),
            ],
        )
    ids_per_file = [
        pq.read_table(file)["customer_id"].to_pylist()
        for file in (out_dir / PROPOSALS).rglob("*.parquet")
    ]
    assert sorted(sum(ids_per_file, []), key=str) == [2, 2, 3, 4, None]
    assert "customer_id" not in Store(spark, out_dir).read(RECORD).columns
    assert Portfolio.in_folder(spark, data_dir).proposals.count() == 8


def test_erasure_reports_files_from_previous_run_without_deleting_them(spark, store):
    ErasableProposalStore(store).fill(create_input_df(spark, "proposals", OFFERS))
    previous_paths = store.table(PROPOSALS).paths
    proposal_store = ErasableProposalStore(store)
    proposal_store.erase(
        create_input_df(spark, "account_holders", []), parse_date("2022-03-15")
    )
    assert (
        proposal_store.leftovers() == previous_paths
        and Path(previous_paths[0]).exists()
    )
    assert store.read(PROPOSALS).count() == 4
