import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, to_date

from cardscope import Batch, Portfolio, ReportWindow, Source, Store
from cardscope.functions.numbers import cast_decimals_to_double
from cardscope.incremental import job as job_module
from cardscope.incremental import merging, sql
from cardscope.incremental.current_rows import (
    CurrentAccounts,
    CurrentOperations,
    FirstSeenHistory,
)
from cardscope.incremental.marts import MART, EarlySpendMart, VolumeMart
from cardscope.incremental.queries import LOAD_CUTOFFS, volume_incremental
from cardscope.operators.sql import FIRST_SEEN, for_window
from cardscope.plans.sql import EARLY_SPEND, MONTHLY_VOLUME
from cardscope.sources.validation import QUARANTINE
from cardscope.storage.folders import Folder
from tests.odd_tables import odd_tables
from tests.support import (
    WINDOW,
    assert_matches_sql,
    assert_same_rows,
    at,
    create_input_df,
    create_df,
    parse_date,
    get_query_plan,
    collect_rows,
    settings,
    write_tables,
)

JOBS = {
    "operations": (CurrentOperations, ["purchase_changes"], sql.PURCHASE_CHANGES_MERGE),
    "accounts": (CurrentAccounts, ["accounts"], sql.ACCOUNTS_UPSERT),
    "first seen": (
        FirstSeenHistory,
        ["proposals"],
        f"SELECT * EXCLUDE (first_at) FROM ({FIRST_SEEN})",
    ),
    "volume": (lambda store: VolumeMart(store, WINDOW), ["purchases"], MONTHLY_VOLUME),
    "early spend": (
        lambda store: EarlySpendMart(store, WINDOW),
        ["accounts", "purchases"],
        f"SELECT * EXCLUDE (product_name) FROM ({EARLY_SPEND})",
    ),
}


def stop(*_):
    raise KeyboardInterrupt


@pytest.mark.parametrize("name", JOBS)
def test_batches_match_full_recompute_after_interruption_and_redelivery(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    make_job, table_names, expected_sql = JOBS[name]
    input_dfs = list(
        map(Portfolio.in_folder(spark, odd_dir).read_with_load_time, table_names)
    )
    monkeypatch.setattr(merging, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(job_module, "COMPACT_EVERY", 2)

    def apply_batch(bucket: int):
        job = make_job(Store(spark, tmp_path))
        job.apply(
            Batch(f"part {bucket}"),
            *[df.filter(pmod(F.hash("*"), lit(2)) == bucket) for df in input_dfs],
        )
        return job

    apply_batch(1)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "create_text", stop)
        apply_batch(0)
    apply_batch(0)
    assert_matches_sql(
        cast_decimals_to_double(apply_batch(1).current()), odd_dir, expected_sql
    )


@pytest.mark.parametrize("broadcast_keys", [0, 4, 100])
def test_filter_new_rows_is_independent_of_broadcast_threshold(
    spark, store, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(merging, "BROADCAST_KEYS", broadcast_keys)
    schema = "id long, a string, b string"
    stored_rows = [(1, "x", None), (None, "x", "y"), (2, "x", "y"), (99, "x", "y")]
    with store.update() as update:
        table = update.append("rows", create_df(spark, schema, stored_rows))
    # Hashing skips nulls, so the first new row has a hash collision with a stored row.
    new_rows = [(1, None, "x"), (None, None, None), (3, "x", "y")]
    incoming_df = create_df(spark, schema, stored_rows[:3] + new_rows)
    assert_same_rows(
        merging.filter_new_rows(incoming_df, table, incoming_df.columns), new_rows
    )


def test_sparse_batch_keys_are_pushed_down_as_separate_ranges(spark, store):
    stored = store.publish("log", spark.range(100_000))
    batch_keys = [(7,), (50_000,), *((key,) for key in range(99_990, 100_000))]
    candidates_df = merging.BatchKeys(
        create_df(spark, "id long", [*batch_keys, (None,)]), ["id"]
    ).candidates(stored)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_ranges = re.findall(
            r"GreaterThanOrEqual\(id,(\d+)\),LessThanOrEqual\(id,(\d+)\)",
            get_query_plan(candidates_df),
        )
    assert pushed_ranges == [("7", "7"), ("50000", "50000"), ("99990", "99999")]
    assert_same_rows(candidates_df, batch_keys)


def test_rerun_merges_only_new_loads(spark, odd_dir, tmp_path):
    initial_rows = [
        row
        for row in odd_tables()["purchases"]
        if str(row["loaded_at"] or "") < "2024-04-01 01"
    ]
    volume_incremental(
        spark,
        write_tables(tmp_path, {"purchases": initial_rows}),
        out_dir=tmp_path / "out",
    )
    for cutoffs in (LOAD_CUTOFFS, [parse_date("2024-02-01")]):
        result_df = volume_incremental(
            spark, odd_dir, out_dir=tmp_path / "out", cuts=cutoffs
        )
        assert_matches_sql(result_df, odd_dir, sql.VOLUME_INCREMENTAL)
    assert Store(spark, tmp_path / "out").version == 4


@pytest.mark.parametrize("name", JOBS)
def test_null_and_far_future_load_times_do_not_drop_rows(spark, tmp_path, name):
    make_job, table_names, expected_sql = JOBS[name]

    def write_loads(num_loads: int) -> str:
        """Write the first loads of a growing source, each with null and far-future load times and some duplicates."""
        tables = {table_name: [] for table_name in table_names}
        for table_name, rows in tables.items():
            for load_index, load_date in enumerate(
                ("2024-02-01", "2024-03-02")[:num_loads]
            ):
                load_times = [at(load_date), None, at("2099-12-31")]
                load_rows = (
                    odd_tables()[table_name][:300]
                    + odd_tables()[table_name][load_index::2]
                )
                rows += [
                    row | {"loaded_at": load_times[i % 3]}
                    for i, row in enumerate(load_rows)
                ]
        return write_tables(tmp_path / str(num_loads), tables)

    job = make_job(Store(spark, tmp_path / "out"))
    job.follow_loads(
        Portfolio.in_folder(spark, write_loads(1)),
        before=parse_date("2024-03-01"),
        and_later=True,
    )
    job.follow_loads(
        Portfolio.in_folder(spark, all_loads_dir := write_loads(2)),
        before=parse_date("2024-04-01"),
    )
    assert_matches_sql(
        cast_decimals_to_double(job.current()), all_loads_dir, expected_sql
    )


def test_processed_loads_are_pruned_from_every_scan(
    spark, store, tmp_path, monkeypatch
):
    csv_lines = [
        f"1,,,purchase,approved,1,2023-05-01,{load_date}"
        for load_date in ("", "2024-01-05", "2024-02-05")
    ]
    purchases_df = create_input_df(spark, "purchases", "\n".join(csv_lines))
    purchases_df.withColumn("load", to_date("loaded_at")).write.partitionBy(
        "load"
    ).parquet(f"{tmp_path}/in")
    portfolio = Portfolio(
        spark, {"purchases": Source(f"{tmp_path}/in", load_partition="load")}
    )
    job = VolumeMart(store, WINDOW)
    job.follow_loads(portfolio, before=parse_date("2024-02-01"))

    plans, original_relevant = [], VolumeMart.relevant
    monkeypatch.setattr(
        VolumeMart,
        "relevant",
        lambda self, df: plans.append(get_query_plan(df))
        or original_relevant(self, df),
    )
    for file in (tmp_path / "in/load=2024-01-05").glob("*.parquet"):
        file.write_text("corrupted on purpose, so that reading it again would fail")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        job.follow_loads(portfolio, before=parse_date("2024-02-03"), and_later=True)
    assert plans and all(
        re.search(r"PushedFilters: .*GreaterThanOrEqual\(loaded_at,2024-02-0", plan)
        for plan in plans
    )
    assert collect_rows(job.current().select("transactions")) == [(3,)]


@pytest.mark.parametrize(
    ("kind", "name"), [(VolumeMart, "volume"), (EarlySpendMart, "early spend")]
)
def test_report_window_advances_without_a_backfill(spark, odd_dir, store, kind, name):
    portfolio = Portfolio.in_folder(spark, odd_dir)
    kind(store, WINDOW).follow_loads(portfolio, before=parse_date("2024-03-15"))
    next_job = kind(store, ReportWindow.trailing(parse_date("2024-04-15")))
    next_job.follow_loads(portfolio)
    assert_matches_sql(
        cast_decimals_to_double(next_job.current()),
        odd_dir,
        for_window(JOBS[name][2], "2023-04-01", "2024-03-31"),
    )


def test_rejects_window_before_stored_history_and_loads_without_a_watermark(
    spark, store
):
    empty_df = create_input_df(spark, "purchases", [])
    VolumeMart(store, WINDOW).apply(Batch("first"), empty_df)
    with pytest.raises(ValueError, match="2023-03-01"):
        VolumeMart(store, WINDOW.widened(before=28)).apply(Batch("second"), empty_df)
    with pytest.raises(ValueError, match="which loads"):
        VolumeMart(store, WINDOW).apply_new_loads(empty_df)


def test_small_upsert_keeps_base_files_and_large_upsert_triggers_compaction(
    spark, store, monkeypatch
):
    def upsert_batch(name: str, step: int) -> None:
        value_exprs = [
            "id AS account_id",
            "md5(string(id)) AS site",
            f"{len(name)}L AS product_id",
        ]
        timestamp_exprs = [
            f"timestamp_ntz'2024-01-0{len(name)}' AS {column}"
            for column in ("created_at", "loaded_at")
        ]
        job.apply(
            Batch(name),
            spark.range(0, 40_000, step).selectExpr(*value_exprs, *timestamp_exprs),
        )

    monkeypatch.setattr(merging, "FOLD_BYTES", 0)
    job = CurrentAccounts(store)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        upsert_batch("a", step=1)
    base_files = set(store.table(job.TABLE).pieces)
    upsert_batch("bb", step=200)
    assert len(base_files) == 8 and base_files < set(store.table(job.TABLE).pieces)
    assert_same_rows(
        job.current().groupBy("product_id", "source_rows").count(),
        [(1, 1, 39_800), (2, 2, 200)],
    )

    upsert_batch("ccc", step=2)
    assert store.read(job.TABLE).count() == 40_000
    expected_counts = [(1, 1, 20_000), (3, 2, 19_800), (3, 3, 200)]
    assert_same_rows(
        job.current().groupBy("product_id", "source_rows").count(), expected_counts
    )


def test_only_a_newer_change_restores_a_deleted_operation(spark, store):
    job = CurrentOperations(store)
    job.apply(
        Batch("deletes"),
        create_input_df(spark, "purchase_changes", "5,1,delete\n6,2,delete"),
    )
    job.apply(
        Batch("updates"),
        create_input_df(spark, "purchase_changes", "4,1,update,10\n7,2,update,20"),
    )
    assert collect_rows(job.current().select("op_id", "change_id", "account_id")) == [
        (2, 7, 20)
    ]


def test_upsert_keeps_existing_files_and_quarantines_null_keys(spark, store):
    job = CurrentAccounts(store)
    job.apply(
        Batch("first"),
        create_input_df(spark, "accounts", "1,MLA,8,,2024-01-01\n,MLA,8"),
    )
    base_files = set(store.table(job.TABLE).pieces)
    job.apply(
        Batch("second"),
        create_input_df(spark, "accounts", "2,MLB,1,,2024-01-02\n3,MLB,1,,2024-01-02"),
    )
    job.apply(
        Batch("third"), create_input_df(spark, "accounts", "2,,5,,2024-01-03\n,MLB,1")
    )

    assert base_files < set(store.table(job.TABLE).pieces)
    current_df = job.current().select("account_id", "site", "product_id", "source_rows")
    assert_same_rows(current_df, [(1, "MLA", 8, 1), (2, None, 5, 2), (3, "MLB", 1, 1)])
    assert_same_rows(store.read(QUARANTINE).select("site"), [("MLA",), ("MLB",)])


def test_repeat_proposals_do_not_rewrite_history_files(spark, store):
    job = FirstSeenHistory(store)
    job.apply(
        Batch("first"),
        create_input_df(spark, "proposals", "1,MLB,1,2023-05-10\n,,1,2023-05-10"),
    )
    base_df = job.current()
    base_files = set(store.table(job.TABLE).pieces)
    job.apply(
        Batch("repeats"),
        create_input_df(spark, "proposals", "1,MLB,1,2023-08-01\n,,1,2023-05-01"),
    )
    assert base_files <= set(store.table(job.TABLE).pieces)

    job.apply(
        Batch("late"),
        create_input_df(spark, "proposals", ",,1,2021-01-31\n1,MLB,1,2019-12-31"),
    )
    assert_same_rows(
        job.changes_since(base_df).select("customer_id", "first_month", "change"),
        [
            (1, parse_date("2023-05-01"), "unchanged"),
            (None, parse_date("2021-01-01"), "moved_earlier"),
        ],
    )


def test_volume_is_rounded_after_summing_and_other_partitions_are_not_rewritten(
    spark, store
):
    job = VolumeMart(store, WINDOW)
    purchase_prefix = "1,MLB,virtual,purchase,approved,0.004"
    job.apply(
        Batch("first"),
        create_input_df(
            spark,
            "purchases",
            f"{purchase_prefix},2023-05-01\n{purchase_prefix},2023-06-01",
        ),
    )
    june_paths = store.table(MART).only(["2023-06"]).paths
    job.apply(
        Batch("late"),
        create_input_df(spark, "purchases", f"{purchase_prefix},2023-05-02"),
    )

    assert store.table(MART).only(["2023-06"]).paths == june_paths
    assert_same_rows(
        job.current().select("month", "volume_usd"),
        [("2023-05", Decimal("0.01")), ("2023-06", 0)],
    )


def test_late_arriving_account_joins_stored_purchases_dated_two_months_later(
    spark, store
):
    job = EarlySpendMart(store, WINDOW)
    empty_accounts_df = create_input_df(spark, "accounts", [])
    day_30_purchase_df = create_input_df(
        spark, "purchases", "1,MLB,,purchase,approved,10,2024-03-01"
    )
    job.apply(
        Batch("purchase"),
        create_input_df(spark, "accounts", "2,MLB,1,2023-12-31"),
        day_30_purchase_df,
    )
    december_paths = store.table(MART).paths
    job.apply(
        Batch("account"),
        create_input_df(spark, "accounts", "1,MLB,1,2024-01-31"),
        day_30_purchase_df.limit(0),
    )
    job.apply(Batch("another purchase"), empty_accounts_df, day_30_purchase_df)

    assert store.table(MART).only(["2023-12"]).paths == december_paths
    assert_same_rows(
        job.current(), [("2023-12", "MLB", 1, 1, 0), ("2024-01", "MLB", 1, 1, 20)]
    )
