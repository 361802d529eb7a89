import json
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

from cardscope import Batch, Portfolio, ReportWindow, Source, Store
from cardscope.cli import main
from cardscope.functions.numbers import cast_decimals_to_double
from cardscope.incremental import merging
from cardscope.operators.sql import for_window
from cardscope.sources.readers import read_stream
from cardscope.sources.schemas import SCHEMAS
from cardscope.sources.validation import QUARANTINE
from cardscope.storage.store import Update
from cardscope.streaming import queries, sql
from cardscope.streaming.aggregates import ApprovalMonitor, LiveVolume
from cardscope.streaming.bursts import PurchaseBursts
from cardscope.streaming.ingest import DistinctOperations, ProposalIngest
from cardscope.streaming.marts import (
    LiveAccountSpend,
    LiveAdoption,
    LiveFirstVsRepeat,
    VolumeFromChanges,
)
from cardscope.streaming.replay import REPLAY_BATCHES, replay
from cardscope.streaming.runner import run_available_now
from tests.odd_tables import odd_tables
from tests.support import (
    WINDOW,
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    create_input_df,
    parse_date,
    collect_rows,
    settings,
    write_tables,
)

JOBS = [
    (ProposalIngest, [], sql.STREAM_PROPOSAL_INGEST),
    (DistinctOperations, [], sql.STREAM_PURCHASE_DEDUP),
    (PurchaseBursts, [], sql.STREAM_PURCHASE_BURSTS),
    (LiveVolume, [WINDOW.start], sql.STREAM_MONTHLY_VOLUME),
    (ApprovalMonitor, [WINDOW], sql.STREAM_APPROVAL_WINDOWS),
    (LiveFirstVsRepeat, [WINDOW], sql.STREAM_FIRST_VS_REPEAT),
    (LiveAdoption, [WINDOW], sql.STREAM_ADOPTION_RATE),
    (LiveAccountSpend, [WINDOW], sql.STREAM_EARLY_SPEND),
    (VolumeFromChanges, [WINDOW], sql.STREAM_VOLUME_FROM_CHANGES),
]


@pytest.mark.parametrize(
    ("kind", "options", "expected"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_stream_processes_rows_exactly_once_across_restart(
    spark, odd_dir, tmp_path, kind, options, expected
):
    """Recover from a failure after a batch is published but before Spark commits it to the checkpoint."""

    def write_input_split(split_index: int) -> None:
        for table in kind.INPUTS:
            (tmp_path / table).mkdir(exist_ok=True)
            arrow_table = create_arrow_table(table, odd_tables()[table][split_index::2])
            pq.write_table(arrow_table, tmp_path / table / f"{split_index}.parquet")

    def run_job(job_class):
        streams = [
            read_stream(spark, Source(str(tmp_path / t)), SCHEMAS[t])
            for t in kind.INPUTS
        ]
        return run_available_now(
            job_class(Store(spark, tmp_path / "out"), *options), *streams
        )

    class FailingJob(kind):
        def apply_relevant(self, batch, rows):
            super().apply_relevant(batch, rows)
            raise RuntimeError("stopped")

    write_input_split(0)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_job(FailingJob)
    write_input_split(1)
    assert_matches_sql(cast_decimals_to_double(run_job(kind)), odd_dir, expected)
    if options == [WINDOW]:
        april_job = kind(
            Store(spark, tmp_path / "out"),
            ReportWindow.trailing(parse_date("2024-04-15")),
        )
        april_job.check_settings()
        assert_matches_sql(
            cast_decimals_to_double(april_job.current()),
            odd_dir,
            for_window(expected, "2023-04-01", "2024-03-31"),
        )


def test_cli_streams_from_json_directory(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    source = {
        "location": f"{tmp_path}/landing",
        "format": "json",
        "columns": {"amount_usd": "usd"},
    }
    (tmp_path / "sources.json").write_text(json.dumps({"purchases": source}))
    command = [
        "stream",
        "monthly_volume",
        "--sources",
        f"{tmp_path}/sources.json",
        "--run-date",
        "2024-03-15",
    ]
    for amount in (1.5, 2):
        purchase = {
            "op_type": "purchase",
            "status": "approved",
            "usd": amount,
            "op_at": "2024-03-31T22:00:00-03:00",
        }
        (tmp_path / f"landing/{amount}.json").write_text(json.dumps(purchase))
        assert main([*command, "--out", f"{tmp_path}/out"]) == 0
    mart = Store(spark, tmp_path / "out").read(LiveVolume.TABLE)
    assert collect_rows(mart) == [
        ("2024-04", None, None, 3.5, 2, at("2024-04-01 01:00"))
    ]


def test_stream_restart_fails_without_checkpoint(spark, store, tmp_path):
    job = DistinctOperations(store)
    job.apply(Batch("stream", 0), create_input_df(spark, "purchases", []))
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        run_available_now(
            job, read_stream(spark, Source(str(tmp_path)), SCHEMAS["purchases"])
        )


def test_replay_uses_multiple_batches_and_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        result = queries.stream_monthly_volume(spark, odd_dir, out_dir=tmp_path)
        assert_matches_sql(result, odd_dir, sql.STREAM_MONTHLY_VOLUME)
        assert Store(spark, tmp_path).version == REPLAY_BATCHES


def test_small_state_uses_few_partitions_without_changing_session_conf(
    spark, odd_dir, tmp_path, monkeypatch
):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "500"}
    ), monkeypatch.context() as patch:
        patch.setattr(
            spark.conf,
            "set",
            lambda *_: pytest.fail("the caller's session was changed"),
        )
        result = queries.stream_approval_windows(spark, odd_dir, out_dir=tmp_path)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    assert (
        len(result.inputFiles()) <= 4
        and len(list((tmp_path / "stream/state/0").glob("[0-9]*"))) == 4
    )


def test_multi_file_table_is_replayed_without_copying(spark, odd_dir, tmp_path):
    purchases = Portfolio.in_folder(spark, odd_dir).read_with_load_time("purchases")
    purchases.repartition(6).write.parquet(f"{tmp_path}/purchases.parquet")
    result = queries.stream_monthly_volume(
        spark, str(tmp_path), out_dir=tmp_path / "out"
    )
    assert_matches_sql(result, odd_dir, sql.STREAM_MONTHLY_VOLUME)
    assert not (tmp_path / "out/replay").exists()


@pytest.mark.parametrize("files", [1, 2, 3, 30])
def test_source_types_are_cast_regardless_of_file_count(spark, tmp_path, files):
    """The source has double amounts, int32 IDs, string timestamps and no load time column."""
    base_row = {
        "site": "MLB",
        "card_type": "chip",
        "op_type": "purchase",
        "status": "approved",
        "op_at": "2023-05-01 10:00:00",
    }
    arrow_table = pa.Table.from_pylist(
        [{**base_row, "amount_usd": 1.5}] * 30
    ).append_column("account_id", pa.array(range(30), pa.int32()))
    (tmp_path / "purchases.parquet").mkdir()
    for file_index in range(files):
        pq.write_table(
            arrow_table[file_index::files],
            tmp_path / f"purchases.parquet/{file_index}.parquet",
        )
    result = queries.stream_monthly_volume(
        spark, str(tmp_path), out_dir=tmp_path / "out"
    )
    assert collect_rows(result) == [
        ("2023-05", "MLB", "chip", 45, 30, at("2023-05-01 10:00"))
    ]
    assert Store(spark, tmp_path / "out").version >= REPLAY_BATCHES


def test_replay_limits_batch_size(spark, tmp_path):
    (tmp_path / "purchases.parquet").mkdir()
    for index in range(12):
        pq.write_table(
            create_arrow_table("purchases", "1"),
            file := tmp_path / f"purchases.parquet/{index}.parquet",
        )
    stream = replay(
        Portfolio.in_folder(spark, tmp_path),
        "purchases",
        tmp_path,
        2 * file.stat().st_size,
    )
    sizes = []
    writer = stream.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    writer.foreachBatch(
        lambda batch_df, _: sizes.append(batch_df.count())
    ).start().awaitTermination()
    assert sizes == [2] * 6


@pytest.mark.parametrize(
    "case", [JOBS[5], JOBS[6], JOBS[8]], ids=lambda case: case[0].__name__
)
def test_log_compaction_drops_superseded_entries_and_preserves_mart(
    spark, odd_dir, store, monkeypatch, case
):
    monkeypatch.setattr(merging, "FOLD_BYTES", 0)
    monkeypatch.setattr(merging, "FOLD_SHARE", 0)
    job_class, options, expected_sql = case
    job = job_class(store, *options)
    input_dfs = list(map(Portfolio.in_folder(spark, odd_dir).read, job_class.INPUTS))
    for batch_id in range(3):
        job.apply(
            Batch("test", batch_id),
            *[df.filter(pmod(F.hash("*"), lit(3)) == batch_id) for df in input_dfs],
        )
    assert_matches_sql(cast_decimals_to_double(job.current()), odd_dir, expected_sql)
    [log_df] = [store.read(name) for name in store.table_names if name != job.TABLE]
    key_columns = [
        column
        for column in log_df.columns
        if column in ("op_id", "customer_id", "site")
    ]
    assert (
        log_df.drop("product_id", "proposals").distinct().count()
        == log_df.select(key_columns).distinct().count()
    )


def test_multi_day_bursts_are_merged_regardless_of_arrival_order(store, tmp_path):
    rng = random.Random(3)
    start = at("2023-05-29 22:00")
    offsets = [*range(0, 4000, 5), *(rng.randrange(4020, 9000) for _ in range(500))]
    late_offsets = [rng.randrange(9000) for _ in range(200)]
    attempt = {
        "account_id": 1,
        "op_type": "purchase",
        "status": "approved",
        "amount_usd": 1,
    }
    rows = [
        attempt | {"op_at": start + timedelta(minutes=m)}
        for m in rng.sample(offsets, len(offsets)) + late_offsets
    ]
    job = PurchaseBursts(store)
    run_batches(
        job, "purchases", rows[:700], rows[700:1300], rows[1300:1400], rows[1400:]
    )
    assert_matches_sql(
        cast_decimals_to_double(job.current()),
        write_tables(tmp_path, {"purchases": rows}),
        sql.STREAM_PURCHASE_BURSTS,
    )


def test_bursts_of_skewed_account_are_merged_in_parallel(spark, store, monkeypatch):
    task_counts, original_replace = [], Update.replace

    def replace_and_count_tasks(txn, stale_table, df, *args):
        if stale_table.name == PurchaseBursts.BURSTS:
            task_counts.append(len(set(collect_rows(df.select(spark_partition_id())))))
        return original_replace(txn, stale_table, df, *args)

    monkeypatch.setattr(Update, "replace", replace_and_count_tasks)
    daily_bursts = "\n".join(
        f"1,,,purchase,,,2023-05-{day:02} 12:00"
        for day in range(1, 32)
        for _ in range(3)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        run_batches(PurchaseBursts(store), "purchases", daily_bursts, daily_bursts)
    assert len(task_counts) == 2 and min(task_counts) >= 6


def run_batches(job, table: str, *batches: str) -> list[list[tuple]]:
    """Apply the batches in order and return the job's output rows after each one."""
    results = []
    for batch_id, rows in enumerate(batches):
        job.apply(
            Batch("test", batch_id), create_input_df(job.store.spark, table, rows)
        )
        results.append(collect_rows(job.current()))
    return results


def test_late_arriving_proposal_reclassifies_first_proposals_as_repeats(store):
    after_june, after_may, after_pre_window, after_second_june = run_batches(
        LiveFirstVsRepeat(store, WINDOW),
        "proposals",
        "1,MLB,1,2023-06-01\n1,MLB,1,2023-06-02",
        "1,MLB,5,2023-05-31",
        "1,MLB,1,2020-01-01",
        "1,MLB,1,2023-06-03\n1,MLB,1,2021-01-01",
    )
    assert_same_rows(after_june, [("2023-06", "MLB", 1, 2, 2, 0)])
    assert_same_rows(
        after_may, [("2023-06", "MLB", 1, 2, 0, 2), ("2023-05", "MLB", 5, 1, 1, 0)]
    )
    assert_same_rows(
        after_pre_window,
        [("2023-06", "MLB", 1, 2, 0, 2), ("2023-05", "MLB", 5, 1, 0, 1)],
    )
    assert_same_rows(
        after_second_june,
        [("2023-06", "MLB", 1, 3, 0, 3), ("2023-05", "MLB", 5, 1, 0, 1)],
    )


def test_group_is_removed_when_its_only_new_customer_is_reclassified(spark, store):
    job = LiveAdoption(store, WINDOW)
    empty_accounts = create_input_df(spark, "accounts", [])
    job.apply(
        Batch("new"),
        create_input_df(spark, "proposals", ",MLB,1,2023-06-01"),
        empty_accounts,
    )
    assert collect_rows(job.current()) == [("2023-06", "MLB", 0, 1, 0)]
    job.apply(
        Batch("old"),
        create_input_df(spark, "proposals", ",MLB,1,2022-06-01"),
        empty_accounts,
    )
    assert collect_rows(job.current()) == []


def test_cdc_events_retract_amounts_and_remove_empty_groups(store):
    update_fields = "1,update,9,MLB,virtual,purchase,approved"
    results = run_batches(
        VolumeFromChanges(store, WINDOW),
        "purchase_changes",
        f"2,{update_fields},5,2023-06-01",
        f"3,{update_fields},,2023-07-01\n1,{update_fields},8,2023-08-01",
        f"4,1,delete\n2,{update_fields},5,2023-06-01",
    )
    assert results == [
        [("2023-06", "MLB", "virtual", 5, 1)],
        [("2023-07", "MLB", "virtual", None, 1)],
        [],
    ]


def test_late_attempt_merges_sessions_across_month_boundary(store):
    def build_attempts(*timestamps: str) -> str:
        return "\n".join(
            f"1,MLB,,purchase,approved,1,{timestamp}" for timestamp in timestamps
        )

    before_merge, after_merge = run_batches(
        PurchaseBursts(store),
        "purchases",
        build_attempts(
            *["2023-05-31 23:39"] * 3,
            "2023-05-31 23:59",
            "2023-06-01 00:09",
            "2023-06-01 00:19:00.000001",
        ),
        build_attempts("2023-05-31 23:49"),
    )
    assert before_merge == [
        (1, at("2023-05-31 23:39"), at("2023-05-31 23:39"), 3, 3, 3)
    ]
    assert after_merge == [(1, at("2023-05-31 23:39"), at("2023-06-01 00:09"), 6, 6, 6)]


def test_rejected_message_is_quarantined_once_with_its_payload(store):
    # The payload is intentionally truncated.
    messages = [
        {"message_id": 1, "sent_at": at("2024-01-01"), "payload": '{"site": "ML'}
    ]
    run_batches(ProposalIngest(store), "proposal_feed", messages * 2, messages)
    assert collect_rows(store.read(QUARANTINE).select("payload", "reject_reason")) == [
        ('{"site": "ML', "malformed")
    ]
