"""Utilities for merging a batch into stored tables without rewriting most of their data.

Batches are pre-aggregated by key, so a hot key is a single row. Key comparisons are null-safe.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, struct, xxhash64

from cardscope.functions.columns import ColumnOrName, all_of
from cardscope.operators.grids import sum_by_keys, union_by_name
from cardscope.operators.ranking import amount_bucket
from cardscope.storage.folders import Folder
from cardscope.storage.scratch import materialize
from cardscope.storage.store import Store, Table, Update

# Maximum number of 8-byte key hashes to broadcast. Larger batches use a shuffle join.
BROADCAST_KEYS = 2_000_000
_FINGERPRINT = "_fingerprint"
_MAX_RANGES = 32
# Marts have few rows, regardless of the size of the input batch.
_AGGREGATE_PARTITIONS = 4
# A log is compacted once its tail exceeds both this fraction of its base and this size.
FOLD_SHARE, FOLD_BYTES = 0.25, 16 * 1024**2


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_affected_months(rows: DataFrame, month: ColumnOrName = "month") -> list[str]:
    """Return the distinct months in `rows`. Safe to collect, as there is at most one value per calendar month."""
    return [row[0] for row in rows.select(month).distinct().collect()]


class BatchKeys:
    """Uses key hashes to identify the stored rows that a batch may affect.

    The first key column must be an ID: its value ranges are pushed down to the scan, which enables
    data skipping on tables sorted by it. If the batch `is_small`, its key hashes are broadcast
    and the stored rows are never shuffled.
    """

    def __init__(self, incoming: DataFrame, keys: Sequence[str]) -> None:
        self._keys = keys
        id_col = col(keys[0])
        # The full 64-bit ID range maps to fewer than 90,000 buckets.
        buckets = (
            incoming.groupBy(amount_bucket(id_col.cast("double")))
            .agg(count("*"), F.min(id_col), F.max(id_col))
            .collect()
        )
        self.is_small = sum(bucket[1] for bucket in buckets) <= BROADCAST_KEYS
        self._in_range = id_col.isNull()
        for lower, upper in _coalesce_ranges(
            sorted(bucket[2:] for bucket in buckets if bucket[0] is not None)
        ):
            self._in_range |= id_col.between(lower, upper)
        key_hashes = self._fingerprinted(incoming).select(
            col(_FINGERPRINT).alias("_wanted")
        )
        self._fingerprints = broadcast(key_hashes) if self.is_small else key_hashes

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the batch, plus rare false positives from hash collisions."""
        return self._joined(rows, "left_semi").drop(_FINGERPRINT)

    def others(self, rows: DataFrame) -> DataFrame:
        return self._joined(rows, "left_anti").drop(_FINGERPRINT)

    def shared_with(self, existing: DataFrame) -> "BatchKeys":
        """Intersect the batch's keys with those in `existing`, shuffling key hashes instead of full rows."""
        shared_keys = self._joined(existing, "left_semi").select(
            self._keys[0], _FINGERPRINT
        )
        return BatchKeys(materialize(shared_keys, "shared-keys"), self._keys)

    def _fingerprinted(self, rows: DataFrame) -> DataFrame:
        if _FINGERPRINT in rows.columns:
            return rows
        return rows.withColumn(_FINGERPRINT, xxhash64(*self._keys))

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        join_condition = self._in_range & (col(_FINGERPRINT) == col("_wanted"))
        return self._fingerprinted(rows).join(self._fingerprints, join_condition, how)


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges across all but the widest gaps, returning at most `_MAX_RANGES` ranges."""
    merged = ranges[:1]
    for lower, upper in ranges[1:]:
        if (lower - merged[-1][1]) * _MAX_RANGES > ranges[-1][1] - ranges[0][0]:
            merged.append((lower, upper))
        else:
            merged[-1] = merged[-1][0], upper
    return merged


def filter_new_rows(
    incoming: DataFrame,
    table: Table,
    keys: Sequence[str],
    match_condition: Column | None = None,
) -> DataFrame:
    """Return the incoming rows whose key is not in the table.

    If `match_condition` is given, a stored row must also satisfy it to count as a match. The
    condition references stored columns as fields of the `stored` struct. For large batches, only
    rows whose key hash matches a stored row are compared in full.
    """
    if not table.pieces:
        return incoming
    existing = table.read()
    keys_match = all_of(col(key).eqNullSafe(col(f"stored.{key}")) for key in keys)

    def anti_join_existing(rows: DataFrame, key_filter: BatchKeys) -> DataFrame:
        candidates = key_filter.candidates(existing).select(struct("*").alias("stored"))
        return rows.join(
            candidates,
            keys_match if match_condition is None else keys_match & match_condition,
            "left_anti",
        )

    batch_keys = BatchKeys(incoming, keys)
    if batch_keys.is_small:
        return anti_join_existing(incoming, batch_keys)
    shared_keys = batch_keys.shared_with(existing)
    if not shared_keys.is_small:
        return anti_join_existing(incoming, shared_keys)
    return union_by_name(
        shared_keys.others(incoming),
        anti_join_existing(shared_keys.candidates(incoming), shared_keys),
    )


@dataclass(frozen=True)
class KeyedLog:
    """A merge-on-read table with a compacted base, sorted by key, and a tail of later batches.

    `fold` reduces rows to the live rows for each key, and must be associative and commutative.
    Batches only append to the tail. The log is compacted when the tail reaches a fixed fraction of
    the base, so the amortized write cost scales with batch size rather than table size.
    """

    name: str
    keys: Sequence[str]
    fold: Callable[[DataFrame], DataFrame]

    def append(self, txn: Update, rows: DataFrame) -> DataFrame:
        """Append a batch that is already reduced by key, and return it as read back from storage."""
        if not txn.store.table(self.name, like=rows).pieces:
            return self._note_base(
                txn, txn.append(self.name, self._sorted(rows))
            ).read()
        written = txn.append(self.name, rows.hint("rebalance"))
        metadata = txn.store.properties.get(
            self._property, {"base": None, "base_bytes": 0, "tail_bytes": 0}
        )
        metadata = txn.properties[self._property] = {
            **metadata,
            "tail_bytes": metadata["tail_bytes"] + _get_write_size(written),
        }
        if metadata["tail_bytes"] > max(
            FOLD_SHARE * metadata["base_bytes"], FOLD_BYTES
        ):
            full_table = txn.tables[self.name]
            self._note_base(
                txn, txn.replace(full_table, self._sorted(self.fold(full_table.read())))
            )
        return written.read()

    def live(self, store: Store) -> DataFrame:
        """Return the live rows. If the tail is small, only the base rows matching its keys are shuffled."""
        table = store.table(self.name)
        base_id = store.properties.get(self._property, {}).get("base")
        base = table.with_pieces(
            path for path in table.pieces if _parse_write_id(path) == base_id
        )
        tail = table.with_pieces(
            path for path in table.pieces if _parse_write_id(path) != base_id
        )
        if not tail.pieces:
            return base.read()
        tail_keys = BatchKeys(tail.read(), self.keys)
        if not tail_keys.is_small:
            return self.fold(table.read())
        return union_by_name(
            tail_keys.others(base.read()),
            self.fold(union_by_name(tail_keys.candidates(base.read()), tail.read())),
        )

    @property
    def _property(self) -> str:
        return f"log {self.name}"

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)

    def _note_base(self, txn: Update, base: Table) -> Table:
        metadata = {
            "base": _parse_write_id(base.pieces[0]),
            "base_bytes": _get_write_size(base),
            "tail_bytes": 0,
        }
        txn.properties[self._property] = metadata
        return base


def _parse_write_id(path: str) -> str:
    return path.partition("/")[0]


def _get_write_size(written: Table) -> int:
    return Folder(written.spark, f"{written.root}/{written.name}").size_of(
        _parse_write_id(written.pieces[0])
    )


def upsert_keyed_state(
    txn: Update,
    name: str,
    incoming: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Upsert each key's minimum or maximum `state` into a keyed log and return the changed rows.

    `agg_func` is `min` or `max`. Each returned row has the key's new `state` and its previous one in
    `replaced` (null for a new key), so that a running total can retract the previous value.
    """

    def with_null_replaced(states: DataFrame) -> DataFrame:
        return states.withColumn(
            "replaced", lit(None).cast(states.schema["state"].dataType)
        )

    log = KeyedLog(
        name,
        keys,
        lambda rows: with_null_replaced(
            rows.groupBy(*keys).agg(agg_func("state").alias("state"))
        ),
    )
    entries = with_null_replaced(incoming)
    state_table = txn.store.table(name, like=entries)
    if not state_table.pieces:
        return log.append(txn, entries)
    existing = (
        BatchKeys(incoming, keys)
        .candidates(state_table.read())
        .withColumn("replaced", col("state"))
    )
    changed_rows = (
        union_by_name(entries, existing)
        .groupBy(*keys)
        .agg(agg_func("state").alias("state"), agg_func("replaced").alias("replaced"))
        .filter(~col("state").eqNullSafe(col("replaced")))
    )
    return log.append(txn, changed_rows)


@dataclass(frozen=True)
class RunningTotals:
    """A stored mart of per-key sums, updated with signed deltas from each batch.

    `finish` derives the mart's remaining columns from the sums and drops groups that have become empty.
    """

    keys: Sequence[str]
    sums: Sequence[str]
    finish: Callable[[DataFrame], DataFrame]

    def add(self, txn: Update, name: str, changes: DataFrame) -> None:
        """Apply deltas by rewriting the whole mart in one Spark job, which is fastest for frequent batches."""
        mart_table = txn.store.table(name, like=self._restated(changes))
        txn.replace(mart_table, self._restated(mart_table.read(), changes))

    def add_by_month(self, txn: Update, name: str, changes: DataFrame) -> None:
        """Apply deltas to a mart partitioned by month, rewriting only the affected partitions."""
        is_zero_delta = all_of(col(column) == 0 for column in self.sums)
        net_deltas = sum_by_keys(changes, self.keys, self.sums).filter(~is_zero_delta)
        with cached(net_deltas.coalesce(_AGGREGATE_PARTITIONS)) as deltas:
            affected_partitions = txn.store.table(name, like=self.finish(deltas)).only(
                get_affected_months(deltas)
            )
            txn.replace(
                affected_partitions,
                self._restated(affected_partitions.read(), deltas),
                partition_by="month",
            )

    def _restated(self, *dfs: DataFrame) -> DataFrame:
        return self.finish(sum_by_keys(union_by_name(*dfs), self.keys, self.sums))
