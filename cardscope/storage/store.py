"""Atomic commits across a job's tables, so readers never see a partial update.

Every write goes to a new directory. A small commit file then lists each table's current pieces: the
files or directories that are the smallest units a later transaction can replace:

    <store>/commits/0000000007.json
    <store>/<table>/<write id>/                      a fully overwritten table
    <store>/<table>/<write id>/part=2024-02/         a table partitioned by month
    <store>/<table>/<write id>/part-00000.parquet    a table that is appended to or merged into

Files left by an interrupted job are uncommitted and never read. Nothing is modified or deleted in
place, so concurrent reads are safe. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from cardscope.functions.columns import ColumnOrName, as_column
from cardscope.storage.folders import Folder

_PARTITION = "part"
_WRITER_OPTIONS = {"json": {"ignoreNullFields": "false", "encoding": "UTF-8"}}


@dataclass(frozen=True)
class Batch:
    """Idempotency key used to skip a batch that has already been applied.

    A one-off load only needs a unique `source`. A stream uses one `source` with increasing numbers.
    """

    source: str
    number: int = 0


@dataclass(frozen=True)
class Table:
    """An immutable snapshot of a table, or a subset of its pieces, as of one commit."""

    spark: SparkSession
    root: str
    name: str
    schema: StructType
    format: str = "parquet"
    pieces: tuple[str, ...] = ()

    @property
    def paths(self) -> list[str]:
        return [f"{self.root}/{self.name}/{piece}" for piece in self.pieces]

    @property
    def partitions(self) -> list[str]:
        return sorted({partition_of(piece) for piece in self.pieces} - {None})

    def only(self, partitions: Iterable[str]) -> Table:
        """Prune the table to the given partitions, so reads skip file listing for the rest."""
        selected_partitions = set(partitions)
        return self.with_pieces(
            p for p in self.pieces if partition_of(p) in selected_partitions
        )

    def with_pieces(self, pieces: Iterable[str]) -> Table:
        return replace(self, pieces=tuple(pieces))

    def read(self) -> DataFrame:
        if not self.pieces:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).format(self.format).load(self.paths)

    def read_with_partition(self, column: str) -> DataFrame:
        """Read a partitioned table, adding each row's partition value as `column`."""
        partition_value = regexp_extract(
            "_metadata.file_path", f"/{_PARTITION}=([^/]*)/[^/]*$", 1
        )
        return self.read().withColumn(column, partition_value)

    def stage(
        self,
        df: DataFrame,
        partition_by: ColumnOrName | None = None,
        gather: bool = True,
    ) -> Table:
        """Cast `df` to the table's schema and write it to a new directory without committing.

        Partition values must be non-null, path-safe strings, such as month keys. With `gather`, a
        rebalance shuffle coalesces each small partition into one file and splits large ones across tasks.
        """
        staged_table = self.write_folder(df, partition_by, gather)
        [write_id], [path] = staged_table.pieces, staged_table.paths
        return self.with_pieces(
            f"{write_id}/{child}" for child in Folder(self.spark, path).names()
        )

    def write_folder(
        self,
        df: DataFrame,
        partition_by: ColumnOrName | None = None,
        gather: bool = True,
    ) -> Table:
        """Write like `stage`, but track the whole directory as one piece to avoid listing its files."""
        staged_table = self.with_pieces([uuid.uuid4().hex])
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        if partition_by is None:
            writer = df.select(*columns).write
        else:
            df = df.select(*columns, as_column(partition_by).alias(_PARTITION))
            writer = (
                df.hint("rebalance", _PARTITION) if gather else df
            ).write.partitionBy(_PARTITION)
        writer.format(self.format).options(**_WRITER_OPTIONS.get(self.format, {})).save(
            staged_table.paths[0]
        )
        return staged_table


def partition_of(piece: str) -> str | None:
    """Return the partition value in a piece's path, or None if the table is unpartitioned."""
    _, separator, value = piece.partition(f"/{_PARTITION}=")
    return value if separator else None


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins against it are optimized away."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


class Update:
    """A group of writes committed atomically. Each returns a readable `Table` of the data it wrote.

    Until the commit, `store` still exposes the pre-transaction snapshot.
    """

    def __init__(self, store: Store) -> None:
        self.store = store
        self.tables = {name: store.table(name) for name in store.table_names}
        self.properties: dict[str, Any] = {}

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return self.tables[name].read()

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        partition_by: ColumnOrName | None = None,
        format: str = "parquet",
    ) -> Table:
        empty_table = Table(
            self.store.spark, self.store.path, name, df.schema.toNullable(), format
        )
        is_unpartitioned = partition_by is None
        self.tables[name] = (
            empty_table.write_folder(df)
            if is_unpartitioned
            else empty_table.stage(df, partition_by)
        )
        return self.tables[name]

    def append(
        self, name: str, df: DataFrame, partition_by: ColumnOrName | None = None
    ) -> Table:
        return self.replace(self.store.table(name, like=df).only([]), df, partition_by)

    def replace(
        self,
        stale_table: Table,
        df: DataFrame,
        partition_by: ColumnOrName | None = None,
        gather: bool = True,
    ) -> Table:
        """Replace the pieces in `stale_table` with `df`, leaving the rest of the table unchanged."""
        staged_table = stale_table.stage(df, partition_by, gather)
        removed_pieces = set(stale_table.pieces)
        retained_pieces = [
            p
            for p in self.tables.get(stale_table.name, stale_table).pieces
            if p not in removed_pieces
        ]
        self.tables[stale_table.name] = staged_table.with_pieces(
            (*retained_pieces, *staged_table.pieces)
        )
        return staged_table


class Store:
    """The committed tables in one directory, as of `version` (the latest commit by default)."""

    def __init__(
        self, spark: SparkSession, path: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._commits = Folder(spark, f"{self.path}/commits")
        self._commit = {"version": 0, "tables": {}, "batches": {}, "properties": {}}
        commit_files = (
            self._commits.names() if version is None else [_commit_name(version)]
        )
        if commit_files:
            self._commit = json.loads(self._commits.read_text(commit_files[-1]))

    @property
    def version(self) -> int:
        return self._commit["version"]

    @property
    def properties(self) -> dict[str, Any]:
        """Metadata that jobs recorded with their commits, such as the report window."""
        return dict(self._commit["properties"])

    @property
    def table_names(self) -> list[str]:
        return sorted(self._commit["tables"])

    def last_batch(self, source: str) -> int | None:
        return self._commit["batches"].get(source)

    def has_applied(self, batch: Batch) -> bool:
        last_batch_id = self.last_batch(batch.source)
        return last_batch_id is not None and last_batch_id >= batch.number

    def table(self, name: str, like: DataFrame | None = None) -> Table:
        """Return a committed table, or an empty one with the schema of `like` if it does not exist yet."""
        metadata = self._commit["tables"].get(name)
        if metadata is not None:
            schema = StructType.fromJson(metadata["schema"])
            pieces = tuple(metadata["pieces"])
            return Table(
                self.spark, self.path, name, schema, metadata["format"], pieces
            )
        if like is None:
            raise FileNotFoundError(f"{self.path} holds no published table {name}")
        return Table(self.spark, self.path, name, like.schema.toNullable())

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    @contextmanager
    def update(self, batch: Batch | None = None) -> Iterator[Update]:
        """Open a transaction that commits its writes and records `batch` unless the block raises."""
        txn = Update(self)
        yield txn
        version = self.version + 1
        applied_batches = {} if batch is None else {batch.source: batch.number}
        commit = {
            "version": version,
            "tables": {
                name: {
                    "schema": t.schema.jsonValue(),
                    "format": t.format,
                    "pieces": t.pieces,
                }
                for name, t in txn.tables.items()
            },
            "batches": {**self._commit["batches"], **applied_batches},
            "properties": {**self.properties, **txn.properties},
        }
        self._commits.create_text(_commit_name(version), json.dumps(commit))
        self._commit = commit

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and read it back."""
        with self.update() as txn:
            table = txn.overwrite(name, df)
        return table.read()

    def unused_paths(self, keep_versions: int = 2) -> list[str]:
        """List paths unreferenced by the last `keep_versions` commits, for a retention job to delete.

        Do not call this during a transaction: its uncommitted files would be listed too.
        """
        referenced = set()
        for commit_file in self._commits.names()[-max(keep_versions, 1) :]:
            for table, metadata in json.loads(self._commits.read_text(commit_file))[
                "tables"
            ].items():
                referenced.update(
                    f"{self.path}/{table}/{piece}" for piece in metadata["pieces"]
                )
        unreferenced = []
        for table in self.table_names:
            for write_id in Folder(self.spark, f"{self.path}/{table}").names():
                write_dir = f"{self.path}/{table}/{write_id}"
                if write_dir not in referenced:
                    child_paths = {
                        f"{write_dir}/{child}"
                        for child in Folder(self.spark, write_dir).names()
                    }
                    unreferenced += (
                        sorted(child_paths - referenced)
                        if child_paths & referenced
                        else [write_dir]
                    )
        return unreferenced
