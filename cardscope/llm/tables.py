"""Helpers for reading corpus tables and joining to lookup tables of any size."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardscope.operators.membership import bloom_might_contain
from cardscope.operators.skew import HotKeys, salted_join
from cardscope.storage.scratch import materialize

# Lookup tables with up to this many rows are broadcast; larger ones use a shuffle join.
BROADCAST_ROWS_SETTING = "spark.cardscope.lookup.broadcastRows"
_BROADCAST_ROWS = 300_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def small_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with a broadcast hint from rows that fit in driver memory."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return broadcast(
        spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )
    )


class Lookup:
    """A narrow lookup table, materialized once to shared storage and counted before it is joined.

    Small tables are broadcast. Large ones use a shuffle join, with a bounded-size Bloom filter that
    excludes non-matching rows from the shuffle, so looking up a few documents does not shuffle every
    text. Hot keys are salted. If the table has a column with each key's row count on the left side,
    pass its name as `uses` to avoid an extra scan for hot keys.
    """

    def __init__(self, table: DataFrame, key: str, uses: str | None = None) -> None:
        self.table = materialize(table, "lookup")
        self.size = self.table.count()
        self._key = key
        self._uses = uses

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` (the left side) to the lookup table. `how` is "inner", "left" or "left_anti"."""
        broadcast_threshold = int(
            df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_BROADCAST_ROWS))
        )
        if self.size <= broadcast_threshold:
            return df.join(broadcast(self.table), self._key, how)
        if df.schema[self._key].dataType != self.table.schema[self._key].dataType:
            return self._shuffle_join(df, how)
        may_match = bloom_might_contain(
            self.table.select(self._key), col(self._key), expected_keys=self.size
        )
        joined = self._shuffle_join(df.where(may_match), how)
        return (
            joined
            if how == "inner"
            else joined.unionByName(df.where(~may_match), allowMissingColumns=True)
        )

    def _shuffle_join(self, df: DataFrame, how: str) -> DataFrame:
        hot_keys = HotKeys(self.table, [self._key], self._uses) if self._uses else None
        return salted_join(df, self.table, [self._key], how, hot_keys)


def exclude_documents(
    docs: DataFrame, excluded: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Drop documents whose id appears in `excluded`, preserving the original columns and their order."""
    return (
        Lookup(excluded.select(id_column), id_column)
        .join(docs, "left_anti")
        .select(docs["*"])
    )
