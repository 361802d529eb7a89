"""Hot key detection and salting for skewed data. No rows are dropped or sampled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Count keys by hash bucket so that the shuffle and the collected result stay bounded as the data grows.
_BUCKETS = 16384
# Limit each salt to a quarter of an average shuffle partition, since several can hash to the same partition.
_SALTS_PER_PARTITION = 4
_MIN_ROWS_PER_SALT = 200


class HotKeys:
    """Keys with too many rows for a single task. Falsy if there are none.

    Detection scans the key columns once and collects at most `_BUCKETS` counts. If `rows` is
    already aggregated per key, pass the name of its count column as `weight`.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> None:
        # Equal values of different types hash differently, so cast keys to their types in `rows`.
        typed_keys = [col(key).try_cast(rows.schema[key].dataType) for key in keys]
        self._bucket = pmod(xxhash64(*typed_keys), lit(_BUCKETS))
        size_expr = count("*") if weight is None else F.sum(weight)
        bucket_sizes = dict(rows.groupBy(self._bucket).agg(size_expr).collect())

        num_salts = min(
            _SALTS_PER_PARTITION * _shuffle_partitions(rows.sparkSession), _BUCKETS // 2
        )
        rows_per_salt = max(sum(bucket_sizes.values()) // num_salts, _MIN_ROWS_PER_SALT)
        self._spreads = {
            bucket: size // rows_per_salt + 1
            for bucket, size in bucket_sizes.items()
            if size > rows_per_salt
        }

    def __bool__(self) -> bool:
        return bool(self._spreads)

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is hot. Works on any DataFrame that has the key columns."""
        return self._bucket.isin(list(self._spreads))

    @property
    def spread(self) -> Column:
        """The number of salts for a row's key: 1 unless the key is hot."""
        salt_counts = map_from_arrays(
            lit(list(self._spreads)), lit(list(self._spreads.values()))
        )
        return when(
            self.is_hot, salt_counts.cast("map<long, int>")[self._bucket]
        ).otherwise(1)


def _shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join on `keys`, salting the hot keys in `facts` to distribute them across tasks.

    Dimension rows for hot keys are replicated once per salt; other keys are joined as usual.
    Adaptive query execution alone is not enough: it skips skew join optimization when one side
    comes directly from an aggregation on the join key.

    Pass `hot` if skew was already measured for some or all of the key columns on a cheaper input.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied dimension rows")
    hot = HotKeys(facts, keys) if hot is None else hot
    if not hot:
        return facts.join(dimension, list(keys), how)
    # Hashing the partition ID spreads duplicate rows across salts. Unlike a random number, it is
    # stable across task retries.
    hashable_columns = [
        f"`{name}`" for name, data_type in facts.dtypes if "map<" not in data_type
    ]
    row_hash = xxhash64(*hashable_columns, spark_partition_id())
    salted_facts = facts.withColumn("_salt", pmod(row_hash, hot.spread).cast("int"))
    replicated_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), hot.spread - 1))
    )
    return salted_facts.join(replicated_dimension, [*keys, "_salt"], how).drop("_salt")
