"""An inverted file (IVF) index of rotated vectors, stored as a table with one column per block of dimensions."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    exists,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from cardscope.llm.adaptive_scan import Vectors, rotate_vectors
from cardscope.llm.batches import (
    ROWS_PER_CHUNK,
    split_batches_by_rows,
    pack_rows,
    unpack_rows,
)
from cardscope.llm.tables import small_table
from cardscope.storage.scratch import materialize

_MIN_SAMPLE_PER_LIST = 8
_CLUSTERING_PASSES = 8


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata shared with tasks. List l spans positions `list_ends[l - 1]` up to `list_ends[l]`.

    A shard is a range of `shard_rows` positions, so it holds several short lists or part of a long one.
    """

    rotation: Broadcast
    centroids: Broadcast
    block_width: int
    list_ends: np.ndarray | None = None
    shard_rows: int = 0

    def prepare(self, batch: pa.RecordBatch | pa.Table) -> Vectors:
        """Convert `id` and `vector` rows into rotated blocks for scanning."""
        rotation = self.rotation.value
        return rotate_vectors(
            batch["id"].to_numpy(),
            _to_padded_matrix(batch["vector"], len(rotation)),
            rotation,
            self.block_width,
        )

    def affinities(self, vectors: Vectors) -> np.ndarray:
        """Return the cosine similarity between each vector and each list centroid."""
        return np.hstack(vectors.blocks) @ self.centroids.value.T


@dataclass(frozen=True)
class VectorIndex:
    """`entries` has `shard`, `list`, `id`, `norm`, the original `vector` and the rotated `block_N` columns."""

    entries: DataFrame
    layout: IndexLayout


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return `id` and `vector` for rows with a non-null id and a finite, non-zero vector without nulls."""
    vectors = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    # Spark orders NaN above infinity.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = ~exists("vector", isnull)
    return vectors.filter(
        col("id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )


def build_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    lists: int | None = None,
    block_width: int = 16,
    sample_values: int = 1 << 22,
    shard_values: int = 1 << 21,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid vectors, zero-padding shorter ones to the largest dimension.

    `lists` is the number of inverted lists and defaults to the square root of the row count. Centroids
    are fitted by spherical k-means on a deterministic sample of at most `sample_values` vector
    elements. No task scans much more than `shard_values` elements, even if most vectors are identical.
    """
    spark = df.sparkSession
    vectors = filter_valid_vectors(df, id_column, vector_column)
    row_count, dim = vectors.agg(
        count("*"), coalesce(F.max(F.size("vector")), lit(1))
    ).first()
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((dim, dim))).Q
    sample = sample_by_hash(vectors, row_count, max(sample_values // dim, 1))
    unit_vectors = rotate_vectors(
        sample["id"].to_numpy(), _to_padded_matrix(sample["vector"], dim), rotation, dim
    ).blocks[0]
    lists = max(
        min(lists or math.isqrt(row_count), len(unit_vectors) // _MIN_SAMPLE_PER_LIST),
        1,
    )
    broadcast = spark.sparkContext.broadcast
    layout = IndexLayout(
        broadcast(rotation),
        broadcast(_fit_centroids(unit_vectors, lists, rng)),
        block_width,
    )
    block_names = [f"block_{index}" for index in range(math.ceil(dim / block_width))]

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches):
            prepared = layout.prepare(batch)
            list_ids = layout.affinities(prepared).argmax(axis=1).astype(np.int32)
            blocks = dict(
                zip(block_names, map(pack_rows, prepared.blocks), strict=True)
            )
            base_columns = {
                "list": list_ids,
                "id": batch["id"],
                "norm": prepared.norms,
                "vector": batch["vector"],
            }
            yield pa.record_batch(base_columns | blocks)

    vector_type = vectors.schema["vector"].dataType.simpleString()
    schema = f"list int, id long, norm double, vector {vector_type}, {', '.join(f'{n} binary' for n in block_names)}"
    entries = materialize(vectors.mapInArrow(assign_lists, schema), "vectors")

    list_sizes = dict(entries.groupBy("list").count().collect())
    list_ends = np.cumsum([list_sizes.get(list_id, 0) for list_id in range(lists)])
    shard_rows = max(
        min(
            shard_values // dim,
            math.ceil(row_count / spark.sparkContext.defaultParallelism),
        ),
        1,
    )
    list_ranges = [
        (list_id, int(list_ends[list_id]) - size, size)
        for list_id, size in list_sizes.items()
    ]
    shard = expr(f"(start + pmod(xxhash64(id), size)) div {shard_rows}").alias("shard")
    entries = entries.join(
        small_table(spark, "list int, start long, size long", list_ranges), "list"
    )
    entries = entries.select(shard, "list", "id", "norm", "vector", *block_names)
    return VectorIndex(
        entries,
        IndexLayout(
            layout.rotation, layout.centroids, block_width, list_ends, shard_rows
        ),
    )


def stored_vectors(entries: pa.Table, layout: IndexLayout) -> Vectors:
    """Deserialize index entries into `Vectors` for scanning."""
    blocks = [
        unpack_rows(entries[name], np.float32)
        for name in entries.column_names
        if name.startswith("block_")
    ]
    originals = _to_padded_matrix(entries["vector"], len(layout.rotation.value))
    return Vectors(
        entries["id"].to_numpy(), originals, entries["norm"].to_numpy(), blocks
    )


def sample_by_hash(vectors: DataFrame, row_count: int, limit: int) -> pa.Table:
    """Deterministically sample at most `limit` of `row_count` rows, prefiltering to reduce data transfer."""
    hash_fraction = pmod(xxhash64("id"), lit(1 << 40)) / (1 << 40)
    return (
        vectors.filter(hash_fraction * row_count < 2 * limit + 32)
        .orderBy(hash_fraction, "id")
        .limit(limit)
        .toArrow()
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _fit_centroids(
    unit_vectors: np.ndarray, num_lists: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit unit-length centroids with Lloyd's algorithm. Empty clusters keep their previous centroid."""
    if not len(unit_vectors):
        return np.zeros((num_lists, unit_vectors.shape[1]), np.float32)
    centroids = unit_vectors[rng.choice(len(unit_vectors), num_lists, replace=False)]
    for _ in range(_CLUSTERING_PASSES):
        chunks = np.array_split(
            unit_vectors, math.ceil(len(unit_vectors) / ROWS_PER_CHUNK)
        )
        list_ids = np.concatenate(
            [(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        sums = np.column_stack(
            [np.bincount(list_ids, column, num_lists) for column in unit_vectors.T]
        )
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return centroids
