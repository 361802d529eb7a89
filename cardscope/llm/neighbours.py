"""Approximate nearest neighbour search by inner product, with an adaptive scan of the probed lists.

Queries are shuffled to the shards that hold their inverted lists, so neither side is broadcast. A
first pass over each query's top few lists sets a score threshold. The second pass scans the remaining
lists and uses that threshold to prune most candidates before reading all their dimensions.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from cardscope.llm.adaptive_scan import TopKCandidates, prune_candidates
from cardscope.llm.batches import (
    ROWS_PER_CHUNK,
    split_batches_by_rows,
    pack_rows,
    unpack_rows,
)
from cardscope.llm.tables import Lookup, small_table
from cardscope.llm.vector_index import (
    IndexLayout,
    VectorIndex,
    sample_by_hash,
    stored_vectors,
    filter_valid_vectors,
)
from cardscope.storage.scratch import materialize

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_FIRST_PASS_FRACTION = 1 / 8


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int | None = None,
    skip_own: bool = True,
    caution: float = 2.1,
    queries_per_task: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `k` approximate neighbours per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision inner product of the original vectors, and ties go to the
    smaller id. With `skip_own`, the row with the query's own id is excluded. Queries with a null id,
    or whose vector is null, zero, non-finite or has more dimensions than the index, return no rows.
    Duplicate rows count once and other columns are ignored.

    Each query scans its top `probes` lists, or more if those contain too few candidates. `probes`
    defaults to the estimate from `probes_for_recall`. A higher `caution` prunes less aggressively.
    """
    query_df = _filter_valid_queries(index, queries, id_column, vector_column)
    if probes is None:
        probes = probes_for_recall(
            index,
            query_df,
            k,
            skip_own=skip_own,
            id_column="id",
            vector_column="vector",
        )
    first_probes = math.ceil(probes * _FIRST_PASS_FRACTION)
    scan = partial(
        _scan_shard, layout=index.layout, k=k, skip_own=skip_own, caution=caution
    )

    def search(queries_with_thresholds: DataFrame, done: int, wanted: int) -> DataFrame:
        route = partial(
            _route_queries,
            layout=index.layout,
            done=done,
            wanted=wanted,
            least_rows=k + 1,
        )
        schema = f"id long, vector {query_df.schema['vector'].dataType.simpleString()}, floor double"
        routed = materialize(
            queries_with_thresholds.mapInArrow(
                route, f"{schema}, shard long, probed binary"
            ),
            "visits",
        )
        splits = Lookup(
            routed.groupBy("shard").agg(
                ceil(count("*") / queries_per_task).alias("parts")
            ),
            "shard",
        )
        salted = splits.join(routed).withColumn("part", pmod(xxhash64("id"), "parts"))
        replicas = splits.join(index.entries).withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )
        tasks = (
            salted.drop("parts")
            .groupBy("shard", "part")
            .cogroup(replicas.drop("parts").groupBy("shard", "part"))
        )
        return tasks.applyInArrow(
            lambda shard_queries, entries: scan(shard_queries, entries),
            _NEIGHBOUR_SCHEMA,
        )

    first_pass = materialize(
        _select_top_k(
            search(query_df.withColumn("floor", lit(-math.inf)), 0, first_probes), k
        ),
        "leaders",
    )
    thresholds = first_pass.filter(col("rank") == k).select(
        col("query_id").alias("id"), col("score").alias("floor")
    )
    second_pass = search(
        query_df.join(thresholds, "id", "left").fillna(-math.inf, "floor"),
        first_probes,
        probes,
    )
    return _select_top_k(first_pass.drop("rank").union(second_pass), k)


def probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    sample_size: int = 256,
    skip_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> int:
    """Estimate how many lists must be probed to reach the target `recall`.

    Ground truth comes from comparing a sample of at most `sample_size` queries with every indexed vector.
    """
    query_df = _filter_valid_queries(index, queries, id_column, vector_column)
    sample = sample_by_hash(query_df, query_df.count(), sample_size)
    ground_truth = (
        _brute_force_search(index, sample, k, skip_own)
        .select("query_id", "vec_id")
        .collect()
    )
    ground_truth_df = small_table(
        query_df.sparkSession, "query_id long, id long", ground_truth
    )
    assignments = (
        index.entries.join(ground_truth_df, "id")
        .select("query_id", "id", "list")
        .distinct()
        .collect()
    )
    prepared = index.layout.prepare(sample)
    list_ranks = dict(
        zip(
            prepared.ids.tolist(),
            (-index.layout.affinities(prepared)).argsort().argsort(),
            strict=True,
        )
    )
    required_probes = [
        list_ranks[query_id][list_id] + 1 for query_id, _, list_id in assignments
    ]
    return (
        int(np.quantile(required_probes, recall, method="higher"))
        if required_probes
        else 1
    )


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    sample_size: int = 1024,
    skip_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return recall@k of `results` on at most `sample_size` queries, or 1 if there are no true neighbours."""
    query_df = _filter_valid_queries(index, queries, id_column, vector_column)
    ground_truth = _brute_force_search(
        index, sample_by_hash(query_df, query_df.count(), sample_size), k, skip_own
    )
    hits = results.select("query_id", "vec_id", lit(1.0).alias("hit"))
    recall = (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0.0))))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _filter_valid_queries(
    index: VectorIndex, queries: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return filter_valid_vectors(queries, id_column, vector_column).filter(
        size("vector") <= len(index.layout.rotation.value)
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _brute_force_search(
    index: VectorIndex, sample: pa.Table, k: int, skip_own: bool
) -> DataFrame:
    layout = index.layout
    broadcast_sample = index.entries.sparkSession.sparkContext.broadcast(sample)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = layout.prepare(broadcast_sample.value)
        top_k = TopKCandidates(queries, np.full(len(queries.ids), -np.inf), k, skip_own)
        for batch in split_batches_by_rows(batches):
            candidates = layout.prepare(batch)
            scores = queries.originals @ candidates.originals.T
            thresholds = np.maximum(
                top_k.floors, np.sort(scores)[:, -min(k + 1, len(batch))]
            )
            rows, columns = np.nonzero(
                scores >= (thresholds - 1e-9 * np.abs(thresholds))[:, None]
            )
            top_k.offer(rows, candidates, columns)
        yield pa.record_batch(top_k.found())

    return _select_top_k(
        index.entries.select("id", "vector").mapInArrow(
            score_batches, _NEIGHBOUR_SCHEMA
        ),
        k,
    )


def _shard_list_slice(shard: int, layout: IndexLayout) -> slice:
    positions = [shard * layout.shard_rows, (shard + 1) * layout.shard_rows - 1]
    first, last = np.searchsorted(layout.list_ends, positions, "right")
    return slice(first, last + 1)


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    layout: IndexLayout,
    done: int,
    wanted: int,
    least_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target shard with a bitmask of lists to probe, skipping the top `done` lists."""
    list_sizes = np.diff(layout.list_ends, prepend=0)
    first_shards, last_shards = (
        np.stack([layout.list_ends - list_sizes, layout.list_ends - 1])
        // layout.shard_rows
    )
    for batch in split_batches_by_rows(batches):
        probe_order = (-layout.affinities(layout.prepare(batch))).argsort(kind="stable")
        min_probes = (list_sizes[probe_order].cumsum(axis=1) < least_rows).sum(
            axis=1, keepdims=True
        ) + 1
        ranks = probe_order.argsort()
        probed = (ranks >= (np.maximum(min_probes, done) if done else 0)) & (
            ranks < np.maximum(min_probes, wanted)
        )
        probed &= list_sizes > 0
        probed_lists = np.flatnonzero(probed.any(axis=0))
        for shard in sorted(
            {
                s
                for i in probed_lists
                for s in range(first_shards[i], last_shards[i] + 1)
            }
        ):
            shard_mask = probed[:, _shard_list_slice(shard, layout)]
            query_indices = np.flatnonzero(shard_mask.any(axis=1))
            routed = batch.take(query_indices).append_column(
                "shard", pa.array(np.full(len(query_indices), shard))
            )
            yield routed.append_column(
                "probed", pack_rows(np.packbits(shard_mask[query_indices], axis=1))
            )


def _scan_shard(
    visits: pa.Table,
    entries: pa.Table,
    layout: IndexLayout,
    k: int,
    skip_own: bool,
    caution: float,
) -> pa.Table:
    results = [
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    if not len(entries):
        return results[0]
    list_ids = entries["list"].to_numpy()
    vec_ids = entries["id"].to_numpy()
    unique_indices = np.unique(
        np.column_stack([list_ids, vec_ids]), axis=0, return_index=True
    )[1]
    candidates = stored_vectors(entries.take(unique_indices), layout)
    list_ids = (
        list_ids[unique_indices]
        - _shard_list_slice(entries["shard"][0].as_py(), layout).start
    )
    starts = np.union1d(
        np.flatnonzero(np.diff(list_ids, prepend=-1)),
        np.arange(0, len(list_ids), ROWS_PER_CHUNK),
    )
    for batch in split_batches_by_rows(visits.to_batches()):
        queries = layout.prepare(batch)
        probed = np.unpackbits(unpack_rows(batch["probed"], np.uint8), axis=1)
        top_k = TopKCandidates(queries, batch["floor"].to_numpy(), k, skip_own)
        for start, end in zip(starts, [*starts[1:], len(list_ids)], strict=True):
            query_indices = np.flatnonzero(probed[:, list_ids[start]])
            chunk = candidates.take(slice(start, end))
            rows, columns = prune_candidates(
                queries.take(query_indices), top_k.floors[query_indices], chunk, caution
            )
            top_k.offer(query_indices[rows], chunk, columns)
        results.append(pa.table(top_k.found()))
    return pa.concat_tables(results)
