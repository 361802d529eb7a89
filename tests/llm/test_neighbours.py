import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from cardscope.llm import queries
from cardscope.llm.adaptive_scan import rotate_vectors, prune_candidates
from cardscope.llm.neighbours import (
    measure_recall,
    find_nearest_neighbours,
    probes_for_recall,
)
from cardscope.llm.vector_index import build_index
from tests.llm.corpus import NO_BROADCAST_CONF, read_rows, with_conflicting_columns
from tests.support import create_df, collect_rows, get_sample_dir, settings


def vectors(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<double>", rows)
    )


def validate_and_compute_recall(
    results: list[tuple], matrix: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate ranks and scores, then return recall@k against a brute-force search."""
    hits = 0
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        ground_truth = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        _, ranks, ids, actual_scores = zip(
            *sorted(row for row in results if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, k + 1)) and list(ids) == sorted(
            ids, key=ground_truth.index
        )
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(ground_truth[:k]))
    return hits / (k * len(query_ids))


def test_query_meets_recall_target_against_brute_force(spark):
    data_dir = get_sample_dir("sf0.1")
    rows = sorted(read_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(
            collect_rows(queries.embedding_neighbours(spark, data_dir)),
            matrix,
            range(0, len(rows), 20),
            20,
        )
        >= 0.95
    )


def test_clustered_data_needs_few_probes_and_hot_vector_is_split_across_shards(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 40))[rng.integers(30, size=3000)] + 0.3 * rng.normal(
        size=(3000, 40)
    )
    matrix *= rng.uniform(0.7, 1.3, (3000, 1))
    matrix[::3] = 2 * matrix[0]
    vectors_df = vectors(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter(col("vec_id") % 50 == 0)
    index = build_index(vectors_df, shard_values=200 * 40)
    shard_sizes = [size for _, size in index.entries.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 260

    num_probes = probes_for_recall(index, queries_df, 10)
    with settings(spark, NO_BROADCAST_CONF):
        neighbours_df = find_nearest_neighbours(
            index, queries_df, 10, num_probes, queries_per_task=8
        )
        recall = validate_and_compute_recall(
            collect_rows(neighbours_df), matrix, range(0, 3000, 50), 10
        )
    assert recall >= 0.95 and num_probes < len(index.layout.list_ends) / 2
    assert measure_recall(index, queries_df, neighbours_df, 10) == pytest.approx(recall)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (1, [-1e30, 1e-30]),
    ]
    vectors_df = vectors(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id not in (1, 3)"), k=5
    )
    assert sorted(collect_rows(neighbours_df)) == [
        *[(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1e30)],
        *[(2, 1, 3, 4.0), (2, 2, 0, 2.0), (2, 3, 1, -2e30)],
    ]


def test_distant_candidates_are_pruned_after_first_block():
    rng = np.random.default_rng(0)
    rotation = np.linalg.qr(rng.normal(size=(128, 128))).Q
    centre = rng.normal(size=(1, 128))
    matrix = np.vstack(
        [centre + 0.1 * rng.normal(size=(20, 128)), rng.normal(size=(980, 128))]
    )
    query = rotate_vectors(np.zeros(1), centre, rotation, 32)
    candidates = rotate_vectors(np.arange(1000), matrix, rotation, 32)
    min_score = np.array([0.8 * (centre**2).sum()])
    assert prune_candidates(query, min_score, candidates, caution=2.1)[
        1
    ].tolist() == list(range(20))

    # Copy the query's remaining blocks to every candidate so only the first block can trigger pruning.
    candidates.blocks[1:] = [
        np.repeat(block, 1000, axis=0) for block in query.blocks[1:]
    ]
    assert (
        len(prune_candidates(query, min_score, candidates, caution=2.1)[1])
        < 20 + 0.02 * 980
    )
    assert len(prune_candidates(query, min_score, candidates, caution=1000)[1]) > 100
