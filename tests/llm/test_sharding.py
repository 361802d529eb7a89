import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from cardscope.llm import queries
from cardscope.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    shard_bounds,
    write_shards,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, get_query_plan


def validate_and_group_shards(rows: list) -> list[list]:
    """Group rows by shard, asserting that slots are contiguous and in Hilbert curve order."""
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shards = defaultdict(list)
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )
    for row in sorted_rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return list(shards.values())


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    index = hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shard_bounds_of_skewed_grid_allow_pruning_on_both_axes(spark, tmp_path):
    df = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS x", "lpad(id div 64, 2, '0') AS y"
    )
    sharded_df = assign_hilbert_shards(df, ["x", "y"], shards=16)
    assert (
        get_query_plan(sharded_df).count(") Exchange")
        == get_query_plan(sharded_df).count(") ArrowEvalPython")
        == 1
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    all_bounds = shard_bounds(
        spark.read.parquet(f"{tmp_path}/shards"), ["x", "y"]
    ).collect()
    assert len(all_bounds) == 16
    for bounds in all_bounds:
        assert (
            bounds.rows,
            round(np.log(bounds.max_x / bounds.min_x)),
            int(bounds.max_y) - int(bounds.min_y),
        ) == (256, 15, 15)


def test_shards_are_balanced_and_deterministic_with_skew_nulls_and_duplicates(spark):
    rows = [
        (doc_id, "hot", 5) if doc_id % 2 else (doc_id, f"s{doc_id % 7}", doc_id)
        for doc_id in range(990)
    ]
    rows += [(None, None, None)] * 6 + [(1, "hot", 5)] * 7
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, source string, length long", rows)
    )
    sharded_df = assign_hilbert_shards(docs_df, ["source", "length"], shards=16)
    assert sharded_df.columns == [
        name for name in docs_df.columns if name != "shard"
    ] + ["curve_index", "shard", "slot"]
    assert (
        sorted(map(len, validate_and_group_shards(sharded_df.collect())))
        == [62] * 5 + [63] * 11
    )
    assert (
        max(
            count
            for _, count in sharded_df.groupBy(spark_partition_id()).count().collect()
        )
        < 200
    )
    assert set(sharded_df.collect()) == set(
        assign_hilbert_shards(
            docs_df.repartition(3), ["source", "length"], 16
        ).collect()
    )


def test_shard_weights_are_balanced_within_max_row_weight(spark):
    sizes = [*random.Random(0).choices(range(1, 1000), k=500), None, -5]
    docs_df = create_df(spark, "doc_id long, bytes long", enumerate(sizes))
    shards = validate_and_group_shards(
        assign_hilbert_shards(
            docs_df, ["bytes"], shards=5, weight=col("bytes")
        ).collect()
    )
    shard_weights = np.array(
        [sum(max(row.bytes or 1, 1) for row in shard) for shard in shards]
    )
    assert (
        len(shards) == 5 and np.abs(shard_weights - shard_weights.mean()).max() < 1000
    )


def test_partition_bytes_are_balanced_when_large_rows_sort_together(spark):
    docs_df = spark.range(8000).selectExpr(
        "id AS doc_id", "if(id % 10 = 0, 1000, 1) AS bytes"
    )
    sharded_df = assign_hilbert_shards(
        docs_df, ["bytes"], shards=4, row_bytes=col("bytes")
    )
    partition_sizes = [
        size
        for _, size in sharded_df.groupBy(spark_partition_id()).sum("bytes").collect()
    ]
    assert max(partition_sizes) < 1.2 * sum(partition_sizes) / 8
    assert set(sharded_df.collect()) == set(
        assign_hilbert_shards(docs_df, ["bytes"], shards=4).collect()
    )


def test_shard_assignment_reports_size_and_checksum_of_edge_case_texts(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, {"documents": enumerate([None, "", "123456789", "é" * 2_000_000])}
    )
    rows = collect_sorted_by_id(queries.shard_assignment(spark, corpus_dir))
    assert [(row.size, row.text_crc32) for row in rows[:3]] == [
        (1, 0),
        (1, 0),
        (10, 0xCBF43926),
    ]
    assert rows[3].size == 4_000_001 and len(validate_and_group_shards(rows)) == 4
    assert {(row.law, row.grown_shard) for row in rows} == {("rows", None)}
