"""Connected components by randomized contraction.

In each iteration, every node merges into the node with the lowest hash among itself and its neighbours.
This removes a constant fraction of the nodes regardless of graph topology, so even a long chain
takes a logarithmic number of iterations, each smaller than the previous one. The algorithm is from
Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cardscope.operators.skew import HotKeys, salted_join
from cardscope.storage.scratch import materialize

# Id mappings with up to this many rows are broadcast; larger ones use a salted shuffle join.
BROADCAST_ROWS = 1_000_000
_ENDPOINT_COLUMNS = ["node", "neighbour"]


def connected_components(
    input_edges: DataFrame, broadcast_threshold: int = BROADCAST_ROWS
) -> DataFrame:
    """Labels each connected `node` with a `component`, which is the id of one of its members.

    `input_edges` holds undirected edges in the non-null columns `node` and `neighbour`. Nodes with
    only self-loops are excluded. Every iteration is written to the shared checkpoint directory.
    """
    edges = materialize(_distinct_edges(input_edges), "edges")
    iterations = []
    while edge_count := edges.count():
        # There are at most two nodes for each edge.
        broadcast_merges = 2 * edge_count <= broadcast_threshold
        merges = _merge_targets(edges, seed=len(iterations))
        if not broadcast_merges:
            merges = materialize(merges, "merges")
        iterations.append((merges, broadcast_merges))
        edges = materialize(
            _distinct_edges(
                _apply_merges(edges, _ENDPOINT_COLUMNS, merges, broadcast_merges)
            ),
            "edges",
        )

    if not iterations:
        return edges.withColumnRenamed("neighbour", "component")
    labels, broadcast_labels = iterations.pop()
    for merges, broadcast_merges in reversed(iterations):
        labels = _apply_merges(merges, ["component"], labels, broadcast_labels)
        broadcast_labels = broadcast_merges
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("node") != col("neighbour"))
        .select(
            least(*_ENDPOINT_COLUMNS).alias("node"),
            greatest(*_ENDPOINT_COLUMNS).alias("neighbour"),
        )
        .distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_endpoint = when(hash_node("node") < hash_node("neighbour"), col("node"))
    candidates = edges.select(
        explode(array(*_ENDPOINT_COLUMNS)).alias("node"),
        min_hash_endpoint.otherwise(col("neighbour")).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )


def _apply_merges(
    df: DataFrame, columns: list[str], merges: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Replaces the node ids in `columns` with their merge targets."""
    result = df
    for column in columns:
        targets = merges.select(
            col("node").alias(column), col("component").alias("_target")
        )
        if use_broadcast:
            result = result.join(broadcast(targets), column, "left")
        else:
            result = salted_join(
                result, targets, [column], "left", HotKeys(df, [column])
            )
        result = result.withColumn(column, coalesce("_target", column)).select(
            *df.columns
        )
    return result
