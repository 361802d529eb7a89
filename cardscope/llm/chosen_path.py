"""Chosen Path trees that bucket similar sets into small candidate groups.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018).
Each node samples an average of 1 / threshold MinHash signature positions and partitions its
documents by the MinHash value at each one. A pair at the threshold is expected to collide in one
child, while less similar pairs are gradually pruned. A node becomes a leaf when it is small, or
when its members are so similar that further splitting would not separate them.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardscope.llm.batches import split_batches_by_rows, pack_rows, mix64, unpack_rows
from cardscope.llm.shingle_sets import (
    SIGNATURE_SIZE,
    component_labels,
    may_be_similar,
    sketches,
)
from cardscope.llm.tables import Lookup
from cardscope.storage.scratch import materialize

# Number of levels to descend before computing node sizes, which requires a shuffle.
LEVELS_PER_PASS = 4
# For each of two lookahead passes, every node member votes +1 or -1 based on its MinHash values in that pass.
_VOTE_COLUMNS = ("vote", "second_vote")
_NODE_MEMBER_SCHEMA = (
    f"node long, doc long, {_VOTE_COLUMNS[0]} byte, {_VOTE_COLUMNS[1]} byte"
)


def trees_for_recall(threshold: float, depth: int, recall: float) -> int:
    """Return the number of independent trees needed to reach `recall` at `depth` for pairs at the threshold.

    Accounts for MinHash sampling variance: the number of matching signature positions is binomial.
    """
    match_counts = np.arange(SIGNATURE_SIZE + 1)
    binomial_coeffs = np.array(
        [math.comb(SIGNATURE_SIZE, int(k)) for k in match_counts], float
    )
    pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (SIGNATURE_SIZE - match_counts)
    )
    if not 0 < recall < 1 - pmf[0]:
        raise ValueError("no number of trees reaches this recall")
    min_children, extra_child_prob = divmod(1 / threshold, 1)
    survival_prob = np.ones(len(match_counts))
    for _ in range(depth):
        child_survival_prob = survival_prob * match_counts / SIGNATURE_SIZE
        survival_prob = 1 - (1 - child_survival_prob) ** min_children * (
            1 - extra_child_prob * child_survival_prob
        )
    return next(
        num_trees
        for num_trees in count(1)
        if pmf @ (1 - survival_prob) ** num_trees <= 1 - recall
    )


def find_candidate_groups(
    sets: DataFrame, threshold: float, recall: float, leaf_size: int, passes: int
) -> DataFrame:
    """Group similar sets under shared nodes, returning `node`, `doc` and the node's `first` doc.

    `sets` must have `doc`, `n_shingles` and `signature` columns and is scanned multiple times. Small
    leaves are split into candidate groups by comparing all pairs on size and sketch. Larger leaves,
    which are either dense or at the maximum depth, are returned unsplit.
    """
    num_trees = trees_for_recall(threshold, passes * LEVELS_PER_PASS, recall)
    roots = array(*(xxhash64(lit(tree)) for tree in range(num_trees)))
    signatures = sets.select("doc", "signature")
    frontier = signatures.withColumn("parents", roots)
    leaves = []
    for passes_left in reversed(range(passes)):
        assignments = frontier.mapInArrow(
            partial(_descend_trees, threshold=threshold), _NODE_MEMBER_SCHEMA
        )
        is_open = (col("size") > leaf_size) & ~_is_dense(threshold) & (passes_left > 0)
        nodes = _filter_shared_nodes(assignments).withColumn("is_open", is_open)
        nodes = Lookup(_deduplicate_leaves(nodes), "node", uses="size")
        members = materialize(nodes.join(assignments.select("node", "doc")), "members")
        leaves.append(members.filter(~col("is_open")))
        if nodes.table.filter("is_open").isEmpty():
            break
        parents = (
            members.filter("is_open")
            .groupBy("doc")
            .agg(collect_list("node").alias("parents"))
        )
        active_signatures = Lookup(parents.select("doc"), "doc").join(signatures)
        frontier = materialize(active_signatures.join(parents, "doc"), "frontier")

    leaves = reduce(DataFrame.union, leaves)
    large_groups = leaves.filter(col("size") > leaf_size).select("node", "doc", "first")
    small_groups = _group_similar_leaf_members(
        leaves.filter(col("size") <= leaf_size), sets, threshold
    )
    return materialize(large_groups.union(small_groups), "groups")


def _descend_trees(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Assign each document to nodes `LEVELS_PER_PASS` levels below its parents and compute its votes."""
    min_children, extra_child_prob = divmod(1 / threshold, 1)
    for batch in split_batches_by_rows(batches):
        signatures = unpack_rows(batch["signature"], np.uint16)
        parents = batch["parents"].flatten()
        row_indices = np.repeat(
            np.arange(len(batch)), batch["parents"].value_lengths().to_numpy()
        )
        nodes = parents.to_numpy().view(np.uint64)
        parent_indices = np.arange(len(parents))
        positions = nodes % SIGNATURE_SIZE
        for _ in range(LEVELS_PER_PASS):
            child_counts = int(min_children) + (nodes / 2.0**64 < extra_child_prob)
            paths = np.repeat(np.arange(len(nodes)), child_counts)
            branches = (
                np.arange(len(paths)) - (np.cumsum(child_counts) - child_counts)[paths]
            )
            branch_hashes = mix64(nodes[paths] + branches.astype(np.uint64))
            parent_indices = parent_indices[paths]
            # Limit the stride so that no signature position is sampled twice within a pass.
            positions = (
                positions[paths]
                + 1
                + branch_hashes % (SIGNATURE_SIZE // LEVELS_PER_PASS)
            ) % SIGNATURE_SIZE
            nodes = mix64(
                branch_hashes + signatures[row_indices[parent_indices], positions]
            )
        row_indices = row_indices[parent_indices]
        votes = {}
        for name in _VOTE_COLUMNS:
            lookahead = (
                positions + np.arange(1, LEVELS_PER_PASS + 1, dtype=np.uint64)[:, None]
            ) % SIGNATURE_SIZE
            parity = np.bitwise_xor.reduce(signatures[row_indices, lookahead]) & 1
            votes[name], positions = 2 * parity.astype(np.int8) - 1, lookahead[-1]
        yield pa.record_batch(
            {
                "node": nodes.view(np.int64),
                "doc": batch["doc"].take(row_indices),
                **votes,
            }
        )


def _is_dense(threshold: float) -> Column:
    """Check whether a node's members are too similar to split further.

    A node is dense if at least as many members would collide in another pass as if all had threshold
    similarity to a single set. Colliding members cast the same vote, while the remaining votes cancel
    out to within about twice the square root of their count.
    """
    estimated_collisions = least(*map(F.abs, _VOTE_COLUMNS)).cast("double")
    return (
        estimated_collisions**2 - 4 * col("size")
        >= (threshold**LEVELS_PER_PASS * col("size")) ** 2
    )


def _filter_shared_nodes(assignments: DataFrame) -> DataFrame:
    node_stats = assignments.groupBy("node").agg(
        F.count("*").alias("size"),
        F.min("doc").alias("first"),
        bit_xor(xxhash64("doc")).alias("content"),
        *(F.sum(name).alias(name) for name in _VOTE_COLUMNS),
    )
    return node_stats.filter(col("size") > 1)


def _deduplicate_leaves(nodes: DataFrame) -> DataFrame:
    """Keep one leaf per distinct member set, since near-duplicates collide in many leaves."""
    dedup_key = (
        when(col("is_open"), col("node")).otherwise(col("content")).alias("identity")
    )
    return (
        nodes.groupBy("is_open", "size", "first", dedup_key)
        .agg(F.min("node").alias("node"))
        .drop("identity")
    )


def _group_similar_leaf_members(
    leaves: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches):
            sketch = pack_rows(sketches(unpack_rows(batch["signature"], np.uint16)))
            yield batch.select(["doc", "n_shingles"]).append_column("sketch", sketch)

    doc_sketches = sets.mapInArrow(
        compute_sketches, "doc long, n_shingles long, sketch binary"
    )
    members = sort_array(collect_list(struct("doc", "n_shingles", "sketch"))).alias(
        "members"
    )
    leaf_members = (
        leaves.join(doc_sketches, "doc").groupBy("node").agg(members).select("members")
    )
    groups = leaf_members.mapInArrow(
        partial(_split_leaves, threshold=threshold), "docs array<long>"
    ).distinct()
    return groups.select(
        xxhash64("docs").alias("node"), explode("docs").alias("doc"), get("docs", 0)
    )


def _split_leaves(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each leaf and yield the connected components of the candidate pairs."""
    for batch in split_batches_by_rows(batches):
        members = batch["members"].flatten()
        lengths = batch["members"].value_lengths().to_numpy()
        sizes = members.field("n_shingles").to_numpy()
        sketch_words = unpack_rows(members.field("sketch"), np.uint64)
        remaining_in_leaf = (
            np.repeat(np.cumsum(lengths), lengths) - np.arange(len(members)) - 1
        )
        pairs = [np.zeros((2, 0), np.intp)]
        for distance in range(1, lengths.max()):
            pair = np.flatnonzero(remaining_in_leaf >= distance) + [[0], [distance]]
            pair = pair[
                :, sizes[pair].min(axis=0) + 0.5 >= threshold * sizes[pair].max(axis=0)
            ]
            pairs.append(pair[:, may_be_similar(*sketch_words[pair], threshold)])
        labels = component_labels(len(members), *np.hstack(pairs))
        counts = np.bincount(labels)
        order = np.argsort(labels, kind="stable")
        docs = members.field("doc").take(order[counts[labels[order]] > 1])
        offsets = np.cumsum([0, *counts[counts > 1]], dtype=np.int32)
        yield pa.record_batch({"docs": pa.ListArray.from_arrays(offsets, docs)})
