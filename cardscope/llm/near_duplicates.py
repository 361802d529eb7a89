"""Cluster near-duplicate documents using a chosen-path similarity join on word shingles.

Identical shingle sets are deduplicated first. The trees then generate overlapping candidate groups,
which are merged into neighbourhoods so each text is shuffled about once, however many trees found it.
Each neighbourhood is compared on full shingle sets in tiles of bounded size, and each tile emits only
enough links to connect its documents. No stage produces one row per pair.
"""

from collections.abc import Callable
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardscope.llm.batches import split_batches_by_size, encode_utf8
from cardscope.llm.chosen_path import find_candidate_groups
from cardscope.llm.shingle_sets import (
    component_labels,
    similar_pairs,
    compute_minhash_signatures,
)
from cardscope.llm.tables import Lookup, exclude_documents
from cardscope.operators.components import connected_components
from cardscope.storage.scratch import materialize

# A tile compares two blocks of about `block_rows` rows each. A text counts as one row per this many bytes.
_BYTES_PER_ROW = 2048
_COMPARISON_SCHEMA = (
    "neighbourhood long, doc long, reaches long, is_anchored boolean, text binary"
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99,
    leaf_size: int = 32,
    passes: int = 3,
    block_rows: int = 768,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, `n_shingles`, `component_id` and a `kept` flag.

    Words are delimited by ASCII whitespace, with A-Z lowercased. Each document is represented by its
    distinct shingles, or by its whole text if it is shorter than one shingle. Two documents are linked
    if the Jaccard similarity of their full sets is at least `threshold`, and each connected component
    is labelled with its smallest id. Rows with null text, no words or a null id are never linked.
    Duplicate rows get identical results, and other columns are ignored.

    Every link is verified, and identical sets are always linked. Other pairs are found with probability
    `recall` in the worst case: similarity exactly at the threshold, in nodes that stay larger than
    `leaf_size` through all `passes` of four levels each. Typical pairs need only one pass and are
    almost always found.
    """
    if shingle_words < 1 or passes < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "need at least one word per shingle, one pass, and a threshold above 0 and up to 1"
        )
    texts = docs.select(
        col(id_column).cast("long").alias("doc"), encode_utf8(text_column).alias("text")
    )
    signatures = texts.mapInArrow(
        lambda batches: (
            pa.record_batch(
                {
                    "doc": batch["doc"],
                    **compute_minhash_signatures(
                        batch["text"].to_pylist(), shingle_words
                    ),
                }
            )
            for batch in split_batches_by_size(batches)
        ),
        "doc long, n_shingles long, digest binary, signature binary",
    )
    signatures = materialize(
        signatures.withColumn("digest", when(col("doc").isNotNull(), col("digest"))),
        "sets",
    )
    digest_groups = signatures.filter(col("digest").isNotNull()).groupBy("digest")
    digest_groups = materialize(
        digest_groups.agg(F.min("doc").alias("node"), count("*").alias("copies")),
        "copies",
    )
    representatives = _select_representatives(signatures, digest_groups)

    groups = find_candidate_groups(
        representatives, threshold, recall, leaf_size, passes
    )
    compare = _make_tile_comparator(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    candidates = materialize(
        Lookup(_merge_into_neighbourhoods(groups), "doc").join(texts), "candidates"
    )
    labels = _assign_components(
        _verify_candidate_links(candidates, compare, block_rows)
    ).toDF("node", "smallest")

    duplicates = digest_groups.join(labels, "node", "left").filter(
        col("smallest").isNotNull() | (col("copies") > 1)
    )
    duplicates = duplicates.select(
        "digest", "copies", coalesce("smallest", "node").alias("smallest")
    )
    component_id = coalesce("smallest", "doc")
    return (
        Lookup(duplicates, "digest", uses="copies")
        .join(signatures, "left")
        .select("doc", "n_shingles", component_id, component_id.eqNullSafe(col("doc")))
        .toDF(id_column, "n_shingles", "component_id", "kept")
    )


def deduplicate(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Return the document that `find_near_duplicates` keeps from each cluster, with all its columns.

    Among rows that share an id, including exact duplicates, the one whose text sorts first is kept.
    Rows with null text, no words or a null id belong to no cluster, so they are not dropped as
    near-duplicates.
    """
    clusters = find_near_duplicates(
        docs, id_column=id_column, text_column=text_column, **options
    )
    by_id = clusters.dropna(subset=id_column).groupBy(col(id_column).alias("id"))
    id_stats = by_id.agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    duplicates = materialize(
        id_stats.filter(~col("kept") | (col("rows") > 1)), "duplicates"
    )
    unique = exclude_documents(
        docs, duplicates.select(col("id").alias(id_column)), id_column
    )
    repeated_ids = Lookup(
        duplicates.filter("kept").select("id", "rows"), "id", uses="rows"
    )
    if not repeated_ids.size:
        return unique
    rows = docs.select(
        col(id_column).cast("long"), encode_utf8(text_column), struct("*")
    ).toDF("id", "text", "row")
    return unique.union(
        repeated_ids.join(rows)
        .groupBy("id")
        .agg(min_by("row", "text").alias("row"))
        .select("row.*")
    )


def _select_representatives(
    signatures: DataFrame, digest_groups: DataFrame
) -> DataFrame:
    """Return the signature of the lowest-id document for each distinct shingle set."""
    joined = Lookup(
        digest_groups.filter(col("copies") > 1), "digest", uses="copies"
    ).join(signatures.dropna(), "left")
    representatives = joined.filter(coalesce("node", "doc") == col("doc"))
    return representatives.select("doc", "n_shingles", "signature")


def _merge_into_neighbourhoods(groups: DataFrame) -> DataFrame:
    """Merge candidate groups that are within one hop of the same minimum document id, without splitting any group.

    Using a single hop instead of the transitive closure prevents a chain of groups from merging into
    one large neighbourhood. A document's `centrality` is the total size of its groups in that neighbourhood.
    """
    min_neighbours = groups.groupBy("doc").agg(F.min("first").alias("home"))
    merged = groups.join(min_neighbours, "doc").groupBy("node")
    merged = Lookup(
        merged.agg(F.min("home").alias("neighbourhood"), count("*").alias("size")),
        "node",
        uses="size",
    )
    return (
        merged.join(groups)
        .groupBy("neighbourhood", "doc")
        .agg(F.sum("size").alias("centrality"))
    )


def _make_tile_comparator(
    shingle_words: int, threshold: Fraction
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that compares texts in each neighbourhood `tile`, keeping text only for `is_split` rows."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc")
        labels = component_labels(
            len(tile),
            *similar_pairs(tile["text"].to_pylist(), shingle_words, threshold),
        )
        component_ids = tile["doc"].take(labels)
        return pa.table(
            {
                "neighbourhood": tile["neighbourhood"],
                "doc": tile["doc"],
                "reaches": component_ids,
                "is_anchored": pc.is_in(
                    component_ids, component_ids.filter(tile["is_anchor"])
                ),
                "text": pc.if_else(tile["is_split"], tile["text"], None),
            }
        )

    columns = ["neighbourhood", "tile", "doc", "text", "is_anchor", "is_split"]
    return (
        lambda df: df.select(columns)
        .groupBy("neighbourhood", "tile")
        .applyInArrow(compare_tile, _COMPARISON_SCHEMA)
    )


def _verify_candidate_links(
    candidates: DataFrame, compare: Callable[[DataFrame], DataFrame], block_rows: int
) -> DataFrame:
    """Link each `doc` to the smallest id it `reaches` in a tile, giving the same components as all similar pairs.

    Each block is first compared internally and against the anchor, the neighbourhood's most central
    document. Documents connected to the anchor need no comparison with each other, so a large cluster
    of near-duplicates takes linear time. Only unanchored documents are then compared with every other block.
    """
    row_weight = greatest(length("text") / _BYTES_PER_ROW, lit(1.0))

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, ceil(row_weight)).otherwise(0)) / block_rows)

    def assign_block(block_count_column: str) -> Column:
        return pmod(xxhash64("doc"), block_count_column)

    def block_range(end: Column) -> Column:
        return sequence(lit(0), end - 1)

    anchor = max_by("doc", struct("centrality", "doc")).alias("anchor")
    size = count("*").alias("size")
    plans = candidates.groupBy("neighbourhood").agg(
        anchor, count_blocks(lit(True)).alias("blocks"), size
    )
    planned = Lookup(plans, "neighbourhood", uses="size").join(candidates)
    planned = planned.withColumns(
        {"is_anchor": col("doc") == col("anchor"), "is_split": col("blocks") > 1}
    )
    tiles = when(col("is_anchor"), block_range(col("blocks"))).otherwise(
        array(assign_block("blocks"))
    )
    first_pass = materialize(
        compare(planned.withColumn("tile", explode(tiles))), "compared"
    )

    multi_block_docs = first_pass.filter(col("text").isNotNull())
    is_anchored = col("is_anchored")
    plans = multi_block_docs.groupBy("neighbourhood").agg(
        count_blocks(~is_anchored).alias("strays"),
        count_blocks(is_anchored).alias("anchored"),
        size,
    )
    plans = Lookup(plans.filter(col("strays") > 0), "neighbourhood", uses="size")
    links = first_pass.select("doc", "reaches")
    if not plans.size:
        return links
    block = when(is_anchored, col("strays") + assign_block("anchored")).otherwise(
        assign_block("strays")
    )
    partner_blocks = block_range(
        col("strays") + when(is_anchored, 0).otherwise(col("anchored"))
    )
    replicated = plans.join(multi_block_docs).withColumn(
        "partner", explode(partner_blocks)
    )
    tile = sort_array(array(block, "partner"))
    tiled = replicated.withColumns(
        {"tile": tile, "is_anchor": lit(False), "is_split": lit(False)}
    )
    return links.union(materialize(compare(tiled).select("doc", "reaches"), "links"))


def _assign_components(links: DataFrame) -> DataFrame:
    """Label each document with the smallest id in its connected component.

    Tiles have already labelled their local components, so only labels that share a document need merging.
    """
    local_labels = materialize(
        links.groupBy("doc").agg(F.min("reaches").alias("node")), "names"
    )
    label_edges = links.join(local_labels, "doc").select(
        "node", col("reaches").alias("neighbour")
    )
    components = materialize(connected_components(label_edges), "components")
    global_labels = components.join(
        components.groupBy("component").agg(F.min("node").alias("smallest")),
        "component",
    )
    return (
        Lookup(global_labels, "node")
        .join(local_labels, "left")
        .select("doc", coalesce("smallest", "node"))
    )
