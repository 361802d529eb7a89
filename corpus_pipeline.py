"""Pipeline that turns raw documents into training shards.

Each stage takes a SparkSession, the previous stage's output and the corpus data directory. Every
stage except the last preserves the input schema, including extra columns. Texts are never
truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cardscope.llm import recipe
from cardscope.llm.decontamination import find_benchmark_matches
from cardscope.llm.mixing import apply_mix_plan
from cardscope.llm.near_duplicates import deduplicate
from cardscope.llm.quality import filter_by_quality
from cardscope.llm.sharding import write_shards
from cardscope.llm.tables import read_table, exclude_documents
from cardscope.session import spark_session
from cardscope.storage.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the `labels` table.

    Null and empty texts get the classifier's baseline score, and identical texts get the same
    prediction. If there are no labels, all documents are kept.
    """
    return filter_by_quality(
        docs, recipe.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Clustering uses five-word shingles and a Jaccard similarity threshold of 0.8. Duplicate rows are
    kept once. Null texts and texts with no words are not clustered and are all kept.
    """
    return deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, and all rows sharing their IDs.

    Null and empty texts are kept. If the benchmark is empty, all documents are kept.
    """
    return exclude_documents(
        docs, find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting zero, one or two copies of each document.

    Null is treated as a separate source. Texts with no words get only their source's guaranteed
    copies, and duplicate rows are treated identically.
    """
    return apply_mix_plan(recipe.plan_standard_mix(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order documents along a Hilbert curve and add `curve_index`, `shard` and `slot`.

    Nulls sort first, ties are broken by a hash of the ID, and each copy of a document gets its own slot.
    """
    return recipe.shards(docs, recipe.stored_size(), row_bytes=recipe.stored_size())


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turns raw documents into training shards."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="new folder that gets one subfolder per shard")
    args = parser.parse_args()
    write_shards(run(spark_session(), args.data), args.out)


if __name__ == "__main__":
    main()
