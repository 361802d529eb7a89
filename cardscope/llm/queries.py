"""Predefined corpus queries. Each applies one operator to a full table in a data directory and summarizes the result."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    crc32,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from cardscope.llm import recipe, warc
from cardscope.llm.decontamination import find_benchmark_matches
from cardscope.llm.language import fit_language_model, identify_languages
from cardscope.llm.license_templates import BASE_PHRASES
from cardscope.llm.licenses import scan_licenses
from cardscope.llm.near_duplicates import find_near_duplicates
from cardscope.llm.neighbours import find_nearest_neighbours
from cardscope.llm.quality import score_quality
from cardscope.llm.surrogates import pseudonymize
from cardscope.llm.tables import Lookup, read_table
from cardscope.llm.vector_index import build_index
from cardscope.storage.scratch import materialize, output_folder


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions and labels, all licence labels and the highest coverage."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on labels outside the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_quality(
        docs, recipe.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scores.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by row count. Null text is treated as empty."""
    docs = read_table(spark, data_dir, "documents")
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    doc_metadata = docs.select(
        "doc_id", "lang", "source", recipe.stored_size().alias("size"), checksum
    )
    return recipe.shards(doc_metadata, col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on documents outside the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~recipe.is_held_out()))
    )
    return predictions.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write all pages to WARC files, then read them back to report each capture's payload metadata and revisit target."""
    path = output_folder(spark, out_dir, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), path, captured_at or datetime.now(UTC)
    )
    records = materialize(warc.read_records(spark, path, payloads=False), "records")
    captures = warc.assemble_captures(records).select(
        get("metadata", 0)["fields"]["page-id"].cast("long").alias("page_id"),
        *(
            f"response.{name}"
            for name in ("record_type", "payload_bytes", "payload_digest", "target_uri")
        ),
        coalesce("response.refers_to", "response.record_id").alias("holder"),
        get("requests", 0)["start_line"].alias("request_line"),
    )
    captures = materialize(captures.filter(col("record_type").isNotNull()), "captures")
    is_response = col("record_type") == "response"
    original_response = F.max(
        when(is_response, struct("page_id", "payload_bytes", "payload_digest"))
    ).alias("held")
    response_lookup = Lookup(
        captures.groupBy("holder").agg(original_response, count("*").alias("uses")),
        "holder",
        uses="uses",
    )
    return response_lookup.join(captures).select(
        "page_id",
        "held.payload_bytes",
        "held.payload_digest",
        "record_type",
        when(~is_response, col("held.page_id")).alias("refers_to"),
        "target_uri",
        "request_line",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    return recipe.plan_standard_mix(read_table(spark, data_dir, "documents")).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
    )


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Return each document's pseudonymized text, with the number and types of PII mentions replaced."""
    pseudonymized = pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )
    return pseudonymized.withColumn("kinds", array_join("kinds", ","))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams and flag the document to keep in each group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of benchmark items found in each document and the span of the best match."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    best_match = F.min(
        struct(-col("similarity"), "first_word", "item_id", "last_word", "similarity")
    )
    match_summary = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), best_match.alias("closest")
    )
    return (
        docs.select("doc_id")
        .join(match_summary, "doc_id", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            coalesce("closest.similarity", lit(0.0)).alias("similarity"),
            "closest.item_id",
            "closest.first_word",
            "closest.last_word",
        )
    )
