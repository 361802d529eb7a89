"""Standard corpus settings shared by the predefined queries and the pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from cardscope.llm.mixing import plan_mix, cyclic_weights
from cardscope.llm.quality import QualityModel, fit_quality_model
from cardscope.llm.sharding import assign_hilbert_shards


def is_held_out() -> Column:
    """Flag the 20% of documents that are held out from training for model evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the total word count, cycling source weights 5, 2, 1 and using each document at most twice."""
    return plan_mix(docs, cyclic_weights(5, 2, 1), volume=1.5, max_copies=2)


def stored_size() -> Column:
    """Return the size of a text in bytes, including its separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def shards(docs: DataFrame, size: Column, row_bytes: Column | None = None) -> DataFrame:
    """Assign documents to 16 shards of equal row count that can be pruned by language, source and size."""
    return assign_hilbert_shards(
        docs, ["lang", "source", size], shards=16, row_bytes=row_bytes
    )
