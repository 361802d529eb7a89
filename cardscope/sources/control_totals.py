"""Control totals for reconciling copies of a source across locations and formats."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from cardscope.operators.grids import union_by_name
from cardscope.sources.readers import Portfolio, Source


def compare_proposal_sources(
    spark: SparkSession, sources: Mapping[str, Source]
) -> DataFrame:
    """Compute control totals per site for each copy of the proposals, labelled by `source_format`.

    All totals match when the copies were written and read without data loss.
    """
    source_dfs = [
        Portfolio(spark, {"proposals": source}).proposals.withColumn(
            "source_format", lit(label)
        )
        for label, source in sources.items()
    ]
    return (
        union_by_name(*source_dfs)
        .groupBy("source_format", "site")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            count_distinct("product_id").alias("products"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
