"""Raw export ingestion queries that run on a portfolio or a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from cardscope.functions.numbers import cast_decimals_to_double
from cardscope.sources.export_lines import OPERATIONS, load_lines
from cardscope.sources.readers import Data, Portfolio
from cardscope.sources.validation import QUARANTINE, validation_results
from cardscope.storage.scratch import output_store


def purchase_export_load(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Load the export into the operations and quarantine tables, and return one result row per line."""
    store = output_store(spark, out_dir, "purchase-export")
    load_lines(Portfolio.of(spark, data).read("purchase_export"), store)
    return cast_decimals_to_double(
        validation_results(store.read(OPERATIONS), store.read(QUARANTINE), "line_id")
    )
