"""Check the product IDs in the source tables against the product name mapping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cardscope.domain import PRODUCT_NAMES
from cardscope.functions.labels import add_product_names
from cardscope.operators.grids import sum_by_keys, union_by_name


def product_usage(proposals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each product ID in use, including null, with its name and row count in each table."""
    count_cols = ["proposal_rows", "account_rows"]
    occurrences = union_by_name(
        proposals.select("product_id", lit(1).alias("proposal_rows")),
        accounts.select("product_id", lit(1).alias("account_rows")),
    )
    is_known = coalesce(col("product_id").isin(*PRODUCT_NAMES), lit(False)).alias(
        "is_known"
    )
    return add_product_names(
        sum_by_keys(occurrences, ["product_id"], count_cols).select(
            "product_id", is_known, *count_cols
        )
    )
