"""Deduplicates accounts and selects their primary holders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_date

from cardscope.functions.columns import not_null


def nulls_last(column: str) -> list[Column]:
    """Returns struct fields that make `min` order the column's nulls last."""
    return [col(column).isNull().alias(f"no_{column}"), col(column)]


def original_accounts(accounts: DataFrame) -> DataFrame:
    """Deduplicates accounts, keeping the row with the earliest `created_at`, and adds `issue_date`.

    Ties are broken by site, then product, ascending with nulls last. Rows with a null id or timestamp are dropped.
    """
    sort_key = struct("created_at", *nulls_last("site"), *nulls_last("product_id"))
    return (
        accounts.filter(not_null("account_id", "created_at"))
        .groupBy("account_id")
        .agg(F.min(sort_key).alias("first"))
        .select("account_id", "first.site", "first.product_id", "first.created_at")
        .withColumn("issue_date", to_date("created_at"))
    )


def primary_holders(holders: DataFrame) -> DataFrame:
    """Returns (account, customer) pairs with non-null ids and the role "primary". May contain duplicates."""
    is_primary = not_null("account_id", "customer_id") & (
        col("holder_role") == "primary"
    )
    return holders.filter(is_primary).select("account_id", "customer_id")
