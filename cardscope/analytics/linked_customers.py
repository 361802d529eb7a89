"""Connected components of customers linked, directly or transitively, by shared card accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cardscope.functions.columns import not_null, total
from cardscope.operators.components import connected_components
from cardscope.operators.filters import approved_purchases
from cardscope.operators.grids import sum_by_keys, union_by_name
from cardscope.operators.skew import salted_join
from cardscope.periods import ReportWindow
from cardscope.storage.scratch import materialize


def linked_customer_groups(
    holders: DataFrame, purchases: DataFrame, window: ReportWindow
) -> DataFrame:
    """Return each holder with their group's ID (its lowest customer ID), size and approved volume.

    Each account is anchored to its holder with the lowest customer ID. Linking holders only to
    that anchor yields the same components as linking every pair, and counts the account exactly once.
    """
    account_holders = holders.filter(not_null("account_id", "customer_id")).select(
        "account_id", "customer_id"
    )
    account_volumes = sum_by_keys(
        approved_purchases(purchases, window), ["account_id"], ["amount_usd"]
    )
    anchors = account_holders.groupBy("account_id").agg(
        F.min("customer_id").alias("anchor")
    )
    edges = salted_join(account_holders, anchors, ["account_id"]).select(
        col("customer_id").alias("node"), col("anchor").alias("neighbour")
    )
    anchor_metrics = anchors.join(account_volumes, "account_id", "left").select(
        col("anchor").alias("customer_id"), lit(1).alias("accounts"), "amount_usd"
    )
    component_labels = connected_components(edges).withColumnRenamed(
        "node", "customer_id"
    )
    customers = materialize(
        union_by_name(
            account_holders.select("customer_id"), anchor_metrics, component_labels
        )
        .groupBy("customer_id")
        .agg(
            coalesce(F.max("component"), "customer_id").alias("component"),
            F.sum("accounts").alias("accounts"),
            F.sum("amount_usd").alias("amount_usd"),
        ),
        "linked-customers",
    )
    groups = customers.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_customers"),
        total("accounts").alias("group_accounts"),
        total("amount_usd").alias("group_volume_usd"),
    )
    members = customers.select("customer_id", "component")
    return salted_join(members, groups, ["component"]).drop("component")
