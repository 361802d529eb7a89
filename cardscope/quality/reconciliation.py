"""Classify every source row by outcome and reconcile the counts with the marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from cardscope.functions.columns import total
from cardscope.functions.dates import is_on_or_after, is_on_or_before
from cardscope.operators.filters import is_approved, is_purchase, on_sites
from cardscope.operators.grids import sum_by_keys, union_by_name
from cardscope.periods import ReportWindow
from cardscope.sources.schemas import EVENT_TIME

# Maps each source table to the mart and measure column that count its rows.
MART_MEASURE_BY_SOURCE = {
    "proposals": ("first_vs_repeat", "proposals"),
    "accounts": ("monthly_issuance", "issued"),
    "purchases": ("monthly_volume", "transactions"),
}


class ReconciliationError(ValueError):
    """Raised when a mart's total does not match the expected source row count."""


def row_outcomes(tables: Mapping[str, DataFrame], window: ReportWindow) -> DataFrame:
    """Count rows, and sum purchase amounts, by table and first matching outcome.

    "hidden_site" rows are in the marts but excluded from reports; "reported" rows are in both.
    """
    return union_by_name(
        *[_count_by_outcome(name, df, window) for name, df in tables.items()]
    )


def reconcile_marts(outcomes: DataFrame, marts: Mapping[str, DataFrame]) -> None:
    """Raise `ReconciliationError` unless each mart's total equals its reported plus hidden-site rows."""
    in_marts = col("outcome").isin("reported", "hidden_site")
    row_counts = union_by_name(
        outcomes.filter(in_marts).select(
            "table_name", col("row_count").alias("expected")
        ),
        *[
            marts[mart].select(
                lit(table).alias("table_name"), col(column).alias("counted")
            )
            for table, (mart, column) in MART_MEASURE_BY_SOURCE.items()
        ],
    )
    table_totals = sum_by_keys(row_counts, ["table_name"], ["expected", "counted"])
    mismatches = [
        f"{table} has {expected} rows for {MART_MEASURE_BY_SOURCE[table][0]}, which counts {actual}"
        for table, expected, actual in sorted(table_totals.collect())
        if expected != actual
    ]
    if mismatches:
        raise ReconciliationError("; ".join(mismatches))


def _count_by_outcome(
    table_name: str, df: DataFrame, window: ReportWindow
) -> DataFrame:
    event_time = EVENT_TIME[table_name]
    has_amounts = table_name == "purchases"
    is_eligible = (
        (is_purchase() & is_approved()).eqNullSafe(True) if has_amounts else lit(True)
    )
    outcome = (
        when(col(event_time).isNull(), "undated")
        .when(~is_on_or_after(event_time, window.start), "before_window")
        .when(~is_on_or_before(event_time, window.end), "after_window")
        .when(~is_eligible, "not_approved_purchase")
        .when(on_sites(), "reported")
        .otherwise("hidden_site")
    )
    amount_aggs = [total("amount_usd").alias("amount_usd")] if has_amounts else []
    return df.groupBy(
        lit(table_name).alias("table_name"), outcome.alias("outcome")
    ).agg(count("*").alias("row_count"), *amount_aggs)
