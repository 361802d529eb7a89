"""Row filters for report windows, approved purchases and report slices."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring

from cardscope.domain import ALL, SITES
from cardscope.functions.columns import all_of
from cardscope.functions.dates import is_in_window
from cardscope.periods import ReportWindow, month_end


def filter_trailing_months(
    df: DataFrame, time_col: str, run_date: date, months: int = 12
) -> DataFrame:
    """Filters to rows dated in the last complete calendar months before `run_date`."""
    return df.filter(is_in_window(time_col, ReportWindow.trailing(run_date, months)))


def is_purchase() -> Column:
    return col("op_type") == "purchase"


def is_refund() -> Column:
    return col("op_type") == "refund"


def is_approved() -> Column:
    return col("status") == "approved"


def on_sites(sites: Iterable[str] = SITES) -> Column:
    return col("site").isin(list(sites))


def approved_purchases(
    operations: DataFrame, window: ReportWindow | None = None
) -> DataFrame:
    """Filters to approved purchases, the operations that count as volume, optionally within a window.

    Strings must match exactly. Refunds and other operations are dropped, not netted.
    """
    approved = operations.filter(is_purchase() & is_approved())
    return (
        approved if window is None else approved.filter(is_in_window("op_at", window))
    )


@dataclass(frozen=True)
class Slice:
    """A combination of report filter values.

    Month bounds are inclusive `YYYY-MM` strings; None means unbounded. None or "all" disables the
    product or card type filter. An empty `sites` matches no rows.
    """

    sites: tuple[str, ...] = SITES
    month_from: str | None = None
    month_to: str | None = None
    product_name: str | None = None
    card_type: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.sites, str):
            raise TypeError("sites takes a sequence of site codes, not a single text")
        distinct_sites = dict.fromkeys(
            site for site in self.sites or () if site is not None
        )
        object.__setattr__(self, "sites", tuple(distinct_sites))

    def narrow(self, window: ReportWindow) -> ReportWindow:
        """Intersects the window with the slice's months, or returns its first day if they do not overlap."""
        selected_months = [
            month
            for month, key in zip(window.months, window.month_keys, strict=True)
            if (self.month_from is None or key >= self.month_from)
            and (self.month_to is None or key <= self.month_to)
        ]
        if not selected_months:
            return ReportWindow(window.start, window.start)
        return ReportWindow(
            max(selected_months[0], window.start),
            min(month_end(selected_months[-1]), window.end),
        )


# The report's default filters: the known sites and all months, products and card types.
DEFAULT_SLICE = Slice()


def slice_rows(mart: DataFrame, report_slice: Slice) -> DataFrame:
    """Filters a mart to the rows in a slice.

    Sites and months apply to every mart. Product and card type only apply to marts that have the
    column, so the product filter does not affect volume and the card type filter does not affect issuance.
    """
    conditions = [on_sites(report_slice.sites)]
    if report_slice.month_from is not None:
        conditions.append(col("month") >= report_slice.month_from)
    if report_slice.month_to is not None:
        conditions.append(col("month") <= report_slice.month_to)
    for column, value in (
        ("product_name", report_slice.product_name),
        ("card_type", report_slice.card_type),
    ):
        if value not in (None, ALL) and column in mart.columns:
            conditions.append(col(column) == value)
    return with_month_text(mart).filter(all_of(conditions))


def with_month_text(mart: DataFrame) -> DataFrame:
    """Normalizes `month` to a `YYYY-MM` string, so that marts which store it as a date can be sliced too."""
    return mart.withColumn("month", substring(col("month").cast("string"), 1, 7))
