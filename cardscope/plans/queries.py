"""Entry points that compute the report's KPIs and series from a portfolio or a Parquet directory.

These build the required marts on demand. To filter published marts, see `cardscope.jobs.report`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardscope.functions.numbers import cast_decimals_to_double
from cardscope.operators import grids
from cardscope.operators.filters import DEFAULT_SLICE, Slice, on_sites, slice_rows
from cardscope.periods import DEFAULT_RUN_DATE, ReportWindow
from cardscope.plans import reports, slices
from cardscope.plans.marts import (
    MARTS,
    MartSettings,
    build_adoption_rate,
    build_first_vs_repeat,
    proposal_cells,
)
from cardscope.sources.readers import Data, Portfolio
from cardscope.storage.scratch import materialize, output_store

EXAMPLE_SLICE = Slice(("MLA", "MLB"), "2023-05", "2023-11", "Full Brasil", "virtual")

_TOTAL_MARTS = ("first_vs_repeat", "monthly_issuance", "monthly_volume")


def _build_marts(
    spark: SparkSession, data: Data, run_date: date, report_slice: Slice, *names: str
) -> list[DataFrame]:
    """Build the named marts for the slice's months only. A month's rows do not depend on the window."""
    portfolio = Portfolio.of(spark, data)
    settings = MartSettings(report_slice.narrow(ReportWindow.trailing(run_date)))
    return [MARTS[name].build(portfolio, settings) for name in names]


def _build_kpi_marts(
    spark: SparkSession, data: Data, run_date: date, report_slice: Slice | None = None
) -> list[DataFrame]:
    """Build the four KPI marts for the given slice, or for use with any slice if none is given.

    Two of them need the full proposal history, so it is scanned once into a small shared table.
    """
    effective_slice = report_slice or DEFAULT_SLICE
    settings = MartSettings(effective_slice.narrow(ReportWindow.trailing(run_date)))
    history = MARTS["first_vs_repeat"].inputs(Portfolio.of(spark, data), settings)[
        "proposals"
    ]
    history = history.filter(on_sites(report_slice.sites)) if report_slice else history
    proposal_counts = materialize(
        proposal_cells(history, settings.window), "proposal-cells"
    )
    issuance, volume = _build_marts(
        spark, data, run_date, effective_slice, "monthly_issuance", "monthly_volume"
    )
    return [
        build_first_vs_repeat(proposal_counts),
        issuance,
        volume,
        build_adoption_rate(proposal_counts, issuance),
    ]


def kpi_totals(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    report_slice: Slice = DEFAULT_SLICE,
) -> DataFrame:
    """Return the five KPI totals: all, first and repeat proposals, accounts issued and volume."""
    marts = _build_marts(spark, data, run_date, report_slice, *_TOTAL_MARTS)
    return cast_decimals_to_double(reports.kpi_totals(*marts, report_slice))


def mean_adoption(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    report_slice: Slice = DEFAULT_SLICE,
) -> DataFrame:
    """Return the adoption KPI: the unweighted mean of the sites' positive monthly rates."""
    [mart] = _build_marts(spark, data, run_date, report_slice, "adoption_rate")
    return cast_decimals_to_double(reports.mean_adoption(mart, report_slice))


def kpi_display(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    report_slice: Slice = DEFAULT_SLICE,
) -> DataFrame:
    """Return the six headline KPIs as rows with compact display labels."""
    *marts, adoption = _build_kpi_marts(spark, data, run_date, report_slice)
    totals = reports.kpi_totals(*marts, report_slice)
    return reports.kpi_display(totals, reports.mean_adoption(adoption, report_slice))


def series_first_vs_repeat(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    report_slice: Slice = DEFAULT_SLICE,
) -> DataFrame:
    """Return the chart series of first and repeat proposals per month."""
    [mart] = _build_marts(spark, data, run_date, report_slice, "first_vs_repeat")
    return reports.series_first_vs_repeat(mart, report_slice)


def series_issuance(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    report_slice: Slice = DEFAULT_SLICE,
) -> DataFrame:
    """Return the chart series of accounts issued per month and site, filling gaps with 0."""
    [mart] = _build_marts(spark, data, run_date, report_slice, "monthly_issuance")
    return reports.series_issuance(mart, report_slice)


def series_volume(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    report_slice: Slice = DEFAULT_SLICE,
) -> DataFrame:
    """Return the chart series of approved volume per month and site, in whole dollars."""
    [mart] = _build_marts(spark, data, run_date, report_slice, "monthly_volume")
    return reports.series_volume(mart, report_slice)


def series_early_spend(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    report_slice: Slice = DEFAULT_SLICE,
) -> DataFrame:
    """Return the chart series of mean early spend per issue month and product, weighting sites equally."""
    [mart] = _build_marts(spark, data, run_date, report_slice, "early_spend")
    # Materialize because the series reads the mart twice, for its month axis and its data points.
    materialized = materialize(slice_rows(mart, report_slice), "early-spend")
    return cast_decimals_to_double(
        reports.series_early_spend(materialized, report_slice)
    )


def series_adoption(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    report_slice: Slice = DEFAULT_SLICE,
) -> DataFrame:
    """Return the chart series of adoption rate per month and site. Missing rates are null, not 0."""
    [mart] = _build_marts(spark, data, run_date, report_slice, "adoption_rate")
    return cast_decimals_to_double(reports.series_adoption(mart, report_slice))


def series_wide(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    report_slice: Slice = DEFAULT_SLICE,
) -> DataFrame:
    """Pivot the issuance series to one column per site, for charts and spreadsheets."""
    series = series_issuance(spark, data, run_date, report_slice)
    wide = grids.pivot_by_category(series, "site", "issued", report_slice.sites)
    return wide.toDF(*[column.lower() for column in wide.columns])


def axis_values(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    report_slice: Slice = DEFAULT_SLICE,
) -> DataFrame:
    """Return the ordered month and product axis values for the early-spend chart."""
    # The issuance mart has the same keys as the early-spend mart and avoids scanning purchases.
    [mart] = _build_marts(spark, data, run_date, report_slice, "monthly_issuance")
    return grids.axis_values(slice_rows(mart, report_slice), "month", "product_name")


def slice_by_product(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    report_slice: Slice = EXAMPLE_SLICE,
) -> DataFrame:
    """Filter the proposals mart by sites, months and product name."""
    [mart] = _build_marts(spark, data, run_date, report_slice, "first_vs_repeat")
    return slice_rows(mart, report_slice)


def slice_by_card(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    report_slice: Slice = EXAMPLE_SLICE,
) -> DataFrame:
    """Filter the volume mart by sites, months and card type."""
    [mart] = _build_marts(spark, data, run_date, report_slice, "monthly_volume")
    return cast_decimals_to_double(slice_rows(mart, report_slice))


def kpis_per_saved_slice(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the six headline KPIs for each saved slice."""
    kpi_facts = slices.kpi_cells(*_build_kpi_marts(spark, data, run_date))
    saved_slices = Portfolio.of(spark, data).read("report_slices")
    return cast_decimals_to_double(slices.kpis_per_slice(kpi_facts, saved_slices))


def kpis_all_filter_choices(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish a lookup table of the headline KPIs for every available filter combination."""
    kpi_facts = slices.kpi_cells(
        *_build_kpi_marts(spark, data, run_date, DEFAULT_SLICE)
    )
    lookup = slices.kpis_for_all_filter_combinations(
        kpi_facts, ReportWindow.trailing(run_date)
    )
    store = output_store(spark, out_dir, "kpi-lookup")
    return cast_decimals_to_double(store.publish("kpi_lookup", lookup))
