"""Test invariants across marts and reports that must hold for any input."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from cardscope import Portfolio, Slice
from cardscope.plans import marts, reports
from tests.support import WINDOW, assert_same_rows, create_input_df, collect_rows

_PROPOSALS = st.lists(
    st.fixed_dictionaries(
        {
            "customer_id": st.none() | st.integers(1, 4),
            "site": st.sampled_from([None, "MLA", "MLB", ""]),
            "product_id": st.sampled_from([None, 1, 10]),
            "created_at": st.none()
            | st.datetimes(datetime(2023, 1, 1), datetime(2023, 6, 1)),
        }
    ),
    min_size=10,
    max_size=40,
)


def total(df, column: str) -> int:
    return sum(row[column] for row in df.collect())


@settings(max_examples=5, deadline=None, database=None)
@given(_PROPOSALS)
def test_counts_are_consistent_across_marts(spark, proposal_rows):
    proposals_df = create_input_df(spark, "proposals", proposal_rows)
    accounts_df = create_input_df(
        spark,
        "accounts",
        [{**row, "account_id": n} for n, row in enumerate(proposal_rows)],
    )
    in_window_count = sum(
        row["created_at"] is not None and row["created_at"].month >= 3
        for row in proposal_rows
    )

    mart_rows = marts.first_vs_repeat(proposals_df, WINDOW).collect()
    assert all(
        0
        <= row.first_proposals
        == row.proposals - row.repeat_proposals
        <= row.proposals
        for row in mart_rows
    )
    assert sum(row.proposals for row in mart_rows) == in_window_count
    assert (
        total(marts.adoption_rate(proposals_df, accounts_df, WINDOW), "issued")
        == in_window_count
    )
    cohorts_df = marts.early_spend(
        accounts_df, create_input_df(spark, "purchases", []), WINDOW
    )
    assert_same_rows(
        cohorts_df.drop("avg_spend_usd"), marts.monthly_issuance(accounts_df, WINDOW)
    )


def test_series_and_site_subtotals_sum_to_kpi_totals(spark, odd_dir):
    portfolio = Portfolio.in_folder(spark, odd_dir)
    proposals_df = marts.first_vs_repeat(portfolio.proposals, WINDOW)
    issuance_df = marts.monthly_issuance(portfolio.accounts, WINDOW)
    volume_df = marts.monthly_volume(portfolio.purchases, WINDOW)

    def get_totals(*sites: str):
        return reports.kpi_totals(
            proposals_df, issuance_df, volume_df, Slice(sites)
        ).first()

    grand_totals = get_totals("MLA", "MLB", "MLM")
    assert (
        tuple(map(sum, zip(get_totals("MLA", "MLM"), get_totals("MLB"), strict=True)))
        == grand_totals
    )
    assert total(reports.series_issuance(issuance_df), "issued") == grand_totals.issued
    assert (
        total(reports.series_first_vs_repeat(proposals_df), "first_proposals")
        == grand_totals.first_proposals
    )


def test_marts_do_not_depend_on_row_order_or_partitioning(spark, odd_dir):
    portfolio = Portfolio.in_folder(spark, odd_dir)
    for mart in marts.MARTS.values():
        input_dfs = {table: portfolio.read(table) for table in mart.reads}
        shuffled_dfs = {table: df.repartition(13) for table, df in input_dfs.items()}
        assert_same_rows(
            mart.plan(**shuffled_dfs, window=WINDOW),
            collect_rows(mart.plan(**input_dfs, window=WINDOW)),
        )
