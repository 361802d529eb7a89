import math
from collections import Counter

import pytest

from cardscope import Portfolio, Store
from cardscope.operators.sql import BUYS, ORIGINAL_ACCOUNTS
from cardscope.operators.sql import WINDOW as IN_WINDOW
from cardscope.sketches import queries, sql
from cardscope.sketches.panel import sample_account_panel
from cardscope.sketches.tickets import QUANTILES
from tests.support import (
    WINDOW,
    assert_same_rows,
    collect_rows,
    run_sql,
    get_sample_dir,
)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return get_sample_dir("sf0.1") if request.param == "sample" else odd_dir


@pytest.mark.parametrize(
    ("query", "exact_sql"),
    [
        (queries.approx_active_accounts, sql.EXACT_ACTIVE_ACCOUNTS),
        (queries.approx_customer_reach, sql.EXACT_CUSTOMER_REACH),
    ],
    ids=["accounts", "customers"],
)
def test_distinct_counts_are_within_five_percent(
    spark, data_dir, tmp_path, query, exact_sql
):
    estimates = {
        row[:-1]: row[-1]
        for row in collect_rows(query(spark, data_dir, out_dir=tmp_path))
    }
    exact_counts = {row[:-1]: row[-1] for row in run_sql(data_dir, exact_sql)[1]}
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact_counts.items()
    )

    store = Store(spark, tmp_path)
    assert all(
        len(row.sketch) <= 17_000 for row in store.read(store.table_names[0]).collect()
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        f"""SELECT month, site, card_type, list(amount_usd) FROM {BUYS}
            WHERE day {IN_WINDOW} AND amount_usd IS NOT NULL GROUP BY ALL""",
    )
    amounts_by_group = {
        group[:3]: [float(amount) for amount in group[3]] for group in groups
    }
    results = queries.approx_ticket_quantiles(spark, data_dir).collect()
    assert len(results) == len(amounts_by_group)
    for row in results:
        amounts = amounts_by_group[row[:3]]
        assert row.amounts == len(amounts) and row.p50_usd <= row.p90_usd <= row.p99_usd
        for column, quantile in QUANTILES.items():
            assert row[column] in amounts
            assert (
                sum(amount < row[column] for amount in amounts)
                <= (quantile + 0.005) * row.amounts + 1
            )
            assert (
                sum(amount <= row[column] for amount in amounts)
                >= (quantile - 0.005) * row.amounts - 1
            )


def test_panel_samples_ten_percent_per_stratum_and_is_representative(spark, data_dir):
    _, accounts = run_sql(
        data_dir,
        f"""SELECT account_id, site, product_id,
                   (SELECT count(*) FROM {BUYS} b WHERE b.account_id = a.account_id AND b.day {IN_WINDOW})
            FROM {ORIGINAL_ACCOUNTS} a""",
    )
    stratum_sizes = Counter(account[1:3] for account in accounts)
    panel = queries.account_panel_sample(spark, data_dir).collect()
    sample_sizes = Counter(row[1:3] for row in panel)

    assert sample_sizes == {
        stratum: math.ceil(size / 10) for stratum, size in stratum_sizes.items()
    }
    assert all(
        row.weight == stratum_sizes[row[1:3]] / sample_sizes[row[1:3]] for row in panel
    )
    assert len({(*row[:3], row.transactions) for row in panel} & set(accounts)) == len(
        panel
    )
    weighted_share = sum(row.weight for row in panel if row.transactions) / len(
        accounts
    )
    true_share = sum(account[3] > 0 for account in accounts) / len(accounts)
    assert abs(weighted_share - true_share) <= 2.5 / math.sqrt(len(panel))


def test_panel_depends_on_seed_but_not_row_order(spark, odd_dir):
    portfolio = Portfolio.in_folder(spark, odd_dir)
    panel = collect_rows(
        sample_account_panel(portfolio.accounts, portfolio.purchases, WINDOW)
    )
    assert_same_rows(
        sample_account_panel(
            portfolio.accounts.repartition(7), portfolio.purchases, WINDOW
        ),
        panel,
    )
    assert set(
        collect_rows(
            sample_account_panel(
                portfolio.accounts, portfolio.purchases, WINDOW, seed=1
            )
        )
    ) != set(panel)
