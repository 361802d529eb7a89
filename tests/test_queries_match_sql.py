"""Test every deterministic query against its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from cardscope.catalog import PACKAGES, discover_queries
from tests.support import assert_matches_sql, get_sample_dir

QUERIES = discover_queries()

# Queries that return estimates, samples or serialized text are tested separately.
NONDETERMINISTIC_QUERIES = {
    "mart_json_export",
    "approx_active_accounts",
    "approx_customer_reach",
    "approx_ticket_quantiles",
    "account_panel_sample",
    "spend_segments",
    "early_spend_forecast",
    "dormancy_scores",
    "conversion_scores",
    "transaction_forecast",
    "purchase_anomaly_scores",
    "repeat_proposal_uplift",
}
_SQL_NAMES = {
    "dashboard_report": "FULL_REPORT",
    "approx_heavy_accounts": "HEAVY_ACCOUNTS",
}


def get_reference_sql(query_name: str) -> str:
    constant_name = _SQL_NAMES.get(query_name, query_name.upper())
    modules = (import_module(f"cardscope.{package}.sql") for package in PACKAGES)
    return next(
        getattr(module, constant_name)
        for module in modules
        if hasattr(module, constant_name)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    data_dirs = {
        "sample": get_sample_dir("sf0.001"),
        "odd": odd_dir,
        "empty": empty_dir,
    }

    def compare_to_sql(name: str, data: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[data]),
            data_dirs[data],
            get_reference_sql(name),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(compare_to_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(NONDETERMINISTIC_QUERIES))
def test_nondeterministic_query_handles_empty_input(spark, empty_dir, name):
    calendar_row_counts = {"approx_customer_reach": 312, "transaction_forecast": 84}
    assert len(QUERIES[name](spark, empty_dir).collect()) == calendar_row_counts.get(
        name, 0
    )


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in NONDETERMINISTIC_QUERIES]
)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
