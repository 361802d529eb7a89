"""Test model features and labels, holdout accuracy, and the absence of temporal leakage."""

import random
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardscope import Portfolio, Store
from cardscope.functions.dates import is_on_or_before
from cardscope.functions.numbers import cast_decimals_to_double
from cardscope.models import dormancy, queries, sql
from cardscope.models.daily_forecast import transaction_forecast
from cardscope.models.training import with_score
from cardscope.models.unusual_operations import score_operations
from cardscope.models.uplift import repeat_proposal_uplift
from cardscope.operators.sql import BUYS
from tests.support import (
    WINDOW,
    assert_matches_sql,
    assert_same_rows,
    at,
    create_input_df,
    run_sql,
    get_sample_dir,
    write_tables,
)

DETERMINISTIC_CHECKS = {
    queries.spend_segments: (sql.USAGE_FEATURES, "segment BETWEEN 0 AND 3"),
    queries.early_spend_forecast: (
        sql.FIRST_WEEK_AND_ACTUAL_SPEND,
        "predicted_usd BETWEEN 0 AND 1e30",
    ),
    queries.dormancy_scores: (sql.DORMANCY_OUTCOMES, "score BETWEEN 0 AND 1"),
    queries.conversion_scores: (sql.CONVERSION_OUTCOMES, "score BETWEEN 0 AND 1"),
    queries.transaction_forecast: (
        sql.ACTUAL_DAILY_TRANSACTIONS,
        "forecast BETWEEN 0 AND 1e30",
    ),
}


def run_and_validate(spark, query, data_dir: str) -> pd.DataFrame:
    """Return the query result after checking that deterministic columns match SQL and predictions are in range."""
    reference_sql, range_predicate = DETERMINISTIC_CHECKS[query]
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df.drop(result_df.columns[-1]), data_dir, reference_sql)
    assert result_df.where(f"({range_predicate}) IS NOT TRUE").isEmpty()
    return result_df.toArrow().to_pandas()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("query", DETERMINISTIC_CHECKS)
def test_model_handles_edge_case_rows(spark, odd_dir, query):
    assert len(run_and_validate(spark, query, odd_dir))


def test_segmentation_handles_single_account(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"purchases": "1,MLB,,purchase,approved,,2023-05-01"}
    )
    assert list(run_and_validate(spark, queries.spend_segments, data_dir).segment) == [
        0
    ]


def test_segments_have_lower_inertia_than_single_feature_quartiles(spark):
    accounts_pdf = run_and_validate(
        spark, queries.spend_segments, get_sample_dir("sf0.01")
    )
    features = accounts_pdf[["log_count", "log_ticket", "virtual_share"]]
    scaled = features / features.std()

    def compute_inertia(cluster_labels) -> float:
        return (
            ((scaled - scaled.groupby(cluster_labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled.groupby(accounts_pdf.segment).mean().to_numpy()
    nearest_centroid = (
        ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (
        len(centroids) == 4 and (nearest_centroid == accounts_pdf.segment).mean() >= 0.9
    )
    for feature in scaled:
        assert compute_inertia(accounts_pdf.segment) < compute_inertia(
            pd.qcut(scaled[feature].rank(method="first"), 4, False)
        )


def test_spend_forecast_outperforms_first_week_and_constant_baselines(spark):
    accounts_pdf = run_and_validate(
        spark, queries.early_spend_forecast, get_sample_dir("sf0.1")
    )
    log_spend = np.log1p(
        accounts_pdf[["first_week_usd", "actual_usd", "predicted_usd"]].clip(lower=0)
    )
    mse = ((log_spend.predicted_usd - log_spend.actual_usd) ** 2).mean()
    assert mse < ((log_spend.first_week_usd - log_spend.actual_usd) ** 2).mean()
    assert mse < log_spend.actual_usd.var(ddof=0)


@pytest.mark.parametrize(
    ("query", "outcome", "least_area"),
    [
        (queries.dormancy_scores, "went_dormant", 0.68),
        (queries.conversion_scores, "converted", 0.58),
    ],
)
def test_holdout_scores_meet_minimum_auc_and_are_calibrated(
    spark, query, outcome, least_area
):
    scored_pdf = run_and_validate(spark, query, get_sample_dir("sf0.1"))
    assert compute_roc_auc(scored_pdf.score, scored_pdf[outcome]) >= least_area
    assert abs(scored_pdf.score.mean() - scored_pdf[outcome].mean()) <= 0.1


def test_daily_forecast_outperforms_trailing_four_week_mean(spark):
    data_dir = get_sample_dir("sf0.1")
    daily_pdf = run_and_validate(spark, queries.transaction_forecast, data_dir)
    baseline_sql = f"SELECT site, count(*) / 28 FROM {BUYS} WHERE day BETWEEN '2024-02-02' AND '2024-02-29' GROUP BY site"
    baseline = daily_pdf.site.map(dict(run_sql(data_dir, baseline_sql)[1]))
    assert (daily_pdf.forecast - daily_pdf.actual).abs().sum() < (
        baseline - daily_pdf.actual
    ).abs().sum()


def test_rows_after_cutoff_do_not_leak_into_forecasts_or_scores(
    spark, odd_dir, tmp_path
):
    purchases_df = Portfolio.in_folder(spark, odd_dir).purchases
    history_df = purchases_df.where(is_on_or_before("op_at", WINDOW.end))
    assert_same_rows(
        *[
            transaction_forecast(df, WINDOW.end).drop("actual")
            for df in (purchases_df, history_df)
        ]
    )

    def train_and_score(df, store):
        dormancy.train(df, WINDOW.end, store)
        return dormancy.score(df, WINDOW.end, store).select(
            "account_id", F.round("score", 6)
        )

    assert_same_rows(
        train_and_score(purchases_df, Store(spark, tmp_path / "a")),
        train_and_score(history_df, Store(spark, tmp_path / "b")),
    )
    with pytest.raises(ValueError, match="other features"):
        with_score(
            Store(spark, tmp_path / "a"),
            dormancy.MODEL,
            purchases_df,
            {"amount": col("amount_usd")},
        )


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    rng = random.Random(5)

    def make_operation(account_id: int, **overrides) -> dict:
        profile_index = account_id % 2
        defaults = {
            "account_id": account_id,
            "site": ("MLA", "MLB")[profile_index],
            "card_type": ("virtual", "contactless")[profile_index],
            "amount_usd": Decimal(rng.randint(20, 40) * (1, 10)[profile_index]),
            "op_at": at("2024-01-01")
            + timedelta(days=rng.randrange(60), hours=(10, 22)[profile_index]),
        }
        return defaults | overrides

    # The injected site, card type and hour are common in the portfolio but anomalous for their accounts.
    anomalies = {
        "amount": make_operation(0, amount_usd=Decimal(90_000)),
        "site": make_operation(2, site="MLB"),
        "card_type": make_operation(4, card_type="contactless"),
        "hour": make_operation(6, op_at=at("2024-01-05 22:00")),
    }
    null_rows = [{"account_id": 8}, {}]
    operations = [
        *(make_operation(n % 20) for n in range(2000)),
        *anomalies.values(),
        *null_rows,
    ]
    scored_df = score_operations(
        create_input_df(spark, "accounts", "2,MLA,8,2023-01-01"),
        create_input_df(spark, "purchases", operations),
    )

    ranked_rows = sorted(scored_df.collect(), key=lambda row: -row.score)
    assert {(row.main_reason, row.account_id) for row in ranked_rows[:4]} == {
        (reason, row["account_id"]) for reason, row in anomalies.items()
    }
    assert [row.score for row in ranked_rows if row.op_at is None] == [0, 0]


def test_duplicate_outlier_preserves_scores_and_rare_values_do_not_collide(spark):
    normal_rows = [
        {"account_id": 1, "card_type": "token", "amount_usd": Decimal(20 + n)}
        for n in range(40)
    ]
    rare_rows = [
        {"account_id": 1, "card_type": f"type {n}", "amount_usd": Decimal(30)}
        for n in range(20)
    ]
    outlier = {"account_id": 1, "card_type": "token", "amount_usd": Decimal(90_000)}
    baseline_df, duplicated_df = (
        score_operations(
            create_input_df(spark, "accounts", []),
            create_input_df(
                spark, "purchases", normal_rows + rare_rows + [outlier] * copies
            ),
        )
        for copies in (1, 2)
    )
    assert_same_rows(baseline_df, duplicated_df.distinct())
    assert {
        round(row.card_type_score, 6)
        for row in baseline_df.collect()
        if row.card_type != "token"
    } == {6.675823}


def test_daily_forecast_learns_yearly_seasonality(spark):
    days = [
        at("2020-01-01") + timedelta(days=n)
        for n in range((at("2024-03-01") - at("2020-01-01")).days)
    ]
    base_purchase = {"site": "MLB", "op_type": "purchase", "status": "approved"}
    purchases_df = create_input_df(
        spark,
        "purchases",
        [
            base_purchase | {"op_at": day}
            for day in days
            for _ in range(15 if day.month == 3 else 10)
        ],
    )
    forecasts = (
        transaction_forecast(purchases_df, WINDOW.end).where("site = 'MLB'").collect()
    )
    assert [row.forecast for row in forecasts] == pytest.approx([15] * 28, abs=0.6)


def test_models_use_history_before_2020_and_older_than_one_year(spark, tmp_path):
    purchases_csv = "\n".join(
        f"1,,,purchase,approved,100,{day}"
        for day in ("2019-01-20", "2021-06-01", "2024-02-01")
    )
    [account] = dormancy.build_dormancy_examples(
        create_input_df(spark, "purchases", purchases_csv), WINDOW.end
    ).collect()
    assert (account.first_at, account.purchases, account.went_dormant) == (
        at("2019-01-20"),
        3,
        True,
    )

    data_dir = write_tables(
        tmp_path,
        {
            "accounts": "1,MLB,1,2019-01-01\n2,MLB,1,2024-01-01",
            "purchases": purchases_csv,
        },
    )
    assert queries.early_spend_forecast(spark, data_dir).first().predicted_usd > 50


def test_every_operation_is_scored_exactly_once(spark, odd_dir):
    scored_df = queries.purchase_anomaly_scores(spark, odd_dir)
    operations_df = cast_decimals_to_double(
        Portfolio.in_folder(spark, odd_dir).purchases
    )
    assert_same_rows(scored_df.select(*operations_df.columns), operations_df)
    assert scored_df.where("(score BETWEEN 0 AND 1e9) IS NOT TRUE").isEmpty()


@pytest.mark.parametrize("daily_effect", [0.0, 0.006])
def test_uplift_recovers_known_treatment_effect(spark, daily_effect):
    """Simulate customers whose daily conversion probability rises by a known amount after a repeat proposal."""
    rng, start = random.Random(11), at("2023-03-01")
    proposals = []
    accounts = []
    holders = []
    exposed_days = 0
    for customer_id in range(8000):
        repeat_day = rng.randrange(35, 300) if rng.random() < 0.5 else None
        proposals.append(
            {
                "customer_id": customer_id,
                "site": "MLB",
                "product_id": 1,
                "created_at": start,
            }
        )
        for day in range(366):
            common_fields = {
                "site": "MLB",
                "product_id": 1,
                "created_at": start + timedelta(days=day),
            }
            if day == repeat_day:
                proposals.append({"customer_id": customer_id, **common_fields})
            is_exposed = repeat_day is not None and 0 <= day - repeat_day <= 30
            exposed_days += is_exposed
            if rng.random() < (0.02 if day < 14 else 0.001) + daily_effect * is_exposed:
                accounts.append({"account_id": customer_id, **common_fields})
                holders.append(
                    {
                        "account_id": customer_id,
                        "customer_id": customer_id,
                        "holder_role": "primary",
                    }
                )
                break

    [result] = repeat_proposal_uplift(
        create_input_df(spark, "proposals", proposals * 2),
        create_input_df(spark, "account_holders", holders * 2),
        create_input_df(spark, "accounts", accounts * 2),
        WINDOW,
    ).collect()
    assert result.repeat_offers == len(proposals) - 8000
    assert result.exposed_days == exposed_days
    assert (
        abs(result.additional_accounts - daily_effect * exposed_days)
        < 3 * result.standard_error
        < 80
    )
