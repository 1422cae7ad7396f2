"""Tests that the models beat simple baselines on holdout data without label leakage."""

import numpy as np
import pandas as pd
import pytest

from settlebook.learning import queries
from settlebook.learning.category_codes import predict_mcc_codes
from tests.builders import utc_timestamp, make_settlement, transaction, write_tables
from tests.history import generate_history

PREDICTION_QUERIES = [
    queries.chargeback_risk_model,
    queries.merchant_churn_model,
    queries.volume_forecast,
    queries.settlement_delay_model,
    queries.merchant_segments,
    queries.missing_mcc_model,
    queries.match_unlisted_batches,
]


@pytest.fixture(scope="module")
def history():
    return generate_history()


@pytest.fixture(scope="module")
def folder(history, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("history"), **history.tables)


@pytest.fixture(scope="module")
def sales(history):
    transactions = pd.DataFrame(history.tables["raw_transactions"]).drop_duplicates(
        "transaction_id"
    )
    return transactions.assign(
        day=transactions.created_at.dt.strftime("%Y-%m-%d")
    ).set_index("transaction_id")


@pytest.fixture
def altered(history, tmp_path):
    """Return a function that writes the history with a transform applied to one table's rows."""
    return lambda name, transform: write_tables(
        tmp_path, **{**history.tables, name: transform(history.tables[name])}
    )


def run_prediction_query(spark, query, folder, *key) -> pd.DataFrame:
    result = (
        query(spark, folder).toArrow().to_pandas().set_index(list(key)).sort_index()
    )
    assert result.index.is_unique
    return result


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_chargeback_model_beats_payment_method_baseline(spark, folder, sales, altered):
    scored = run_prediction_query(
        spark, queries.chargeback_risk_model, folder, "transaction_id"
    )
    train = sales[sales.day < "2026-03-01"]
    assert set(scored.index) == set(sales.index) - set(train.index)
    assert scored.risk.between(0, 1).all()
    method_rates = (train.status == "chargeback").groupby(train.payment_method).mean()
    baseline = sales.payment_method[scored.index].map(method_rates).fillna(0)
    assert (
        roc_auc(scored.risk, scored.is_chargeback)
        > roc_auc(baseline, scored.is_chargeback) + 0.02
    )

    def mask_holdout_labels(rows):
        return [
            (
                {**row, "status": "captured"}
                if row["created_at"] >= utc_timestamp("2026-03-01")
                else row
            )
            for row in rows
        ]

    masked = run_prediction_query(
        spark,
        queries.chargeback_risk_model,
        altered("raw_transactions", mask_holdout_labels),
        "transaction_id",
    )
    assert np.allclose(masked.risk, scored.risk, atol=1e-3)


def test_churn_model_is_competitive_with_idle_days_and_beats_constant_baseline(
    spark, folder, sales, altered
):
    scored = run_prediction_query(
        spark, queries.merchant_churn_model, folder, "merchant_id"
    )
    active = set(sales.merchant_id[sales.day.between("2026-02-15", "2026-03-31")])
    retained = set(sales.merchant_id[sales.day.between("2026-04-01", "2026-05-15")])
    assert (set(scored.index), set(scored.index[scored.churned])) == (
        active,
        active - retained,
    )
    assert (
        roc_auc(scored.churn_risk, scored.churned)
        > roc_auc(scored.days_idle, scored.churned) - 0.05
    )
    assert ((scored.churn_risk - scored.churned) ** 2).mean() < scored.churned.var(
        ddof=0
    )

    train_folder = altered(
        "raw_transactions",
        lambda rows: [
            row for row in rows if row["created_at"] < utc_timestamp("2026-04-01")
        ],
    )
    without_holdout = run_prediction_query(
        spark, queries.merchant_churn_model, train_folder, "merchant_id"
    )
    assert np.allclose(without_holdout.churn_risk, scored.churn_risk, atol=1e-3)


def test_volume_forecast_beats_recent_mean_baseline(spark, folder, sales, altered):
    forecast = run_prediction_query(
        spark, queries.volume_forecast, folder, "payment_method", "calendar_day"
    )
    assert (
        forecast.actual_transactions.sum()
        == sales.day.between("2026-05-02", "2026-05-15").sum()
    )
    recent = sales[
        sales.day.between("2026-04-04", "2026-05-01") & (sales.index != "huge")
    ].groupby("payment_method")
    for measure, mean in (
        ("transactions", recent.size() / 28),
        ("volume", recent.amount_cents.sum() / 2800),
    ):
        actual = forecast[f"actual_{measure}"].astype(float)
        error = (actual - forecast[f"forecast_{measure}"]).abs().sum()
        assert error < 0.9 * actual.sub(mean, level="payment_method").abs().sum()

    train_folder = altered(
        "raw_transactions",
        lambda rows: [
            row for row in rows if row["created_at"] < utc_timestamp("2026-05-02")
        ],
    )
    without_holdout = run_prediction_query(
        spark, queries.volume_forecast, train_folder, "payment_method", "calendar_day"
    )
    assert len(without_holdout) == 56 and np.allclose(
        without_holdout.forecast_volume, forecast.forecast_volume
    )


def test_settlement_delay_model_beats_payment_method_median(
    spark, folder, sales, altered
):
    predicted = run_prediction_query(
        spark, queries.settlement_delay_model, folder, "transaction_id"
    )
    assert set(predicted.index) == set(sales.index[sales.day >= "2026-03-01"])
    assert np.isfinite(predicted.predicted_days).all()
    actual = predicted.actual_days
    method_medians = actual.groupby(sales.payment_method[predicted.index]).transform(
        "median"
    )
    assert (actual - predicted.predicted_days).abs().mean() < 0.5 * (
        actual - method_medians
    ).abs().mean()

    def drop_holdout(rows):
        return [row for row in rows if row["settlement_date"] < queries.SCORED_FROM]

    without_holdout = run_prediction_query(
        spark,
        queries.settlement_delay_model,
        altered("raw_settlements", drop_holdout),
        "transaction_id",
    )
    assert without_holdout.predicted_days.equals(predicted.predicted_days)


def test_merchants_are_assigned_to_nearest_centroid(spark, folder, sales):
    segmented = run_prediction_query(
        spark, queries.merchant_segments, folder, "merchant_id"
    )
    merchant_ids = sales.merchant_id
    expected = pd.DataFrame(
        {
            "log_transactions": np.log(merchant_ids.value_counts()),
            "log_ticket": np.log1p(
                sales.amount_cents.abs().groupby(merchant_ids).mean()
            ),
            "pix_share": (sales.payment_method == "pix").groupby(merchant_ids).mean(),
            "refund_rate": (sales.status == "refunded").groupby(merchant_ids).mean(),
            "chargeback_rate": (sales.status == "chargeback")
            .groupby(merchant_ids)
            .mean(),
        }
    ).sort_index()
    assert np.allclose(segmented[expected.columns], expected)

    scaled = (expected - expected.mean()) / expected.std()
    centroids = scaled.groupby(segmented.segment).mean()
    distances = pd.DataFrame(
        {
            segment: ((scaled - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )
    assert list(centroids.index) == list(range(6))
    assert (distances.idxmin(axis=1) == segmented.segment).mean() >= 0.95


def test_mcc_model_predicts_from_names_and_ticket_sizes(spark, folder, altered):
    predictions = run_prediction_query(
        spark, queries.missing_mcc_model, folder, "merchant_id"
    )
    holdout = predictions[predictions.role == "holdout"]
    assert predictions.role["no_sales"] == "missing" and set(
        predictions.predicted_mcc
    ) == {"0742", "5462", "5912"}
    assert (
        len(holdout) > 50 and (holdout.predicted_mcc == holdout.actual_mcc).mean() > 0.9
    )

    def mask_holdout_labels(rows):
        return [
            {**row, "mcc_code": "0000"} if row["id"] in holdout.index else row
            for row in rows
        ]

    masked = run_prediction_query(
        spark,
        queries.missing_mcc_model,
        altered("raw_merchants", mask_holdout_labels),
        "merchant_id",
    )
    assert masked.predicted_mcc.equals(predictions.predicted_mcc)


def test_mcc_model_uses_rare_terms(spark):
    terms_df = spark.range(20_000).selectExpr(
        "string(id) AS merchant_id",
        "string(id % 7) AS mcc_code",
        "array('word' || id, 'any:') AS terms",
    )
    assert (
        predict_mcc_codes(terms_df, terms_df).where("predicted_mcc = mcc_code").count()
        == 20_000
    )


def test_forecast_and_churn_models_use_oldest_history(spark, folder, altered):
    truncated_folder = altered(
        "raw_transactions",
        lambda rows: [
            row for row in rows if row["created_at"] >= utc_timestamp("2025-10-08")
        ],
    )
    for query, key, column in (
        (
            queries.volume_forecast,
            ("payment_method", "calendar_day"),
            "forecast_transactions",
        ),
        (queries.merchant_churn_model, ("merchant_id",), "churn_risk"),
    ):
        assert not np.allclose(
            run_prediction_query(spark, query, folder, *key)[column],
            run_prediction_query(spark, query, truncated_folder, *key)[column],
        )


@pytest.mark.parametrize(
    "fee_percent", [9, 1], ids=["a fee of its own", "the fee of a common method"]
)
def test_matches_empty_batch_for_rare_payment_method(spark, tmp_path, fee_percent):
    transactions = [transaction(f"t{n}", 1000) for n in range(300)]
    transactions += [
        transaction(txn_id, 7700, payment_method="voucher")
        for txn_id in ("listed", "left_off")
    ]
    settlements = [
        make_settlement(f"s{n}", "2026-05-02", [f"t{n}"], 10, 990) for n in range(300)
    ]
    fee = 77 * fee_percent
    settlements += [
        make_settlement(name, "2026-05-02", ids, fee, 7700 - fee)
        for name, ids in (("full", ["listed"]), ("empty", []))
    ]
    folder = write_tables(
        tmp_path, raw_transactions=transactions, raw_settlements=settlements
    )
    matches = run_prediction_query(
        spark, queries.match_unlisted_batches, folder, "transaction_id"
    )
    assert matches.settlement_id.to_dict() == {"left_off": "empty"}


def test_matches_unlisted_transactions_to_their_batches(spark, folder, history):
    matches = run_prediction_query(
        spark, queries.match_unlisted_batches, folder, "transaction_id"
    )
    is_correct = matches.settlement_id == matches.index.map(history.unlisted)
    assert is_correct.sum() > 0.8 * len(history.unlisted)
    assert is_correct[matches.basis == "amount"].mean() > 0.95
    assert is_correct[matches.basis == "sum"].mean() > 0.95
    assert (
        matches.confidence.between(0, 1).all()
        and abs(matches.confidence.mean() - is_correct.mean()) < 0.05
    )
    by_settlement = matches.groupby("settlement_id")
    assert by_settlement.amount_brl.sum().equals(by_settlement.shortfall.first())


def test_exact_amount_match_has_one_day_tolerance(spark, tmp_path):
    settlement_dates = {
        "early": "05-02",
        "due": "05-03",
        "late": "05-04",
        "too_late": "05-05",
    }
    transactions = [transaction(f"usual{n}") for n in range(3)]
    settlements = [
        make_settlement(
            "usual",
            "2026-05-03",
            [txn["transaction_id"] for txn in transactions],
            fee=30,
            net=2970,
        )
    ]
    for cents, (name, settled_on) in enumerate(settlement_dates.items(), start=500):
        transactions.append(transaction(name, cents))
        settlements.append(
            make_settlement(name, f"2026-{settled_on}", [], fee=5, net=cents - 5)
        )

    folder = write_tables(
        tmp_path, raw_transactions=transactions, raw_settlements=settlements
    )
    matches = run_prediction_query(
        spark, queries.match_unlisted_batches, folder, "transaction_id"
    )
    assert matches.settlement_id.to_dict() == {
        "due": "due",
        "early": "early",
        "late": "late",
    }


@pytest.mark.parametrize("query", PREDICTION_QUERIES, ids=lambda query: query.__name__)
def test_predictions_are_finite_on_edge_case_sparse_and_empty_data(
    spark, query, odd_folder, empty_folder, tmp_path
):
    sparse_history = [
        transaction("known", created="2026-02-20 10:00"),
        transaction("scored", created="2026-03-20 10:00"),
    ]
    for folder in (
        odd_folder,
        write_tables(tmp_path, raw_transactions=sparse_history),
        empty_folder,
    ):
        result = query(spark, folder).toArrow().to_pandas()
        predictions = result.filter(
            regex="risk|forecast|predicted_days|segment|confidence"
        )
        assert np.isfinite(predictions.to_numpy(float)).all()
