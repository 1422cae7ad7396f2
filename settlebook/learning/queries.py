"""Predefined prediction queries over a data folder, with recent data held out for evaluation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.functions.dates import utc_day
from settlebook.learning.batch_matching import propose_batch_matches
from settlebook.learning.category_codes import extract_merchant_terms, predict_mcc_codes
from settlebook.learning.chargeback_risk import ChargebackRiskModel
from settlebook.learning.merchant_churn import HORIZON_DAYS, predict_churn
from settlebook.learning.merchant_segments import segment_merchants
from settlebook.learning.settlement_delay import SettlementDelayModel
from settlebook.learning.volume_forecast import forecast_volume
from settlebook.models.facts import build_payment_facts, read_facts
from settlebook.models.marts import is_chargeback
from settlebook.models.settled import with_settlement_delay
from settlebook.models.staging import stage_merchants, stage_transactions
from settlebook.reporting_dates import EXTRACT_DAY
from settlebook.scratch import materialize, new_scratch_path
from settlebook.sources.extracts import read_extract

# Inclusive holdout start dates for payments and merchant registrations, respectively.
SCORED_FROM = date(2026, 3, 1)
RECENT_MERCHANTS_FROM = date(2026, 1, 1)

FORECAST_DAYS = 14


def chargeback_risk_model(
    spark: SparkSession, folder: str, scored_from: date = SCORED_FROM
) -> DataFrame:
    """Train and save the chargeback risk model, then use it to score holdout payments."""
    payments = read_facts(spark, folder, merchants=True)
    is_holdout = F.col("transaction_date") >= scored_from
    path = new_scratch_path(spark, "chargeback-risk")
    ChargebackRiskModel.fit(payments.filter(~is_holdout)).save(path)
    scored = ChargebackRiskModel.load(spark, path).score(payments.filter(is_holdout))
    return scored.select(
        "transaction_id", is_chargeback().alias("is_chargeback"), "risk"
    )


def merchant_churn_model(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Predict each active merchant's risk of making no sales in the 45 days up to `as_of`."""
    return predict_churn(
        read_facts(spark, folder), as_of - timedelta(days=HORIZON_DAYS)
    )


def volume_forecast(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Forecast volume per payment method for the two weeks up to `as_of`, using only earlier data."""
    return forecast_volume(
        read_facts(spark, folder), as_of - timedelta(days=FORECAST_DAYS), FORECAST_DAYS
    )


def settlement_delay_model(
    spark: SparkSession, folder: str, scored_from: date = SCORED_FROM
) -> DataFrame:
    """Return predicted and actual days to settlement for holdout payments."""
    extract = read_extract(spark, folder)
    columns = [
        "transaction_id",
        "merchant_id",
        "payment_method",
        "transaction_date",
        "first_settled",
        "delay_days",
    ]
    payments = materialize(
        with_settlement_delay(build_payment_facts(extract), extract.settlements).select(
            *columns
        )
    )
    is_holdout = F.col("transaction_date") >= scored_from
    model = SettlementDelayModel.fit(
        payments.filter(~is_holdout & (F.col("first_settled") < scored_from))
    )
    predicted = model.predict(payments.filter(is_holdout))
    return predicted.select(
        "transaction_id", F.col("delay_days").alias("actual_days"), "predicted_days"
    )


def merchant_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster merchants into six segments by size, average ticket, pix share, and refund and chargeback rates."""
    return segment_merchants(read_facts(spark, folder))


def missing_mcc_model(
    spark: SparkSession, folder: str, held_out_from: date = RECENT_MERCHANTS_FROM
) -> DataFrame:
    """Predict category codes for merchants without one and for a holdout set of recent merchants."""
    extract = read_extract(spark, folder)
    is_recent = utc_day(F.col("created_at")) >= held_out_from
    role = (
        F.when(F.col("mcc_code").isNull(), "missing")
        .when(is_recent, "holdout")
        .otherwise("training")
    )
    merchant_terms = extract_merchant_terms(
        stage_merchants(extract.merchants), stage_transactions(extract.transactions)
    )
    merchants = materialize(
        merchant_terms.select("merchant_id", role.alias("role"), "mcc_code", "terms")
    )
    is_training = F.col("role") == "training"
    predicted = predict_mcc_codes(
        merchants.filter(is_training), merchants.filter(~is_training)
    )
    return predicted.select(
        "merchant_id", "role", F.col("mcc_code").alias("actual_mcc"), "predicted_mcc"
    )


def match_unlisted_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Propose unsettled payments for batches whose transaction ID lists are empty or incomplete."""
    extract = read_extract(spark, folder)
    return propose_batch_matches(build_payment_facts(extract), extract.settlements)
