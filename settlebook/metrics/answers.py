"""Answer the five standard finance questions from the marts written by the latest run.

All queries are read-only and trigger no rebuild. The report is partitioned by transaction date, so
a query for a period reads only that period's files.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.metrics import questions
from settlebook.operators.frames import create_literal_df, union_all
from settlebook.sources.warehouse import Warehouse

REVENUE_START = date(2024, 1, 1)

_ANSWER_SCHEMA = (
    "question string, merchant_id string, merchant_name string, mcc_code string, "
    "amount decimal(29,2), chargeback_rate double"
)


@dataclass(frozen=True)
class QuestionParams:
    """Parameters for the finance questions.

    `merchant_id` filters the volume and chargeback questions to one merchant. `merchant_name`
    filters the fees question, which groups by name.
    """

    as_of: date
    start: date = REVENUE_START
    method: str = "pix"
    merchant_id: str | None = None
    merchant_name: str | None = None
    chargeback_limit: float = questions.CHARGEBACK_THRESHOLD


def _volume_last_month(warehouse: Warehouse, terms: QuestionParams) -> DataFrame:
    volumes = questions.method_volume_last_month(
        warehouse.report.read(), terms.as_of, terms.method, terms.merchant_id
    )
    return volumes.select("merchant_id", F.col("gross_volume").alias("amount"))


def _net_revenue_since(warehouse: Warehouse, terms: QuestionParams) -> DataFrame:
    revenue = questions.net_revenue_since(warehouse.report.read(), terms.start)
    return revenue.select(F.col("net_revenue").alias("amount"))


def _fees_last_week(warehouse: Warehouse, terms: QuestionParams) -> DataFrame:
    fees = questions.merchant_fees_last_week(
        warehouse.report.read(), terms.as_of, terms.merchant_name
    )
    return fees.select("merchant_name", F.col("fee_income").alias("amount"))


def _chargebacks_all_time(warehouse: Warehouse, terms: QuestionParams) -> DataFrame:
    rates = warehouse.summary.read().select(
        "merchant_id", "merchant_name", "mcc_code", "chargeback_rate"
    )
    return _filter_high_chargeback_rates(rates, terms)


def _chargebacks_this_quarter(warehouse: Warehouse, terms: QuestionParams) -> DataFrame:
    return _filter_high_chargeback_rates(
        questions.chargeback_rates_this_quarter(warehouse.report.read(), terms.as_of),
        terms,
    )


def _filter_high_chargeback_rates(rates: DataFrame, terms: QuestionParams) -> DataFrame:
    high_rates = rates.filter(F.col("chargeback_rate") > terms.chargeback_limit)
    return (
        high_rates
        if terms.merchant_id is None
        else high_rates.filter(F.col("merchant_id") == terms.merchant_id)
    )


QUESTIONS: dict[str, Callable[[Warehouse, QuestionParams], DataFrame]] = {
    "volume_last_month": _volume_last_month,
    "net_revenue_since": _net_revenue_since,
    "fees_last_week": _fees_last_week,
    "chargebacks_all_time": _chargebacks_all_time,
    "chargebacks_this_quarter": _chargebacks_this_quarter,
}


def answer_questions(
    warehouse: Warehouse, terms: QuestionParams, names: Sequence[str] = tuple(QUESTIONS)
) -> DataFrame:
    """Union the results of the named `QUESTIONS`. Columns that do not apply to a question are null.

    Volume rows are labelled with their payment method, e.g. "pix_last_month".
    """
    answers = [
        QUESTIONS[name](warehouse, terms).withColumn(
            "question", F.lit(name.replace("volume", terms.method))
        )
        for name in names
    ]
    return union_all(
        [create_literal_df(warehouse.spark, [], _ANSWER_SCHEMA), *answers], pad=True
    )
