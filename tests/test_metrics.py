"""Tests for metric requests and business queries, using a report small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from settlebook.metrics import questions, requests
from settlebook.metrics.requests import query_metrics
from settlebook.models import marts
from settlebook.models.facts import build_revenue_report
from settlebook.sources.extracts import read_extract
from tests.builders import (
    make_settlement,
    brl,
    day,
    extract,
    make_merchant,
    transaction,
)
from tests.comparing import rows

AS_OF = day("2026-05-15")


@pytest.fixture
def report(spark):
    transactions = [
        transaction("a", 10000, created="2026-03-31 23:00"),
        transaction("b", 4000, "refunded", created="2026-04-01 00:00"),
        transaction("c", 2500, created="2026-04-30 23:59", payment_method="boleto"),
        transaction(
            "d", 1000, "chargeback", created="2026-05-08 00:00", merchant_id="m2"
        ),
    ]
    settlements = [
        make_settlement("s1", "2026-04-05", ["a", "b"], fee=150),
        make_settlement("s2", "2026-06-01", ["d"], fee=20),
    ]
    return build_revenue_report(
        extract(
            spark,
            transactions,
            settlements,
            [make_merchant("m1", "Um"), make_merchant("m2", "Dois", None)],
        )
    )


def test_query_metrics_returns_all_metrics_by_default(report):
    assert rows(query_metrics(report)) == [
        (brl("75.00"), brl("175.00"), brl("3.20"), 4, 1, 0.25)
    ]
    assert rows(query_metrics(report, where="status = 'none'")) == [
        (None, None, None, 0, 0, None)
    ]


def test_query_metrics_applies_dimensions_filter_and_time_grain(report):
    monthly = query_metrics(
        report,
        ["net_revenue"],
        ["merchant_name"],
        F.col("payment_method") == "pix",
        "month",
    )
    assert rows(monthly) == [
        ("Dois", day("2026-05-01"), brl("-10.00")),
        ("Um", day("2026-03-01"), brl("100.00")),
        ("Um", day("2026-04-01"), brl("-40.00")),
    ]


def test_rejects_unknown_metrics_and_dimensions(report):
    with pytest.raises(ValueError, match="unknown metric"):
        query_metrics(report, ["profit"])
    with pytest.raises(ValueError, match="unknown dimensions"):
        query_metrics(report, by=["amount_brl"])


def test_empty_periods_are_null_unless_filled(spark, report):
    spine = marts.time_spine(spark, day("2026-04-29"), start=day("2026-02-01"))
    metrics = ["total_transactions", "gross_volume"]
    assert rows(
        requests.metrics_on_spine(
            report, spine, ["month"], metrics, fill={"gross_volume": 0}
        )
    ) == [
        ("month", day("2026-02-01"), None, brl("0.00")),
        ("month", day("2026-03-01"), 1, brl("100.00")),
        ("month", day("2026-04-01"), 1, brl("40.00")),
    ]


def test_rollup_recomputes_rates_from_counts(report):
    overall = questions.reaggregate_summary(marts.merchant_summary(report))
    assert rows(overall, "merchants", "total_revenue", "chargeback_rate") == [
        (2, brl("75.00"), 0.25)
    ]


def test_summary_rollup_matches_query_metrics(spark, odd_folder):
    report = build_revenue_report(read_extract(spark, odd_folder))
    rolled_up = questions.reaggregate_summary(
        marts.merchant_summary(report), by=["mcc_code"]
    )
    kpis = [
        "total_revenue",
        "total_fees",
        "total_transactions",
        "chargebacks",
        "chargeback_rate",
    ]
    metrics = [
        "net_revenue",
        "fee_income",
        "total_transactions",
        "chargeback_volume",
        "chargeback_rate",
    ]
    assert rows(rolled_up, "mcc_code", *kpis) == rows(
        query_metrics(report, metrics, by=["mcc_code"])
    )


def test_merchant_volume_and_fee_queries(report):
    assert rows(
        questions.method_volume_last_month(report, AS_OF, merchant_id="m1")
    ) == [("m1", brl("40.00"))]
    assert rows(questions.method_volume_last_month(report, AS_OF, "boleto")) == [
        ("m1", brl("25.00"))
    ]
    assert rows(questions.merchant_fees_last_week(report, AS_OF, "Dois")) == [
        ("Dois", brl("0.20"))
    ]
    assert rows(questions.merchant_fees_last_week(report, AS_OF, "Um")) == []


def test_high_chargeback_threshold_excludes_exactly_two_percent(spark):
    transactions = [
        transaction(
            f"{merchant_id}{n}",
            status="captured" if n else "chargeback",
            merchant_id=merchant_id,
        )
        for merchant_id, count in (("on_limit", 50), ("above", 49))
        for n in range(count)
    ]
    summary = marts.merchant_summary(build_revenue_report(extract(spark, transactions)))
    assert rows(questions.high_chargeback_merchants(summary)) == [
        ("above", None, 1 / 49)
    ]
