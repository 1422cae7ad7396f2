"""Tests for the data models, using small inputs with hand-calculated expected results."""

import pytest

from settlebook import schemas
from settlebook.models import marts, settled, staging
from settlebook.models.facts import (
    build_revenue_report,
    build_transactions_settled,
    build_merchant_summary,
)
from tests.builders import (
    utc_timestamp,
    make_settlement,
    brl,
    day,
    extract,
    make_dataframe,
    make_merchant,
    transaction,
)
from tests.comparing import rows


def test_staging_drops_only_test_and_null_status_rows(spark):
    raw = [
        transaction("a", 4205, created="2026-01-31 23:59:59", customer_id=None),
        transaction("a", 4205, created="2026-01-31 23:59:59", customer_id=None),
        transaction("b", status="test"),
        transaction("c", status=None),
        transaction("d", -7, status="TEST"),
    ]
    staged = staging.stage_transactions(
        make_dataframe(spark, raw, schemas.TRANSACTIONS)
    )
    assert staged.columns == list(staging.STAGED_COLUMNS)
    assert rows(
        staged, "transaction_id", "customer_id", "amount_brl", "transaction_date"
    ) == [
        ("a", None, brl("42.05"), day("2026-01-31")),
        ("a", None, brl("42.05"), day("2026-01-31")),
        ("d", "c1", brl("-0.07"), day("2026-05-01")),
    ]


def test_staging_casts_invalid_strings_to_null_without_dropping_rows(spark):
    string_schema = ", ".join(f"{name} string" for name in schemas.TRANSACTIONS.names)
    raw = [
        ("a", "m1", None, "12.5", "captured", "pix", "soon", None, None),
        (
            "b",
            "m1",
            None,
            "125",
            "captured",
            "pix",
            "2026-05-01 23:00:00 UTC",
            None,
            None,
        ),
    ]
    staged = staging.stage_transactions(make_dataframe(spark, raw, string_schema))
    assert rows(staged, "transaction_id", "amount_brl", "transaction_date") == [
        ("a", None, None),
        ("b", brl("1.25"), day("2026-05-01")),
    ]


def test_each_settled_transaction_has_full_batch_amounts(spark):
    data = extract(
        spark,
        [
            transaction("a"),
            transaction("b"),
            transaction("waiting"),
            transaction("declined", status="failed"),
        ],
        [
            make_settlement(
                "s1",
                "2026-05-03",
                ["a", "b", "b", "declined", "unknown", None],
                60,
                1940,
                paid="2026-05-04 10:00",
            )
        ],
    )
    result = build_transactions_settled(data)
    assert result.columns == [*staging.STAGED_COLUMNS, *settled.BATCH_COLUMNS]
    batch_values = (
        "s1",
        brl("19.40"),
        brl("0.60"),
        day("2026-05-03"),
        utc_timestamp("2026-05-04 10:00"),
    )
    assert rows(result, "transaction_id", *settled.BATCH_COLUMNS) == [
        ("a", *batch_values),
        ("b", *batch_values),
        ("waiting", None, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("loser", "winner"),
    [
        (("s9", "2026-05-02"), ("s1", "2026-05-03")),
        (("s10", "2026-05-03"), ("s9", "2026-05-03")),
    ],
    ids=["later date", "greater id as text"],
)
def test_selects_latest_settlement_regardless_of_row_order(spark, loser, winner):
    settlements = [make_settlement(*loser, ["a"]), make_settlement(*winner, ["a"])]
    for ordered in (settlements, settlements[::-1]):
        assert rows(
            build_transactions_settled(extract(spark, [transaction("a")], ordered)),
            "settlement_id",
        ) == [winner[:1]]


def test_deduplication_keeps_latest_reportable_version(spark):
    versions = [
        transaction("a", 100),
        transaction("a", 200, "refunded", updated="2026-05-02 00:00"),
        transaction("a", 300, "cancelled", updated="2026-05-03 00:00"),
    ]
    assert rows(
        build_transactions_settled(extract(spark, versions)), "status", "amount_cents"
    ) == [("refunded", 200)]


def test_revenue_report_computes_signed_revenue_and_keeps_unknown_merchants(spark):
    transactions = [
        transaction("a", 8000),
        transaction("b", 1500, "refunded"),
        transaction("c", 999, "chargeback", merchant_id="stranger"),
    ]
    report = build_revenue_report(
        extract(
            spark, transactions, merchants=[make_merchant("m1", "Ótica Sol", "0742")]
        )
    )
    assert report.columns == list(marts.REPORT_COLUMNS)
    assert rows(
        report, "transaction_id", "merchant_name", "mcc_code", "revenue_impact"
    ) == [
        ("a", "Ótica Sol", "0742", brl("80.00")),
        ("b", "Ótica Sol", "0742", brl("-15.00")),
        ("c", None, None, brl("-9.99")),
    ]


def test_merchant_summary_is_identical_from_report_and_extract(spark):
    data = extract(
        spark,
        [
            transaction("a", 9000, created="2026-02-01 00:00"),
            transaction("b", 1000, "refunded"),
            transaction("c", 500, "chargeback"),
            transaction("d", 700, created="2026-05-09 10:00"),
            transaction("e", 300, merchant_id="m2"),
        ],
        [make_settlement("s1", "2026-05-03", ["a", "b"], fee=45)],
        [make_merchant("m1"), make_merchant("m2"), make_merchant("idle")],
    )
    expected = [
        (
            "m1",
            "Padaria",
            "5462",
            4,
            brl("82.00"),
            brl("0.90"),
            1,
            0.25,
            day("2026-02-01"),
            day("2026-05-09"),
        ),
        (
            "m2",
            "Padaria",
            "5462",
            1,
            brl("3.00"),
            None,
            0,
            0.0,
            day("2026-05-01"),
            day("2026-05-01"),
        ),
    ]
    assert rows(marts.merchant_summary(build_revenue_report(data))) == expected
    assert rows(build_merchant_summary(data)) == expected


def test_time_spine_includes_every_day_through_as_of_date(spark):
    spine = rows(marts.time_spine(spark, day("2020-03-01")))
    assert (len(spine), spine[0], spine[-2]) == (
        61,
        (day("2020-01-01"),),
        (day("2020-02-29"),),
    )
    assert (
        rows(marts.time_spine(spark, day("2019-12-31")))
        == rows(marts.time_spine(spark, None))
        == []
    )
