"""Edge-case tests for the analytics queries, using small inputs with hand-computed results."""

import pytest

from settlebook.analytics import queries
from tests.builders import (
    utc_timestamp,
    make_settlement,
    brl,
    make_change,
    day,
    make_merchant,
    transaction,
    write_tables,
)
from tests.comparing import rows


@pytest.mark.usefixtures("either_path")
def test_fee_allocation_handles_ties_negative_fees_and_zero_amounts(spark, tmp_path):
    cents = {"a": 100, "b": 100, "c": 100, "d": -100, "e": 200, "y": 0, "z": 0}
    folder = write_tables(
        tmp_path,
        raw_transactions=[
            *map(transaction, cents, cents.values()),
            transaction("f", 9, "failed"),
        ],
        raw_settlements=[
            make_settlement(
                "tied", "2026-05-02", ["c", "b", "a", "a", "f", "unknown"], fee=11
            ),
            make_settlement("negative", "2026-05-02", ["d", "e"], fee=-10),
            *[make_settlement("zeros", "2026-05-02", ["y", "z"], fee=5)] * 2,
            make_settlement("correction", "2026-05-03", ["a", "z"], fee=7),
        ],
    )
    assert rows(
        queries.fee_allocation(spark, folder),
        "settlement_id",
        "transaction_id",
        "fee_share",
        "is_latest",
    ) == [
        ("correction", "a", brl("0.07"), True),
        ("correction", "z", brl("0.00"), True),
        # -3.33 and -6.67 are floored to -4 and -7; the leftover cent goes to the largest remainder.
        ("negative", "d", brl("-0.03"), True),
        ("negative", "e", brl("-0.07"), True),
        ("tied", "a", brl("0.04"), False),
        ("tied", "b", brl("0.04"), True),
        ("tied", "c", brl("0.03"), True),
        ("zeros", "y", brl("0.03"), True),
        ("zeros", "z", brl("0.02"), False),
    ]


MERCHANT_CHANGES = [
    make_change(1, make_merchant("m1", "Antes", "1111"), "2026-05-16 08:00"),
    *[make_change(2, make_merchant("m1", "Antes", "2222"), "2026-05-17 08:00")] * 2,
    make_change(
        4, make_merchant("m1", "Depois", "3333"), "2026-05-18 08:00", deleted=True
    ),
    make_change(3, make_merchant("m1", "Overruled", "9999"), "2026-05-18 08:00"),
    make_change(
        6, make_merchant("m1", "Depois", "3333"), "2026-05-19 08:00", deleted=True
    ),
    make_change(5, make_merchant("m1", "Antes", "2222"), "2026-05-20 08:00"),
    make_change(7, make_merchant("late", "Nova", None), "2026-05-21 08:00"),
]


@pytest.mark.usefixtures("either_path")
def test_merchant_version_is_created_only_on_value_change_or_insert(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        raw_merchants=[make_merchant("m1", "Antes", "1111")],
        merchant_changes=MERCHANT_CHANGES,
    )
    assert rows(queries.merchant_snapshots(spark, folder)) == [
        ("late", 1, "Nova", None, utc_timestamp("2026-05-21 08:00"), None),
        ("m1", 1, "Antes", "1111", None, utc_timestamp("2026-05-17 08:00")),
        (
            "m1",
            2,
            "Antes",
            "2222",
            utc_timestamp("2026-05-17 08:00"),
            utc_timestamp("2026-05-18 08:00"),
        ),
        ("m1", 3, "Antes", "2222", utc_timestamp("2026-05-20 08:00"), None),
    ]


@pytest.mark.usefixtures("either_path")
def test_revenue_uses_mcc_effective_at_sale_time(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        raw_merchants=[make_merchant("m1", "Antes", "1111")],
        merchant_changes=MERCHANT_CHANGES,
        raw_transactions=[
            transaction("just_before", 100, created="2026-05-17 07:59:59"),
            transaction("on_the_change", 200, created="2026-05-17 08:00"),
            transaction("while_deleted", 400, created="2026-05-18 08:00"),
            transaction("refunded_later", 800, created="2026-05-20 09:00"),
            transaction("removed", 1600),
            transaction("of_a_stranger", 3200, merchant_id="stranger"),
        ],
        transaction_changes=[
            make_change(
                1, transaction("refunded_later", 800, "refunded", "2026-05-20 09:00")
            ),
            make_change(2, transaction("removed", 1600), deleted=True),
        ],
    )
    assert rows(queries.revenue_by_code_at_sale(spark, folder)) == [
        (None, None, 1, brl("32.00")),
        (None, "2222", 1, brl("4.00")),
        ("1111", "2222", 1, brl("1.00")),
        ("2222", "2222", 2, brl("-6.00")),
    ]


def test_fx_conversion_uses_latest_valid_rate_and_rounds_per_sale(spark, tmp_path):
    rates = [
        ("2026-04-30", "USD", "4.0000"),
        ("2026-05-02", "USD", "0.0000"),
        ("2026-05-04", "USD", "5.0000"),
    ]
    folder = write_tables(
        tmp_path,
        fx_rates=[
            {
                "rate_date": day(rate_date),
                "currency": currency,
                "brl_per_unit": brl(rate),
            }
            for rate_date, currency, rate in rates
        ],
        raw_transactions=[
            transaction("before_any_rate", 700, created="2026-04-29 23:59"),
            *[
                transaction(txn_id, 2, created="2026-05-03 23:59")
                for txn_id in ("half_a_cent", "another_half")
            ],
            transaction("minus_one_and_a_half", 6, "refunded", "2026-05-01 00:00"),
            transaction("at_the_new_rate", 1000, created="2026-05-04 00:00"),
        ],
    )
    assert rows(queries.revenue_in_foreign_currency(spark, folder)) == [
        ("EUR", day("2026-04-01"), 1, 1, brl("7.00"), None),
        ("EUR", day("2026-05-01"), 4, 4, brl("9.98"), None),
        ("USD", day("2026-04-01"), 1, 1, brl("7.00"), None),
        ("USD", day("2026-05-01"), 4, 0, brl("9.98"), brl("2.00")),
    ]


def test_settlement_lag_uses_first_batch_and_discrete_percentiles(spark, tmp_path):
    settled_on = {"a": "04-30", "b": "05-03", "c": "05-11", "d": "05-12"}
    folder = write_tables(
        tmp_path,
        raw_transactions=[
            *map(transaction, "abcde"),
            transaction("open", payment_method="boleto"),
        ],
        raw_settlements=[
            *[
                make_settlement(txn_id, f"2026-{month_day}", [txn_id, txn_id])
                for txn_id, month_day in settled_on.items()
            ],
            make_settlement("correction", "2026-06-30", ["a", "b"]),
        ],
    )
    assert rows(queries.settlement_lag(spark, folder)) == [
        (day("2026-05-01"), "boleto", 1, 0, None, None, None, 0),
        (day("2026-05-01"), "pix", 5, 4, 2, 11, 11, 1),
    ]


@pytest.mark.usefixtures("either_path")
def test_duplicate_charges_match_previous_charge_within_five_minutes(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        raw_transactions=[
            *[transaction("a", created="2026-05-01 12:00")] * 2,
            transaction("b", created="2026-05-01 12:00", payment_method="boleto"),
            transaction("c", created="2026-05-01 12:05"),
            transaction("a_moment_too_late", created="2026-05-01 12:10:00.000001"),
            transaction("d", created="2026-05-01 12:10:01.999999"),
            transaction("other_amount", 999, created="2026-05-01 12:01"),
            transaction("refunded", status="refunded", created="2026-05-01 12:01"),
            *[
                transaction(txn_id, customer_id=None)
                for txn_id in ("anonymous", "anonymous_too")
            ],
        ],
    )
    assert rows(
        queries.duplicate_charges(spark, folder),
        "transaction_id",
        "previous_id",
        "gap_seconds",
    ) == [
        ("b", "a", 0),
        ("c", "b", 300),
        ("d", "a_moment_too_late", 1),
    ]


def test_merchant_churn_distinguishes_new_from_reactivated_merchants(spark, tmp_path):
    months_by_merchant = {
        "veteran": ["2019-03", "2025-12"],
        "steady": ["2025-10", "2025-11", "2025-12"],
        "brief": ["2025-11"],
    }
    sales = [
        transaction(
            f"{merchant_id}-{month}",
            created=f"{month}-15 12:00",
            merchant_id=merchant_id,
        )
        for merchant_id, active_months in months_by_merchant.items()
        for month in active_months
    ]
    assert rows(
        queries.merchant_churn(spark, write_tables(tmp_path, raw_transactions=sales))
    ) == [
        (day("2025-11-01"), 2, 1, 1, 0, 0, 0.0),
        (day("2025-12-01"), 2, 1, 0, 1, 1, 0.5),
        (day("2026-01-01"), 0, 0, 0, 0, 2, 1.0),
        *[(day(f"2026-0{month}-01"), 0, 0, 0, 0, 0, None) for month in (2, 3, 4)],
    ]


def test_restatement_assigns_first_matching_cause_to_each_payment(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        raw_transactions=[
            transaction(txn_id, 100)
            for txn_id in ("same", "gone", "moved", "disputed", "dearer", "paid")
        ],
        transaction_changes=[
            make_change(1, transaction("gone", 100, "cancelled")),
            make_change(2, transaction("moved", 900, "refunded", "2026-04-30 23:59")),
            make_change(
                3, transaction("disputed", 300, "chargeback", "2026-05-02 12:00")
            ),
            make_change(4, transaction("dearer", 150)),
            make_change(5, transaction("new", 700)),
        ],
        settlement_changes=[
            make_change(
                1, make_settlement("s1", "2026-05-18", ["paid", "dearer"], fee=3)
            )
        ],
    )
    april, may = day("2026-04-01"), day("2026-05-01")
    assert rows(queries.revenue_restatement(spark, folder)) == [
        (month, cause, count_before, count_after, *map(brl, amounts.split()))
        for month, cause, count_before, count_after, amounts in [
            (april, "redated", 0, 1, "0 -9 0 0"),
            (may, "added", 0, 1, "0 7 0 0"),
            (may, "amount", 1, 1, "1 1.5 0 0.03"),
            (may, "batch", 1, 1, "1 1 0 0.03"),
            (may, "redated", 1, 0, "1 0 0 0"),
            (may, "removed", 1, 0, "1 0 0 0"),
            (may, "status", 1, 1, "1 -3 0 0"),
            (may, "unchanged", 1, 1, "1 1 0 0"),
        ]
    ]
