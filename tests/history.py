"""Half a year of synthetic payments with known patterns, for testing the predictive models.

Each merchant category has its own name keyword and ticket size. Cards have a higher chargeback rate
than other methods, and much higher at some merchants. Card settlement delays vary by merchant, weekend
volume is lower, and some merchants churn. Each day's payments are split into settlement batches per
method, ordered by merchant and time, and IDs leak no information. A few rows are edge cases:
duplicates, extreme amounts, truncated JSON and unknown merchants.
"""

import random
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, timedelta
from hashlib import sha256

from tests.builders import (
    Row,
    utc_timestamp,
    make_settlement,
    day,
    make_merchant,
    transaction,
)

FIRST_DAY = day("2025-10-01")
LAST_DAY = day("2026-05-15")

# MCC, merchant name keyword and typical amount in cents.
MERCHANT_CATEGORIES = [
    ("5462", "Padaria", 1500),
    ("5912", "Farmácia", 6000),
    ("0742", "Veterinária", 25000),
]
FEE_PERCENT = {"pix": 1, "debit_card": 2, "credit_card": 4, "boleto": 3}
FIXED_SETTLEMENT_DELAYS = {"pix": 1, "debit_card": 2, "boleto": 4}


@dataclass(frozen=True)
class SyntheticHistory:
    """Source tables and the ground-truth settlement ID for each payment omitted from its settlement's ID list."""

    tables: dict[str, list[Row]]
    unlisted: dict[str, str]


def generate_history(num_merchants: int = 300, seed: int = 3) -> SyntheticHistory:
    rng = random.Random(seed)
    merchants = []
    sales = []
    due_sales = defaultdict(list)
    for i in range(num_merchants):
        mcc_code, keyword, typical_cents = rng.choice(MERCHANT_CATEGORIES)
        trade_name = f"{rng.choice([keyword, keyword.upper(), 'Comercial'])} Marca{i}"
        registered_at = rng.choice(
            ["2025-06-01 00:00", "2025-06-01 00:00", "2026-01-01 00:00", None]
        )
        if i % 50:
            merchants.append(
                make_merchant(
                    f"m{i}",
                    trade_name,
                    mcc_code if i % 10 != 5 else None,
                    registered_at,
                )
            )
        card_delay = rng.choice([2, 14, 30])
        for sale in _generate_sales(rng, f"m{i}", typical_cents):
            sales.append(sale)
            delay = FIXED_SETTLEMENT_DELAYS.get(sale["payment_method"], card_delay)
            due_sales[
                sale["payment_method"],
                sale["created_at"].date() + timedelta(days=delay),
            ].append(sale)

    settlements, unlisted = _generate_settlements(rng, due_sales)
    edge_cases = [
        transaction(
            "huge", 2**62, created="2026-04-20 10:00", metadata='{"channel":"we'
        ),
        transaction(
            "negative",
            -5,
            created="2019-01-01 00:00",
            payment_method="PIX",
            customer_id=None,
        ),
        transaction(
            "future",
            0,
            created="2030-01-01 00:00",
            merchant_id="stranger",
            payment_method="voucher",
        ),
    ]
    merchants.append(make_merchant("no_sales", "", None))
    tables = {
        "raw_transactions": sales + edge_cases + sales[:50],
        "raw_settlements": settlements,
        "raw_merchants": merchants,
    }
    return SyntheticHistory(tables, unlisted)


def _generate_sales(
    rng: random.Random, merchant_id: str, typical_cents: int
) -> list[Row]:
    sale_probability = rng.choice([0.05, 0.2, 0.8])
    chargeback_rate = rng.choice([0.02, 0.02, 0.4])
    active_days = min(rng.randrange(60, 500), (LAST_DAY - FIRST_DAY).days + 1)
    sales = []
    for sale_date in (FIRST_DAY + timedelta(days=n) for n in range(active_days)):
        if rng.random() < sale_probability * (0.3 if sale_date.weekday() >= 5 else 1):
            method = rng.choice(list(FEE_PERCENT))
            is_chargeback = rng.random() < (
                chargeback_rate if method == "credit_card" else 0.005
            )
            sales.append(
                transaction(
                    _hash_id(f"{merchant_id}-{sale_date}"),
                    round(typical_cents * rng.lognormvariate(0, 0.3)),
                    (
                        "chargeback"
                        if is_chargeback
                        else rng.choices(["captured", "refunded"], [20, 1])[0]
                    ),
                    utc_timestamp(f"{sale_date} {rng.randrange(24):02d}:00"),
                    merchant_id=merchant_id,
                    payment_method=method,
                )
            )
    return sales


def _generate_settlements(
    rng: random.Random, due_sales: dict[tuple[str, date], list[Row]]
) -> tuple[list[Row], dict[str, str]]:
    settlements, unlisted = [], {}
    for (method, settlement_date), sales in due_sales.items():
        sales = sorted(
            sales, key=lambda sale: (sale["merchant_id"], sale["created_at"])
        )
        for start in range(0, len(sales) if settlement_date <= LAST_DAY else 0, 4):
            settlement_id, batch_sales = (
                _hash_id(f"batch-{len(settlements)}"),
                sales[start : start + 4],
            )
            transaction_ids = [sale["transaction_id"] for sale in batch_sales]
            total_cents = sum(sale["amount_cents"] for sale in batch_sales)
            rng.shuffle(transaction_ids)
            num_omitted = rng.choices([0, 1, 2, len(transaction_ids)], [18, 3, 1, 2])[0]
            unlisted |= dict.fromkeys(transaction_ids[:num_omitted], settlement_id)
            fee_cents = total_cents * FEE_PERCENT[method] // 100
            settlements.append(
                make_settlement(
                    settlement_id,
                    str(settlement_date),
                    transaction_ids[num_omitted:],
                    fee_cents,
                    total_cents - fee_cents,
                )
            )
    return settlements, unlisted


def _hash_id(value: str) -> str:
    return sha256(value.encode()).hexdigest()[:16]
