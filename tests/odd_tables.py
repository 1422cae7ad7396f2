"""A small dataset covering the edge cases that the sources allow.

All data is synthetic, including the malformed CSV lines and JSON. Keys are skewed: one merchant,
customer, device, batch and transaction id each account for a large share of their rows.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from settlebook import schemas
from tests.builders import (
    Row,
    utc_timestamp,
    make_settlement,
    make_change,
    make_csv_lines,
    day,
    make_merchant,
    transaction,
)

MAX_INT64 = 2**63 - 1

# Dates on and around the cutoffs and period boundaries, before the calendar starts, and in the future.
SALE_DAYS = (
    "2019-12-31 2026-01-01 2026-02-20 2026-03-31 2026-04-01 2026-04-22 2026-04-30 "
    "2026-05-05 2026-05-08 2026-05-11 2026-05-12 2026-05-15 2027-01-01"
).split()
SETTLEMENT_DAYS = "2026-03-01 2026-04-21 2026-04-22 2026-05-05 2026-05-11 2026-05-12 2026-05-20 2027-02-01".split()
STATUSES = (
    ["captured"] * 8
    + ["refunded", "chargeback", "failed"] * 2
    + ["pending", "cancelled", "test", "TEST", "x "]
)
METHODS = [*schemas.PAYMENT_METHODS, "pix", "PIX"]
AMOUNTS = [500, 500, 500, 1, 0, -250, 12990, 2**31 + 7, MAX_INT64, -MAX_INT64 - 1]
METADATA = [
    None,
    "",
    "[1]",
    '{"channel":"web","installments":3,"device":"shared"}',
    '{"channel":"app","device":"shared"}',
    '{"channel":7,"installments":"3","device":""}',
    '{"installments":4294967296,"nested":{"channel":"pos"}}',
    '{"channel":"web","device":"cut',
    '{"channel":"web"} and more',
]
MERCHANTS = [
    make_merchant("m0", "Pão & Cia", "5462", "2025-01-01 00:00"),
    make_merchant("m1", "Pão & Cia", "5462", "2026-02-01 00:00"),
    make_merchant("m2", "Pa\u0303o & Cia", "0742"),
    make_merchant("m3", ' "Zé", Bar ', None, "2026-01-01 00:00"),
    make_merchant("m4", "", "9999"),
    *[make_merchant(f"m{n}", f"Loja {n}", "5462") for n in range(5, 10)],
    make_merchant("idle", "Sem Vendas"),
]

TRANSACTION_HEADER = ",".join(schemas.TRANSACTIONS.names)
SETTLEMENT_HEADER = ",".join(schemas.SETTLEMENTS.names)
MERCHANT_HEADER = ",".join(schemas.MERCHANTS.names)
NOON = "2026-05-01 12:00:00 UTC"


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[Row]]:
    rng = random.Random(seed)
    ids = [f"t{n}" for n in range(120)] + ["", " t1", "T1", "t\U0001f600", "t\uffff"]
    transactions = [
        row
        for txn_id in ids
        for row in _generate_versions(rng, txn_id, rng.choice([1, 1, 1, 2, 3]))
    ]
    transactions += _generate_versions(rng, "hot", 40) + _make_charge_burst()
    batches = [_random_settlement(rng, f"s{n}", ids) for n in range(40)] + [
        make_settlement("big", "2026-04-21", ids[:70], fee=1001)
    ]
    batches += [make_settlement("free", "2026-05-05", ["zero1", "zero2"], fee=5)]
    transactions += [
        transaction(txn_id, 0, created="2026-04-30 10:00")
        for txn_id in ("zero1", "zero2")
    ]

    def make_change_log(rows: list[Row]) -> list[Row]:
        timestamps = [
            utc_timestamp("2026-05-16 00:00") + timedelta(hours=hours)
            for hours in (0, 6, 12.5, 36.5, 70, 167.9)
        ]
        log = [
            make_change(n, row, rng.choice(timestamps), deleted=rng.random() < 0.15)
            for n, row in enumerate(rows)
        ]
        return _with_duplicates(rng, log)

    changed_ids = rng.choices([*ids, *["new1", "new2", "hot"] * 10], k=70)
    merchant_updates = [
        make_merchant(merchant_id, rng.choice("AB"), rng.choice(["5462", "0742", None]))
        for merchant_id in rng.choices(["m0", "m0", "m1", "m3", "stranger"], k=25)
    ]
    return {
        "raw_transactions": _with_duplicates(rng, transactions),
        "raw_settlements": _with_duplicates(rng, batches),
        "raw_merchants": MERCHANTS,
        "transaction_changes": make_change_log(
            [_generate_versions(rng, txn_id, 1)[0] for txn_id in changed_ids]
        ),
        "settlement_changes": make_change_log(
            [
                _random_settlement(rng, f"s{rng.randrange(30, 50)}", ids)
                for _ in range(25)
            ]
        ),
        "merchant_changes": make_change_log(merchant_updates),
        "transaction_csv": _shuffle_rows(rng, _transaction_files()),
        "settlement_csv": _shuffle_rows(rng, _settlement_files()),
        "merchant_csv": _shuffle_rows(rng, _merchant_files()),
        "mcc_categories": [("5462", "Food"), ("0742", "Pets"), ("742", "Other")],
        "fx_rates": [
            (day("2026-02-20"), "USD", Decimal("5.0000")),
            (day("2026-04-01"), "USD", Decimal("0")),
            (day("2026-04-29"), "USD", Decimal("2.0000")),
            (day("2026-04-22"), "EUR", Decimal("6.1234")),
            (day("2026-05-30"), "GBP", Decimal("7")),
        ],
    }


def _generate_versions(
    rng: random.Random, transaction_id: str, count: int
) -> list[Row]:
    """Generate versions of one transaction with distinct `updated_at` values. Other fields may also differ."""
    timestamps = [
        None,
        *[
            utc_timestamp("2026-05-15 10:00") + timedelta(microseconds=n)
            for n in range(count + 3)
        ],
    ]
    return [
        transaction(
            transaction_id,
            rng.choice(AMOUNTS),
            rng.choice(STATUSES),
            _random_sale_time(rng),
            updated_at,
            merchant_id=rng.choice(
                ["m0"] * 6 + [f"m{n}" for n in range(10)] + ["stranger"]
            ),
            customer_id=rng.choice(
                [None, "c0", "c0", f"c{rng.randrange(30)}", f"c{rng.randrange(30)}"]
            ),
            payment_method=rng.choice(METHODS),
            metadata=rng.choice(
                [*METADATA, *[f'{{"device":"d{rng.randrange(25)}"}}'] * 6]
            ),
        )
        for updated_at in rng.sample(timestamps, count)
    ]


def _random_sale_time(rng: random.Random) -> datetime:
    time = rng.choice(
        ["00:00:00", "02:59:59", "03:00:00", "23:55:00", "23:59:59.999999"]
    )
    return utc_timestamp(f"{rng.choice(SALE_DAYS)} {time}")


def _make_charge_burst() -> list[Row]:
    """Build one customer's charges at, just within and just beyond the five- and ten-minute thresholds."""
    offsets = [0, 0, 300, 600.000001, 1200.000001, 1800.000002, 1801, 1802, 1802]
    start = utc_timestamp("2026-04-22 12:00")
    return [
        transaction(
            f"burst{n}",
            777,
            "failed" if n == 6 else "captured",
            start + timedelta(seconds=seconds),
        )
        for n, seconds in enumerate(offsets)
    ]


def _random_settlement(rng: random.Random, settlement_id: str, ids: list[str]) -> Row:
    settled_ids = rng.choices(
        [*ids, *["hot"] * 40, *["unknown", None, "new1"] * 4],
        k=rng.choice([0, 1, 1, 2, 5]),
    )
    fee = rng.choice([30, 30, 0, -7, MAX_INT64])
    net = rng.choice([470, 970, MAX_INT64])
    return make_settlement(
        settlement_id,
        rng.choice(SETTLEMENT_DAYS),
        settled_ids,
        fee,
        net,
        rng.choice([None, "2026-05-21 08:00"]),
    )


def _with_duplicates(rng: random.Random, rows: list[Row]) -> list[Row]:
    return _shuffle_rows(rng, rows + rng.choices(rows, k=len(rows) // 5))


def _shuffle_rows(rng: random.Random, rows: list[Row]) -> list[Row]:
    return rng.sample(rows, len(rows))


def _transaction_files() -> list[Row]:
    valid_lines = [
        f'a1,m0,c1,+0012,captured,pix,{NOON},,"{{""note"":""a, b""}}"',
        f'"a2",m0,"",{MAX_INT64},refunded, pix ,{NOON},{NOON},',
        "",
        f"a3,m9,,5,test,pix,{NOON},,",
    ]
    malformed_lines = [
        f'b1,m0,c1,1,captured,pix,{NOON},,"open',
        f'b2,m0,c"1,1,captured,pix,{NOON},,',
        f'b3,m0,"c"1,1,captured,pix,{NOON},,',
        f"b4,m0,c1,1,captured,pix,{NOON},",
        f"b5,m0,c1,1,captured,pix,{NOON},,,",
        f',"",c1,x,captured,pix,{NOON},,',
        f"b6,m0,c1,129.90,captured,pix,{NOON},,",
        f"b7,m0,c1,{MAX_INT64 + 1},captured,pix,{NOON},,",
        "b8,m0,c1, 1,captured,pix,2026-02-30 12:00:00 UTC,,",
        f"b9,m0,c1,1,,pix,{NOON},2026-05-01 24:00:00 UTC,",
        "b10,m0,c1,1,captured,pix,2026-05-01 12:00:00,,",
        TRANSACTION_HEADER,
        " ",
    ]
    return [
        *make_csv_lines("good.csv", TRANSACTION_HEADER, *valid_lines),
        *make_csv_lines(
            "broken.csv", TRANSACTION_HEADER, valid_lines[0], *malformed_lines
        ),
        *make_csv_lines(
            "header_only.csv", "merchant_id,transaction_id,status,status,extra"
        ),
        *make_csv_lines(
            "blank_header.csv", "", f"a4,m1,c2,700,chargeback,boleto,{NOON},,"
        ),
    ]


def _settlement_files() -> list[Row]:
    reversed_header = ",".join(["bank", *reversed(schemas.SETTLEMENTS.names)])
    return [
        *make_csv_lines(
            "good.csv",
            SETTLEMENT_HEADER,
            "s1,970,30,2026-05-02,, a1 ||\ta2\u00a0|a1|",
            "s2,0,0,2026-05-02,,",
        ),
        *make_csv_lines(
            "reversed.csv",
            reversed_header,
            f'"x,y",a4|a 1,{NOON},2026-05-03,-3,5,s3',
            "",
        ),
        *make_csv_lines(
            "broken.csv",
            SETTLEMENT_HEADER,
            "s4,1,1,2026-5-2,,a1",
            "s5,,x,2026-05-02,,a1",
            "s6,1,1",
        ),
        *make_csv_lines(
            "repeated_name.csv", f"{SETTLEMENT_HEADER},paid_at", "s7,,1,2026-05-02,,a1,"
        ),
        *make_csv_lines("header_only.csv", SETTLEMENT_HEADER),
    ]


def _merchant_files() -> list[Row]:
    return [
        *make_csv_lines(
            "good.csv",
            "id,name,mcc,since",
            f'm0," Pão, ""Bom"" ",0742,{NOON}',
            "m1,Pa\u0303o,,",
        ),
        *make_csv_lines(
            "broken.csv",
            MERCHANT_HEADER,
            "m2,,5462,",
            "m3,Loja,5462,ontem",
            "m4,Loja,5462,",
        ),
    ]
