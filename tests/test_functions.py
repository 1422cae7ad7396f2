"""Tests for column expressions: money, dates, strict text parsing and JSON metadata."""

import csv
import io
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, TimestampType

from settlebook.functions import dates, money, text
from settlebook.functions.metadata import with_metadata_fields
from tests.builders import utc_timestamp, brl, day, make_dataframe
from tests.comparing import rows


def evaluate(spark, values, data_type, expression):
    """Apply `expression` to each value and return the results in input order."""
    df = make_dataframe(spark, enumerate(values), f"place int, value {data_type}")
    return [
        result for _, result in rows(df.select("place", expression(F.col("value"))))
    ]


def test_cents_to_brl_is_exact(spark):
    cents = [1, -250, 2**63 - 1, -(2**63), None]
    expected = [
        brl("0.01"),
        brl("-2.50"),
        brl("92233720368547758.07"),
        brl("-92233720368547758.08"),
        None,
    ]
    assert evaluate(spark, cents, "long", money.cents_to_brl) == expected


def test_only_captured_amounts_add_to_revenue(spark):
    statuses = ["captured", "refunded", "chargeback", "pending", "Captured", None]
    signed_amounts = evaluate(
        spark, statuses, "string", lambda status: money.revenue_impact(status, F.lit(5))
    )
    assert signed_amounts == [5, -5, -5, None, None, None]


def test_prorate_cents_matches_python_divmod(spark):
    cases = [
        (cents, weight, total)
        for cents in (0, 7, -7, 2**63 - 1, -(2**63))
        for weight, total in (
            (0, 3),
            (1, 1),
            (2, 3),
            (2**63, 2**63),
            (5, 2**70),
            (2**62, 3 * 2**62 + 1),
        )
    ]
    decimal_cases = [(cents, brl(weight), brl(total)) for cents, weight, total in cases]
    df = make_dataframe(
        spark, decimal_cases, "cents long, weight decimal(19,0), total decimal(29,0)"
    )
    share, remainder = money.prorate_cents(*map(F.col, df.columns))
    actual = rows(df.select("*", share.alias("share"), remainder.alias("remainder")))
    assert actual == sorted(
        (*case, *divmod(case[0] * case[1], case[2])) for case in cases
    )


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        utc_timestamp("2026-03-09 23:59:59.999999"),
        utc_timestamp("2026-03-10 00:00"),
        utc_timestamp("1969-12-31 23:59:59.5"),
        None,
    ]
    expected = [day("2026-03-09"), day("2026-03-10"), day("1969-12-31"), None]
    assert evaluate(spark, timestamps, "timestamp", dates.utc_day) == expected


def test_local_day_starts_at_3am_utc(spark):
    timestamps = [
        utc_timestamp("2026-05-16 02:59:59"),
        utc_timestamp("2026-05-16 03:00"),
    ]
    assert evaluate(spark, timestamps, "timestamp", dates.local_day) == [
        day("2026-05-15"),
        day("2026-05-16"),
    ]


@pytest.mark.parametrize(
    ("grain", "start"),
    [
        ("day", "05-17"),
        ("week", "05-11"),
        ("month", "05-01"),
        ("quarter", "04-01"),
        ("year", "01-01"),
    ],
)
def test_period_start_truncates_date_to_grain(spark, grain, start):
    sunday = [day("2026-05-17")]
    assert evaluate(
        spark, sunday, "date", lambda value: dates.period_start(value, grain)
    ) == [day(f"2026-{start}")]


@pytest.mark.parametrize(
    ("period", "as_of", "inside", "outside"),
    [
        (
            "last_month",
            "2026-01-15",
            ["2025-12-01", "2025-12-31"],
            ["2025-11-30", "2026-01-01"],
        ),
        (
            "last_month",
            "2026-03-31",
            ["2026-02-01", "2026-02-28"],
            ["2026-01-31", "2026-03-01"],
        ),
        ("this_quarter", "2026-06-30", ["2026-04-01", "2030-01-01"], ["2026-03-31"]),
        ("last_week", "2026-05-15", ["2026-05-08", "2030-01-01"], ["2026-05-07"]),
    ],
)
def test_relative_periods(spark, period, as_of, inside, outside):
    actual = evaluate(
        spark,
        map(day, inside + outside),
        "date",
        lambda d: dates.in_period(d, period, day(as_of)),
    )
    assert actual == [True] * len(inside) + [False] * len(outside)


def test_rejects_unknown_period_unknown_grain_and_naive_datetime(spark):
    with pytest.raises(ValueError, match="unknown period"):
        dates.in_period(F.col("day"), "last_year", day("2026-05-15"))
    with pytest.raises(ValueError, match="unknown grain"):
        dates.period_start(F.col("day"), "hour")
    with pytest.raises(ValueError, match="no time zone"):
        dates.timestamp_literal(datetime(2026, 5, 15))


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            LongType(),
            {"+007": 7, "-0": 0},
            ["129.90", "1e3", " 1", "1\n", "", "٣", str(2**63)],
        ),
        (
            DateType(),
            {"2024-02-29": day("2024-02-29")},
            ["2026-02-29", "2026-5-1", "2026-05", "2026-05-01 x"],
        ),
        (
            TimestampType(),
            {"2026-05-01 23:59:59 UTC": utc_timestamp("2026-05-01 23:59:59")},
            [
                "2026-05-01 23:59:59",
                "2026-05-01 24:00:00 UTC",
                "2026-05-01 23:59:60 UTC",
                "2026-05-01T10:00:00Z",
            ],
        ),
    ],
    ids=["number", "date", "instant"],
)
def test_parse_text_requires_exact_format(spark, data_type, valid, invalid):
    parsed = evaluate(
        spark,
        [*valid, *invalid],
        "string",
        lambda value: text.parse_text(value, data_type),
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_split_id_list_removes_only_padding_and_empty_items(spark):
    id_lists = ["b|a|b", " a b |\tc\u00a0|| \u3000|", "", None]
    assert evaluate(spark, id_lists, "string", text.split_id_list) == [
        ("b", "a", "b"),
        ("a b", "c"),
        (),
        (),
    ]


def test_csv_fields_round_trip(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('aã,"\\ ', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(['",' * 200_000, "", "long", "fields"])
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(record)
        lines.append(buffer.getvalue())

    assert all(evaluate(spark, lines, "string", text.is_quoted_soundly))
    parsed = evaluate(spark, lines, "string", text.csv_fields)
    assert parsed == [tuple(field or None for field in record) for record in records]


def test_detects_malformed_quoting(spark):
    # One valid line followed by synthetic malformed lines.
    lines = ['a,"b,""c""",', 'a,"b', 'a,b"c', 'a,"b"c', 'a, "b"', '"']
    assert evaluate(spark, lines, "string", text.is_quoted_soundly) == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_metadata_requires_valid_json_object_and_matching_types(spark):
    # Synthetic documents, most of them intentionally invalid.
    documents = {
        ' {"channel":"web","installments":3} ': ("web", 3),
        '{"channel":"","installments":-2147483648}': ("", -(2**31)),
        '{"channel":3,"installments":"3"}': (None, None),
        '{"channel":{"a":1},"installments":3.0}': (None, None),
        '{"channel":"web","installments":2147483648}': ("web", None),
        '{"inner":{"channel":"web"}}': (None, None),
        '{"channel":"web","installments":3': (None, None),
        '{"channel":"web"} {}': (None, None),
        '{"channel":"web"},{"checksum":0}]': (None, None),
        '[{"channel":"web"}]': (None, None),
        "{'channel':'web'}": (None, None),
        "": (None, None),
        None: (None, None),
    }
    df = make_dataframe(spark, enumerate(documents), "place int, metadata string")
    parsed_df = with_metadata_fields(df, "channel", "installments")
    assert [
        row[1:] for row in rows(parsed_df, "place", "channel", "installments")
    ] == list(documents.values())
