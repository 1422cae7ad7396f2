"""Tests for loading CSV and NDJSON files. All malformed input is synthetic."""

import pytest
from py4j.protocol import Py4JJavaError

from settlebook import schemas
from settlebook.sources import loading
from settlebook.sources.deliveries import read_csv_lines
from settlebook.sources.extracts import MERCHANTS, SETTLEMENTS, TRANSACTIONS
from settlebook.sources.ndjson import MissingValueError, read_ndjson, write_ndjson
from tests.builders import (
    utc_timestamp,
    make_settlement,
    make_csv_lines,
    day,
    make_dataframe,
)
from tests.comparing import rows
from tests.odd_tables import (
    MERCHANT_HEADER,
    NOON,
    SETTLEMENT_HEADER,
    TRANSACTION_HEADER,
)


def make_delivery(spark, *files):
    return make_dataframe(
        spark, [line for file in files for line in file], schemas.CSV_LINES
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"linha {n} ação" if n % 50 else "" for n in range(1, 3001)]
    (tmp_path / "large.csv").write_text("\r\n".join(lines) + "\r\n", encoding="utf-8")
    (tmp_path / "small.csv").write_text("only", encoding="utf-8")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    actual = [
        (path.rpartition("/")[2], *line)
        for path, *line in rows(read_csv_lines(session, str(tmp_path)))
    ]
    assert actual == [
        *[("large.csv", *line) for line in enumerate(lines, 1)],
        ("small.csv", 1, "only"),
    ]


def test_file_load_is_atomic(spark, warehouse):
    record = f"m1,,100,captured,pix,{NOON},,"
    lines = make_delivery(
        spark,
        make_csv_lines(
            "good.csv", TRANSACTION_HEADER, f"a,{record}", "", f"a,{record}"
        ),
        make_csv_lines(
            "bad.csv",
            TRANSACTION_HEADER,
            f"b,{record}",
            f",{record}",
            f"c,{record},",
            f"d,{record[:-1]}now,",
        ),
    )
    for _ in range(2):
        report = loading.load_feed(warehouse, TRANSACTIONS, lines)
        assert report == loading.LoadReport(
            "transactions", 1, 1, row_count=2, null_required=1
        )
    assert (
        rows(warehouse.extract().transactions, "transaction_id", "created_at")
        == [("a", utc_timestamp("2026-05-01 12:00"))] * 2
    )
    assert rows(
        warehouse.quarantine["transactions"].read(), "line_no", "reason", "column_name"
    ) == [
        (3, "missing", "transaction_id"),
        (4, "malformed", None),
        (5, "type", "updated_at"),
    ]


def test_settlements_are_read_by_header_name(spark, warehouse):
    reordered_header = "transaction_ids,bank,settlement_date,paid_at,fee_amount_cents,net_amount_cents,settlement_id"
    lines = make_delivery(
        spark,
        make_csv_lines(
            "shuffled.csv",
            reordered_header,
            " b |\ta||b,341,2026-05-02,,3,97,s1",
            ",341,2026-05-03,,0,0,s2",
        ),
        make_csv_lines(
            "no_fee.csv",
            SETTLEMENT_HEADER.replace("fee_", "tax_"),
            "s3,97,3,2026-05-02,,a",
        ),
        make_csv_lines("no_header.csv", "", "s4,97,3,2026-05-02,,a"),
    )
    assert loading.load_feed(warehouse, SETTLEMENTS, lines) == loading.LoadReport(
        "settlements", 1, 2, 2, 0
    )
    assert rows(warehouse.extract().settlements) == [
        ("s1", 97, 3, day("2026-05-02"), None, ("b", "a", "b")),
        ("s2", 0, 0, day("2026-05-03"), None, ()),
    ]


def test_merchant_fields_are_unquoted_but_not_normalized(spark, warehouse):
    lines = make_delivery(
        spark, make_csv_lines("m.csv", "a,b", 'm1," Açaí, ""do"" Zé",0742,""')
    )
    loading.load_feed(warehouse, MERCHANTS, lines)
    assert rows(warehouse.extract().merchants) == [
        ("m1", ' Açaí, "do" Zé', "0742", None)
    ]


def test_rejects_non_utf8_file(spark, warehouse, tmp_path):
    (tmp_path / "latin.csv").write_text(
        f"{MERCHANT_HEADER}\nm1,Açaí,5812,\n", encoding="latin-1"
    )
    report = loading.load_feed(
        warehouse, MERCHANTS, read_csv_lines(spark, str(tmp_path / "latin.csv"))
    )
    assert (report.files_refused, report.row_count) == (1, 0)


def test_source_contract_error_lists_unexpected_and_missing_columns(spark):
    deliveries = {
        "transactions": make_delivery(
            spark, make_csv_lines("t.csv", TRANSACTION_HEADER)
        ),
        "settlements": make_delivery(
            spark,
            make_csv_lines("s.csv", ",".join(reversed(schemas.SETTLEMENTS.names))),
        ),
        "merchants": make_delivery(spark, make_csv_lines("m.csv", MERCHANT_HEADER)),
    }
    loading.enforce_source_contract(loading.find_contract_violations(deliveries))
    deliveries["merchants"] = make_delivery(
        spark, make_csv_lines("m.csv", MERCHANT_HEADER.replace("trade_name", "name"))
    )
    with pytest.raises(
        loading.SourceContractError,
        match="'name' is unexpected; m.csv: 'trade_name' is missing",
    ):
        loading.enforce_source_contract(loading.find_contract_violations(deliveries))


def test_ndjson_round_trip_is_lossless(spark, tmp_path):
    edge_case_ids = ["b", "", None, "b", "\U0001f600", "\u2028"]
    settlements = [
        make_settlement(
            's"1\\\n ',
            "0001-01-01",
            edge_case_ids,
            2**63 - 1,
            -(2**63),
            "2026-05-04 10:00:00.000001",
        ),
        make_settlement("s2", "9999-12-31", []),
        make_settlement("s2", "9999-12-31", []),
    ]
    original = make_dataframe(spark, settlements, schemas.SETTLEMENTS)
    write_ndjson(original, str(tmp_path / "json"))
    assert rows(
        read_ndjson(spark, str(tmp_path / "json"), schemas.SETTLEMENTS)
    ) == rows(original)


@pytest.mark.parametrize(
    ("line", "error"),
    [
        ('{"id": "m1"}', MissingValueError),
        ('{"id": "m1", "trade_name": "cut', Py4JJavaError),
    ],
    ids=["missing field", "unreadable"],
)
def test_read_ndjson_raises_on_invalid_record(spark, tmp_path, line, error):
    (tmp_path / "merchants.json").write_text(
        f'{{"id": "m0", "trade_name": "Loja"}}\n{line}\n'
    )
    with pytest.raises(error):
        read_ndjson(spark, str(tmp_path), schemas.MERCHANTS)
