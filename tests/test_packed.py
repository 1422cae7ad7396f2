"""Tests that row packing is lossless and reduces shuffle size."""

from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import DataFrame, SparkSession

from settlebook.metering import measure_actions
from settlebook.operators.packed import PackedTable
from settlebook.sources.tables import Table
from tests.builders import make_dataframe
from tests.comparing import rows

LAYOUTS = {
    "days": {"partition_by": "transaction_date"},
    "clusters": {
        "partition_by": "transaction_date",
        "cluster_by": ("merchant_id", "status", "transaction_id"),
    },
    "buckets": {"bucket_by": "transaction_id", "buckets": 8},
}


def generate_payments(spark: SparkSession, count: int = 20_000) -> DataFrame:
    """Generate synthetic settled payments for 50 merchants over 5 days."""

    def random_int_sql(salt: int, upper_bound: int) -> str:
        return f"pmod(xxhash64(id, {salt}), {upper_bound})"

    def random_amount_sql(salt: int) -> str:
        return f"cast({random_int_sql(salt, 500_000)} / 100 AS decimal(19,2))"

    return spark.range(count, numPartitions=2).selectExpr(
        "concat('tx_', left(md5(string(id)), 12)) AS transaction_id",
        f"concat('mer_', {random_int_sql(0, 50)}) AS merchant_id",
        f"{random_amount_sql(1)} AS amount_brl",
        f"array('captured', 'refunded', 'chargeback')[{random_int_sql(2, 3)}] AS status",
        f"array('pix', 'credit_card', 'boleto')[{random_int_sql(3, 3)}] AS payment_method",
        f"date_add(DATE '2026-05-01', int({random_int_sql(4, 5)})) AS transaction_date",
        f"timestamp_seconds(1777600000 + {random_int_sql(5, 400_000)}) AS created_at",
        f"concat('stl_', {random_int_sql(6, 100_000)}) AS settlement_id",
        f"{random_amount_sql(7)} AS net_amount",
        f"{random_amount_sql(8)} AS fee_amount",
        "DATE '2026-05-10' AS settlement_date",
        "TIMESTAMP '2026-05-11 10:00:00' AS paid_at",
    )


def test_packing_round_trip_preserves_strings_and_decimals(spark):
    # Synthetic strings covering the separator, its escape sequences and invalid UTF-8.
    strings = [
        None,
        b"",
        b"\x1f",
        b"\x1b",
        b"\x1bn",
        b"\x1bs",
        b"\x1b\x1f\x1be",
        "pão ".encode(),
        b"\xff\xc3",
        b"a\xe2",
    ]
    max_decimal = Decimal("99999999999999999.99")
    decimals = [
        None,
        Decimal("0.00"),
        Decimal("-0.01"),
        Decimal("9999999999999999.99"),
        max_decimal,
        -max_decimal,
    ]
    df = make_dataframe(
        spark,
        list(product(strings, strings, decimals)),
        "one binary, other binary, amount decimal(19,2)",
    )
    df = df.selectExpr(
        "string(one) AS `a text`",
        "amount",
        "string(other) AS _texts",
        "array(amount) AS nested",
    )
    df = df.withMetadata("amount", {"comment": "in BRL"})
    packed = PackedTable(df)
    unpacked = packed.unpack(packed.rows.repartition(3))
    assert unpacked.dtypes == df.dtypes and unpacked.schema["amount"].metadata == {
        "comment": "in BRL"
    }
    assert unpacked.exceptAll(df).isEmpty() and df.exceptAll(unpacked).isEmpty()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_table_write_packs_rows_to_reduce_shuffle_bytes(spark, tmp_path, layout):
    table = Table(spark, str(tmp_path), **LAYOUTS[layout])
    payments = generate_payments(spark)
    write_unpacked = (
        payments.repartition("transaction_date")
        .write.format("noop")
        .mode("overwrite")
        .save
    )
    (_, unpacked_usage), (_, packed_usage) = measure_actions(
        spark, [write_unpacked, lambda: table.replace(payments)]
    )
    assert packed_usage.bytes_shuffled < 0.9 * unpacked_usage.bytes_shuffled
    assert rows(table.read()) == rows(payments)
