"""Test helpers for building source rows and converting them to DataFrames or Parquet tables."""

from collections.abc import Iterable
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from settlebook import schemas
from settlebook.sources.extracts import TABLE_SCHEMAS, Extract

Row = dict[str, object]

brl = Decimal
day = date.fromisoformat


def utc_timestamp(value: str | datetime | None) -> datetime | None:
    """An instant written in UTC, such as "2026-05-01 12:00"."""
    return (
        datetime.fromisoformat(value).replace(tzinfo=timezone.utc)
        if isinstance(value, str)
        else value
    )


def transaction(
    transaction_id: str,
    cents: int = 1000,
    status: str = "captured",
    created: str | datetime = "2026-05-01 12:00",
    updated: str | datetime | None = None,
    **others: object,
) -> Row:
    return {
        "transaction_id": transaction_id,
        "merchant_id": "m1",
        "customer_id": "c1",
        "amount_cents": cents,
        "status": status,
        "payment_method": "pix",
        "created_at": utc_timestamp(created),
        "updated_at": utc_timestamp(updated),
        "metadata": None,
        **others,
    }


def make_settlement(
    settlement_id: str,
    settlement_date: str,
    transaction_ids: Iterable[str | None],
    fee: int = 30,
    net: int = 970,
    paid: str | None = None,
) -> Row:
    return {
        "settlement_id": settlement_id,
        "net_amount_cents": net,
        "fee_amount_cents": fee,
        "settlement_date": day(settlement_date),
        "paid_at": utc_timestamp(paid),
        "transaction_ids": list(transaction_ids),
    }


def make_merchant(
    merchant_id: str,
    trade_name: str = "Padaria",
    mcc_code: str | None = "5462",
    created: str | None = None,
) -> Row:
    return {
        "id": merchant_id,
        "trade_name": trade_name,
        "mcc_code": mcc_code,
        "created_at": utc_timestamp(created),
    }


def make_change(
    change_id: int,
    row: Row,
    changed_at: str | datetime = "2026-05-18 09:00",
    deleted: bool = False,
) -> Row:
    return {
        "change_id": change_id,
        "changed_at": utc_timestamp(changed_at),
        "deleted": deleted,
        **row,
    }


def make_csv_lines(file_name: str, *lines: str) -> list[Row]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def make_dataframe(
    spark: SparkSession, rows: Iterable[Row | tuple], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(
            rows, DataType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def extract(
    spark: SparkSession,
    transactions: Iterable[Row] = (),
    settlements: Iterable[Row] = (),
    merchants: Iterable[Row] = (),
) -> Extract:
    return Extract.of(
        transactions=make_dataframe(spark, transactions, schemas.TRANSACTIONS),
        settlements=make_dataframe(spark, settlements, schemas.SETTLEMENTS),
        merchants=make_dataframe(spark, merchants, schemas.MERCHANTS),
    )


def write_tables(folder: Path, **tables: Iterable[Row]) -> str:
    """Write the source tables to a data folder and return its path. Unspecified tables are created empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        append_table_file(folder, table_name, tables.get(table_name, ()))
    return str(folder)


def append_table_file(folder: Path, table_name: str, rows: Iterable[Row]) -> None:
    """Append a Parquet part file to a table in a data folder."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, TABLE_SCHEMAS[table_name]),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def _to_arrow_table(rows: Iterable[Row | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(field.with_nullable(True) for field in to_arrow_schema(schema)),
    )
