"""Reference DuckDB SQL for the checks and audits, used to independently validate the Spark code."""

from settlebook.models.duckdb_sql import (
    IS_REPORTABLE,
    WITH_MODELS,
    brl,
    day_of,
    month_of,
    total,
)

_KNOWN_STATUSES = (
    "('captured', 'refunded', 'chargeback', 'pending', 'failed', 'cancelled')"
)
_WRONG_SIGN = "(status = 'captured' AND revenue_impact <= 0) OR (status <> 'captured' AND revenue_impact > 0)"
_INVALID_RATE = "chargeback_rate NOT BETWEEN 0 AND 1"


def _distinct_statuses_sql(table: str, condition: str) -> str:
    return f"SELECT DISTINCT status FROM {table} WHERE {condition}"


def check_results_sql(source_prefix: str = "raw_", model_prefix: str = "") -> str:
    """Build SQL returning one row per declared check. Merchants use `source_prefix`; other models use `model_prefix`."""
    staged, settled, report, summary = (
        model_prefix + name for name in ("staged", "settled", "report", "summary")
    )
    tables = {
        "stg_transactions": staged,
        "stg_merchants": f"(SELECT id AS merchant_id, trade_name FROM {source_prefix}merchants)",
        "transactions_settled": settled,
        "revenue_report": report,
        "merchant_summary": summary,
    }
    required_columns = {
        "stg_transactions": """transaction_id merchant_id amount_cents amount_brl status payment_method
            created_at transaction_date""",
        "stg_merchants": "merchant_id trade_name",
        "transactions_settled": "transaction_id",
        "revenue_report": "transaction_id merchant_id amount_brl status transaction_date",
        "merchant_summary": "merchant_id",
    }
    checks = [
        (
            "stg_transactions",
            "accepted_values",
            "status",
            _distinct_statuses_sql(staged, f"status NOT IN {_KNOWN_STATUSES}"),
        ),
        (
            "revenue_report",
            "accepted_values",
            "status",
            _distinct_statuses_sql(report, f"NOT {IS_REPORTABLE}"),
        ),
        (
            "revenue_report",
            "value_range",
            "amount_brl",
            f"FROM {report} WHERE amount_brl < 0.01",
        ),
        (
            "revenue_report",
            "row_count",
            "*",
            f"SELECT count(*) FROM {report} HAVING count(*) < 1",
        ),
        (
            "revenue_report",
            "revenue_sign",
            "revenue_impact",
            f"FROM {report} WHERE {_WRONG_SIGN}",
        ),
        (
            "merchant_summary",
            "value_range",
            "chargeback_rate",
            f"FROM {summary} WHERE {_INVALID_RATE}",
        ),
    ]
    for model, table in tables.items():
        key, *_ = columns = required_columns[model].split()
        checks.append(
            (
                model,
                "unique",
                key,
                f"SELECT {key} FROM {table} GROUP BY {key} HAVING count({key}) > 1",
            )
        )
        checks += [
            (model, "not_null", column, f"FROM {table} WHERE {column} IS NULL")
            for column in columns
        ]
    return " UNION ALL ".join(
        f"""SELECT '{model}' AS model, '{check_name}' AS check_name, '{column}' AS column_name, count(*) AS failures
        FROM ({violations_sql})"""
        for model, check_name, column, violations_sql in checks
    )


QUALITY_REPORT = (
    f"{WITH_MODELS} SELECT *, failures = 0 AS passed FROM ({check_results_sql()})"
)

# The other checks cannot fail as long as required raw columns are non-null and there is one row per merchant.
QUALITY_OFFENDERS = f"""{WITH_MODELS}
    SELECT 'stg_transactions' AS model, 'unique' AS check_name, 'transaction_id' AS column_name,
           transaction_id AS offender, count(*) AS n_records, 1::BIGINT AS failures
    FROM staged GROUP BY transaction_id HAVING count(*) > 1
    UNION ALL SELECT 'stg_transactions', 'accepted_values', 'status', status, count(*), 1
    FROM staged WHERE status NOT IN {_KNOWN_STATUSES} GROUP BY status
    UNION ALL SELECT 'revenue_report', 'value_range', 'amount_brl', transaction_id, 1, 1
    FROM report WHERE amount_brl < 0.01
    UNION ALL SELECT 'revenue_report', 'revenue_sign', 'revenue_impact', transaction_id, 1, 1
    FROM report WHERE {_WRONG_SIGN}
    UNION ALL SELECT 'revenue_report', 'row_count', '*', NULL, count(*), 1 FROM report HAVING count(*) < 1"""

SOURCE_FRESHNESS = """
    SELECT checked_at, max_loaded_at, (epoch_us(checked_at) - epoch_us(max_loaded_at)) // 1000000 AS age_seconds,
           CASE WHEN age_seconds <= 21600 THEN 'pass' WHEN age_seconds <= 86400 THEN 'warn' ELSE 'error' END AS status
    FROM (SELECT max(updated_at) AS max_loaded_at,
                 unnest(['2026-05-16 01:00:00+00', '2026-05-16 12:00:00+00', '2026-05-17 12:00:00+00']::TIMESTAMPTZ[])
                     AS checked_at
          FROM raw_transactions)"""

REPEATED_KEYS = """
    SELECT 'stg_transactions' AS model, transaction_id AS key_value, count(*) AS n_records,
           count(DISTINCT t) AS n_versions
    FROM raw_transactions t WHERE status <> 'test' GROUP BY transaction_id HAVING count(*) > 1
    UNION ALL
    SELECT 'raw_settlements', settlement_id, count(*), count(DISTINCT s)
    FROM raw_settlements s GROUP BY settlement_id HAVING count(*) > 1"""

NULL_REPORT_CELLS = f"{WITH_MODELS} " + " UNION ALL ".join(
    f"SELECT transaction_id, '{column}' AS column_name, merchant_id FROM report WHERE {column} IS NULL"
    for column in ("merchant_name", "mcc_code", "settlement_id", "paid_at")
)

UNEXPECTED_VALUES = f"""{WITH_MODELS}
    SELECT 'status' AS column_name, status AS found_value, count(*) AS n_records
    FROM staged WHERE status NOT IN {_KNOWN_STATUSES} GROUP BY ALL
    UNION ALL
    SELECT 'payment_method', payment_method, count(*)
    FROM staged WHERE payment_method NOT IN ('pix', 'credit_card', 'debit_card', 'boleto') GROUP BY ALL"""

AMOUNTS_BELOW_MINIMUM = f"""{WITH_MODELS}
    SELECT transaction_id, merchant_id, status, amount_brl FROM report WHERE amount_brl < 0.01"""

WRONG_REVENUE_SIGNS = f"""{WITH_MODELS}
    SELECT transaction_id, status, amount_brl, revenue_impact FROM report WHERE {_WRONG_SIGN}"""

REPORT_ROW_COUNT = (
    f"{WITH_MODELS} SELECT count(*) AS row_count, count(*) >= 1 AS passed FROM report"
)

DAILY_ROW_COUNTS = f"""{WITH_MODELS},
    daily AS (SELECT transaction_date, count(*) AS n FROM report GROUP BY ALL),
    calendar AS (SELECT CAST(unnest(generate_series(DATE '2025-10-29', DATE '2026-05-15', INTERVAL 1 DAY)) AS DATE)
        AS calendar_day),
    compared AS (
        SELECT calendar_day, coalesce((SELECT n FROM daily WHERE transaction_date = calendar_day), 0) AS row_count,
               coalesce((SELECT sum(n) FROM daily WHERE calendar_day - transaction_date IN (7, 14, 21, 28)), 0) / 4
                   AS expected
        FROM calendar)
    SELECT *, CASE WHEN row_count < 1 THEN 'empty' WHEN row_count < expected / 2 THEN 'low'
                   WHEN row_count > expected * 1.5 THEN 'high' ELSE 'ok' END AS verdict
    FROM compared"""

ORPHAN_IDS = f"""{WITH_MODELS}
    SELECT 'unknown_merchant' AS problem, merchant_id AS orphan_id, count(DISTINCT transaction_id) AS referrers
    FROM raw_transactions WHERE merchant_id NOT IN (SELECT id FROM raw_merchants) GROUP BY ALL
    UNION ALL
    SELECT CASE WHEN transaction_id IN (SELECT transaction_id FROM raw_transactions)
                THEN 'unreportable_transaction' ELSE 'unknown_transaction' END, transaction_id,
                count(DISTINCT settlement_id)
    FROM entries WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM payments)
    GROUP BY transaction_id"""

ROW_FATES = f"""
    SELECT {month_of(day_of("created_at"))} AS month, fate, count(*) AS row_count,
           {total(brl("amount_cents"))} AS amount
    FROM (SELECT *, CASE WHEN status = 'test' THEN 'test' WHEN NOT {IS_REPORTABLE} THEN 'not_reportable'
                         WHEN rank() OVER versions > 1 THEN 'superseded'
                         WHEN row_number() OVER versions > 1 THEN 'copy' ELSE 'reported' END AS fate
          FROM raw_transactions
          WINDOW versions AS (PARTITION BY transaction_id, {IS_REPORTABLE} ORDER BY updated_at DESC NULLS LAST))
    GROUP BY ALL"""
