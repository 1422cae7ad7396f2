"""The metrics and questions in plain DuckDB SQL, as an independent check on the Spark code."""

from settlebook.models.duckdb_sql import (
    CHARGEBACK_COUNT,
    WITH_MODELS,
    count_where,
    day_of,
    month_of,
    total,
    total_or_zero,
)

_METRICS = {
    "net_revenue": total("revenue_impact"),
    "gross_volume": total("amount_brl"),
    "fee_income": total("fee_amount"),
    "total_transactions": "count(*)",
    "chargeback_volume": CHARGEBACK_COUNT,
    "chargeback_rate": f"{CHARGEBACK_COUNT} / nullif(count(*), 0)",
}
_METRIC_SELECT_LIST = ", ".join(f"{sql} AS {name}" for name, sql in _METRICS.items())
_MONTH = month_of("transaction_date")
_PERIODS = {
    "last_month": "transaction_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'",
    "this_quarter": "transaction_date >= DATE '2026-04-01'",
    "last_week": "transaction_date >= DATE '2026-05-08'",
}
_TODAY_FILTER = "transaction_date = DATE '2026-05-15'"


def _monthly_metric_sql(metric: str) -> str:
    return f"{WITH_MODELS} SELECT {_MONTH} AS metric_time, {_METRICS[metric]} AS {metric} FROM report GROUP BY ALL"


def _high_chargebacks_sql(condition: str) -> str:
    return f"""{WITH_MODELS}
    SELECT merchant_id, merchant_name, {_METRICS["chargeback_rate"]} AS chargeback_rate
    FROM report WHERE {condition} GROUP BY ALL HAVING {CHARGEBACK_COUNT} * 50 > count(*)"""


METRICS_TOTAL = f"{WITH_MODELS} SELECT {_METRIC_SELECT_LIST} FROM report"

MONTHLY_NET_REVENUE = _monthly_metric_sql("net_revenue")
MONTHLY_GROSS_VOLUME = _monthly_metric_sql("gross_volume")
MONTHLY_FEE_INCOME = _monthly_metric_sql("fee_income")
MONTHLY_TRANSACTIONS = _monthly_metric_sql("total_transactions")
MONTHLY_CHARGEBACKS = _monthly_metric_sql("chargeback_volume")
MONTHLY_CHARGEBACK_RATE = _monthly_metric_sql("chargeback_rate")

METRICS_BY_DIMENSION = f"{WITH_MODELS} " + " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, {name} AS dimension_value, {_METRIC_SELECT_LIST} FROM report GROUP BY {name}"
    for name in ("status", "payment_method", "mcc_code", "merchant_id")
)

METRICS_BY_GRAIN = f"{WITH_MODELS} " + " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, CAST(date_trunc('{grain}', transaction_date) AS DATE) AS metric_time, {_METRIC_SELECT_LIST}
    FROM report GROUP BY metric_time"""
    for grain in ("day", "week", "month", "quarter", "year")
)

METRICS_ON_CALENDAR = f"{WITH_MODELS} " + " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, *
    FROM (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2026-05-15', INTERVAL 1 {grain})) AS DATE)
        AS metric_time)
    LEFT JOIN (SELECT CAST(date_trunc('{grain}', transaction_date) AS DATE) AS metric_time, {_METRIC_SELECT_LIST}
               FROM report WHERE transaction_date <= DATE '2026-05-15' GROUP BY ALL) USING (metric_time)"""
    for grain in ("day", "month")
)

NET_REVENUE_BY_NAME_AND_MONTH = f"""{WITH_MODELS}
    SELECT merchant_name, {_MONTH} AS metric_time, {_METRICS["net_revenue"]} AS net_revenue FROM report GROUP BY ALL"""

WEEKLY_CARD_METRICS = f"""{WITH_MODELS}
    SELECT mcc_code, payment_method, CAST(date_trunc('week', transaction_date) AS DATE) AS metric_time, {_METRIC_SELECT_LIST}
    FROM report WHERE transaction_date >= DATE '2026-01-01' AND payment_method IN ('credit_card', 'debit_card')
    GROUP BY ALL"""

METRICS_CUBE = f"""{WITH_MODELS}
    SELECT CAST(grouping(month, payment_method, mcc_code) AS INTEGER) AS grouping_level, month, payment_method,
           mcc_code, {_METRIC_SELECT_LIST}
    FROM (SELECT *, {_MONTH} AS month FROM report) GROUP BY CUBE (month, payment_method, mcc_code)
    HAVING count(*) > 0"""

KPIS_BY_CODE = f"""{WITH_MODELS}
    SELECT if(grouping(mcc_code) = 1, 'all', 'mcc') AS scope, mcc_code, count(DISTINCT merchant_id) AS merchants,
           count(*) AS total_transactions, {_METRICS["net_revenue"]} AS total_revenue,
           {_METRICS["fee_income"]} AS total_fees,
           {CHARGEBACK_COUNT} AS chargebacks, {_METRICS["chargeback_rate"]} AS chargeback_rate,
           min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction
    FROM report GROUP BY ROLLUP (mcc_code)"""

DISTINCT_COUNTS = f"""{WITH_MODELS}
    SELECT if(grouping(month) = 1, 'all', 'month') AS scope, month, count(DISTINCT transaction_id) AS transactions,
           count(DISTINCT customer_id) AS customers, count(DISTINCT merchant_id) AS merchants,
           {count_where("customer_id IS NULL")} AS anonymous
    FROM (SELECT *, {_MONTH} AS month FROM payments) GROUP BY ROLLUP (month)"""

PIX_VOLUME_LAST_MONTH = f"""{WITH_MODELS}
    SELECT merchant_id, {_METRICS["gross_volume"]} AS gross_volume
    FROM report WHERE payment_method = 'pix' AND {_PERIODS["last_month"]} GROUP BY ALL"""

NET_REVENUE_SINCE = f"""{WITH_MODELS}
    SELECT DATE '2024-01-01' AS start_date, {_METRICS["net_revenue"]} AS net_revenue
    FROM report WHERE transaction_date >= DATE '2024-01-01'"""

FEES_LAST_WEEK = f"""{WITH_MODELS}
    SELECT merchant_name, {_METRICS["fee_income"]} AS fee_income
    FROM report WHERE merchant_name IS NOT NULL AND {_PERIODS["last_week"]} GROUP BY ALL"""

HIGH_CHARGEBACK_MERCHANTS = _high_chargebacks_sql("true")

HIGH_CHARGEBACK_THIS_QUARTER = _high_chargebacks_sql(_PERIODS["this_quarter"])

RELATIVE_PERIOD_METRICS = f"{WITH_MODELS} " + " UNION ALL ".join(
    f"SELECT '{period}' AS period, {_METRIC_SELECT_LIST} FROM report WHERE {condition}"
    for period, condition in {**_PERIODS, "today_local": _TODAY_FILTER}.items()
)

PAYMENTS_IN_RELATIVE_PERIODS = f"""{WITH_MODELS}
    SELECT transaction_id, transaction_date,
           {", ".join(f"{condition} AS {period}" for period, condition in _PERIODS.items())}
    FROM report WHERE last_month OR this_quarter OR last_week"""

PAYMENTS_OF_LOCAL_TODAY = f"""{WITH_MODELS}
    SELECT transaction_id, merchant_id, created_at, revenue_impact FROM report WHERE {_TODAY_FILTER}"""

LOCAL_DAY_REVENUE = f"""{WITH_MODELS},
    sides AS (
        SELECT transaction_date AS calendar_day, revenue_impact AS utc, CAST(NULL AS DECIMAL(19, 2)) AS shifted
        FROM report
        UNION ALL SELECT {day_of("created_at - INTERVAL 3 HOUR")}, NULL, revenue_impact FROM report)
    SELECT calendar_day, count(utc) AS utc_transactions, {total_or_zero("utc")} AS utc_revenue,
           count(shifted) AS local_transactions, {total_or_zero("shifted")} AS local_revenue
    FROM sides GROUP BY ALL"""
