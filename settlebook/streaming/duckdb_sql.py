"""DuckDB reference queries that compute, from full tables, each stream's expected output once it has caught up."""

from settlebook.models.duckdb_sql import (
    CHARGEBACK_COUNT,
    IS_REPORTABLE,
    WITH_MODELS,
    brl,
    changed_tables,
    count_where,
    model_tables,
    total,
)
from settlebook.sources.duckdb_sql import LOAD_CTES

INGESTED_FILES = f"""WITH {LOAD_CTES}
    SELECT file_name, {count_where("reason IS NULL")} AS loaded_rows, count(reason) AS rejected_rows,
           {total(f"if(reason IS NULL, {brl('amount_cents')}, NULL)")} AS loaded_amount
    FROM transactions_checked GROUP BY ALL"""

CURRENT_TRANSACTIONS = """
    SELECT * EXCLUDE (change_id, changed_at, deleted), change_id AS last_change_id
    FROM (FROM raw_transactions UNION ALL BY NAME FROM transaction_changes)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC NULLS LAST,
        updated_at DESC NULLS LAST) = 1
        AND deleted IS NOT true"""

SETTLEMENT_MATCHES = f"""{WITH_MODELS}
    SELECT transaction_id, merchant_id, status, amount_brl, settlement_id, settlement_date, fee_amount FROM settled"""

HOURLY_METRICS = f"""{WITH_MODELS}
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS hour_start, payment_method,
           {total("revenue_impact")} AS net_revenue, {total("amount_brl")} AS gross_volume,
           count(*) AS total_transactions,
           {CHARGEBACK_COUNT} AS chargeback_volume, {CHARGEBACK_COUNT} / count(*) AS chargeback_rate
    FROM report GROUP BY ALL"""

MERCHANT_KPIS = f"""WITH {changed_tables()}, {model_tables("next_")}
    SELECT merchant_id, total_transactions, total_revenue, chargebacks, chargeback_rate FROM summary"""

CHARGEBACK_ALERTS = f"""{WITH_MODELS}
    SELECT merchant_id, timezone('UTC', CAST(transaction_date - days_back AS TIMESTAMP)) AS window_start,
           count(*) AS transactions,
           {CHARGEBACK_COUNT} AS chargebacks, {CHARGEBACK_COUNT} / count(*) AS chargeback_rate
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_back FROM payments)
    GROUP BY ALL HAVING chargebacks * 50 > transactions"""

RETRY_SESSIONS = f"""
    WITH instants AS (
        SELECT merchant_id, customer_id, created_at,
               epoch_us(created_at) - lag(epoch_us(created_at))
                   OVER (PARTITION BY merchant_id, customer_id ORDER BY created_at) AS gap
        FROM raw_transactions WHERE customer_id IS NOT NULL AND status <> 'test'
        GROUP BY merchant_id, customer_id, created_at),
    numbered AS (
        SELECT *, {count_where("gap > 600000000")} OVER (PARTITION BY merchant_id, customer_id ORDER BY created_at)
               AS session
        FROM instants)
    SELECT merchant_id, customer_id, min(created_at) AS first_at, max(created_at) AS last_at,
           count(DISTINCT transaction_id) AS attempts,
           count(DISTINCT transaction_id) FILTER (status = 'failed') AS failed,
           count(DISTINCT transaction_id) FILTER ({IS_REPORTABLE}) AS approved
    FROM raw_transactions JOIN numbered USING (merchant_id, customer_id, created_at)
    WHERE status <> 'test' GROUP BY merchant_id, customer_id, session HAVING attempts >= 3"""

FEED_GAPS = """
    WITH instants AS (
        SELECT 'transactions' AS feed, changed_at FROM transaction_changes
        UNION SELECT 'settlements', changed_at FROM settlement_changes
        UNION SELECT 'merchants', changed_at FROM merchant_changes),
    gaps AS (SELECT feed, lag(changed_at) OVER (PARTITION BY feed ORDER BY changed_at) AS gap_start,
        changed_at AS gap_end FROM instants)
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
           if(epoch_us(gap_end) - epoch_us(gap_start) > 86400000000, 'error', 'warn') AS status
    FROM gaps WHERE epoch_us(gap_end) - epoch_us(gap_start) > 21600000000"""
