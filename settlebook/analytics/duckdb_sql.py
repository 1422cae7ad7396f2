"""DuckDB reference queries for the exact analytics, used to independently validate the Spark results."""

from settlebook.models.duckdb_sql import (
    CHARGEBACK_COUNT,
    WITH_MODELS,
    brl,
    changed_tables,
    count_where,
    month_of,
    model_tables,
    total,
    total_or_zero,
)

_MONTH = month_of("transaction_date")
_REVENUE = total("revenue_impact")
_WITH_LISTINGS = f"""{WITH_MODELS},
    batches AS (SELECT DISTINCT * FROM raw_settlements),
    listings AS (SELECT DISTINCT * FROM entries WHERE transaction_id IS NOT NULL)"""
_LATEST_FIRST = (
    "PARTITION BY transaction_id ORDER BY settlement_date DESC, settlement_id DESC"
)


def _json_value(key: str, *json_types: str) -> str:
    json_expr = "if(json_valid(metadata), metadata, 'null')"
    json_args = f"{json_expr}, '$.{key}'"
    return f"CASE WHEN json_type({json_args}) IN {json_types} THEN json_extract_string({json_args}) END"


def _connected_components_sql(memberships_sql: str) -> str:
    """Build CTEs over (`node`, `link`) rows; `labels` maps each node to the smallest node in its component."""
    return f"""
    memberships AS ({memberships_sql}),
    spokes AS (SELECT DISTINCT node AS a, min(node) OVER (PARTITION BY link) AS b FROM memberships),
    neighbours AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
    reached(node, label) AS (
        SELECT a, a FROM neighbours GROUP BY a HAVING a <= min(b)
        UNION SELECT b, label FROM reached JOIN neighbours ON a = node AND b > label),
    labels AS (SELECT node, min(label) AS label FROM reached GROUP BY node)"""


SETTLEMENT_HISTORY = f"""{_WITH_LISTINGS}
    SELECT transaction_id, settlement_id, merchant_id, settlement_date, fee_amount,
           CAST(if(settlement_id IS NULL, NULL, row_number() OVER ({_LATEST_FIRST})) AS INTEGER) AS recency,
           count(settlement_id) OVER (PARTITION BY transaction_id) AS batches
    FROM payments LEFT JOIN listings USING (transaction_id)"""

BATCH_RECONCILIATION = f"""{_WITH_LISTINGS},
    counted AS (
        SELECT b.settlement_id, b.settlement_date, count(l.transaction_id) AS listed,
               count(p.transaction_id) AS matched,
               {total_or_zero("p.amount_brl")} AS payment_amount,
               CAST({brl("net_amount_cents")} + {brl("fee_amount_cents")} AS DECIMAL(29, 2)) AS batch_amount
        FROM batches b LEFT JOIN listings l ON l.settlement_id = b.settlement_id
        LEFT JOIN payments p ON p.transaction_id = l.transaction_id GROUP BY ALL)
    SELECT *, CAST(batch_amount - payment_amount AS DECIMAL(29, 2)) AS difference,
           CASE WHEN listed = 0 THEN 'empty' WHEN matched < listed THEN 'unmatched'
                WHEN difference <> 0 THEN 'mismatch' ELSE 'ok' END AS verdict
    FROM counted"""

FEE_OVERCOUNT = f"""{_WITH_LISTINGS},
    used AS (SELECT settlement_id, any_value(fee_amount) AS once, sum(fee_amount) AS reported FROM report GROUP BY ALL)
    SELECT {month_of("settlement_date")} AS month, count(*) AS batches, {total(brl("fee_amount_cents"))} AS batch_fees,
           {total_or_zero("once")} AS current_fees, {total_or_zero("reported")} AS reported_fees,
           {total_or_zero("reported - once")} AS overcount
    FROM batches LEFT JOIN used USING (settlement_id) GROUP BY month"""

FEE_SHARES = f"""{_WITH_LISTINGS},
    weighted AS (
        SELECT settlement_id, transaction_id, merchant_id, CAST(fee_amount * 100 AS HUGEINT) AS fee,
               if(bool_and(amount_cents = 0) OVER (PARTITION BY settlement_id), 1, abs(CAST(amount_cents AS HUGEINT)))
                   AS weight,
               row_number() OVER ({_LATEST_FIRST}) = 1 AS is_latest
        FROM listings JOIN payments USING (transaction_id)),
    divided AS (
        SELECT *, (fee * weight % whole + whole) % whole AS remainder, (fee * weight - remainder) // whole AS cents
        FROM (SELECT *, sum(weight) OVER (PARTITION BY settlement_id) AS whole FROM weighted)),
    topped_up AS (
        SELECT *, cents + if(row_number() OVER (PARTITION BY settlement_id ORDER BY remainder DESC, transaction_id)
                             <= fee - sum(cents) OVER (PARTITION BY settlement_id), 1, 0) AS share
        FROM divided)
    SELECT settlement_id, transaction_id, merchant_id, {brl("share")} AS fee_share, is_latest FROM topped_up"""

FEES_BY_MERCHANT = f"""
    SELECT merchant_id, {count_where("is_latest")} AS settled_payments,
           {total("if(is_latest, fee_share, 0)")} AS current_fees,
           {total("if(is_latest, 0, fee_share)")} AS superseded_fees
    FROM ({FEE_SHARES}) GROUP BY merchant_id"""

UNSETTLED_AGING = f"""{WITH_MODELS}
    SELECT merchant_id, if(settlement_id IS NULL, 'unsettled', 'unpaid') AS stage,
           CASE WHEN age > 60 THEN '61+' WHEN age > 30 THEN '31-60' WHEN age > 10 THEN '11-30' ELSE '0-10' END
               AS age_band,
           count(*) AS transactions, {total("amount_brl")} AS amount, min(transaction_date) AS oldest_date
    FROM (SELECT *, DATE '2026-05-15' - transaction_date AS age FROM report)
    WHERE status = 'captured' AND paid_at IS NULL GROUP BY ALL"""

SETTLEMENT_LAG = f"""{WITH_MODELS},
    lags AS (
        SELECT transaction_id, transaction_date, payment_method,
               CAST(min(settlement_date - transaction_date) AS INTEGER) AS days
        FROM payments LEFT JOIN entries USING (transaction_id) GROUP BY ALL),
    grouped AS (
        SELECT {_MONTH} AS month, payment_method, count(*) AS transactions, count(days) AS settled,
               list(days ORDER BY days NULLS LAST) AS sorted, max(days) AS max_days,
               {count_where("days > 10")} AS beyond_lookback
        FROM lags GROUP BY ALL)
    SELECT month, payment_method, transactions, settled, sorted[(settled + 1) // 2] AS median_days,
           sorted[(settled * 95 + 99) // 100] AS p95_days, max_days, beyond_lookback
    FROM grouped"""

SETTLEMENT_FAMILIES = f"""{_WITH_LISTINGS},
    {_connected_components_sql("SELECT settlement_id AS node, transaction_id AS link FROM listings")},
    named AS (SELECT *, coalesce(label, settlement_id) AS family_id
        FROM batches LEFT JOIN labels ON node = settlement_id),
    sizes AS (
        SELECT family_id, count(DISTINCT transaction_id) AS family_transactions
        FROM named LEFT JOIN listings USING (settlement_id) GROUP BY ALL)
    SELECT settlement_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_batches, family_transactions,
           first(settlement_id) OVER (PARTITION BY family_id ORDER BY settlement_date DESC, settlement_id DESC)
               AS latest_id
    FROM named JOIN sizes USING (family_id)"""

REVENUE_TREND = f"""{WITH_MODELS},
    daily AS (
        SELECT merchant_id, transaction_date, {_REVENUE} AS net_revenue, count(*) AS n, {CHARGEBACK_COUNT} AS disputes
        FROM report GROUP BY ALL)
    SELECT merchant_id, transaction_date, net_revenue,
           CAST(sum(net_revenue) OVER (PARTITION BY merchant_id ORDER BY transaction_date) AS DECIMAL(29, 2))
               AS running_revenue,
           CAST(sum(net_revenue) OVER (PARTITION BY merchant_id, {_MONTH} ORDER BY transaction_date) AS DECIMAL(29, 2))
               AS month_to_date,
           CAST(sum(n) OVER recent AS BIGINT) AS transactions_30d,
           CAST(sum(disputes) OVER recent AS BIGINT) AS chargebacks_30d,
           sum(disputes) OVER recent / sum(n) OVER recent AS chargeback_rate_30d
    FROM daily WINDOW recent AS (PARTITION BY merchant_id ORDER BY transaction_date RANGE INTERVAL 29 DAY PRECEDING)"""

BUSIEST_MERCHANT_STATEMENT = f"""{WITH_MODELS}
    SELECT transaction_id, merchant_id, row_number() OVER in_order AS line_no, created_at, status, payment_method,
           settlement_id, revenue_impact, CAST(sum(revenue_impact) OVER in_order AS DECIMAL(29, 2)) AS balance
    FROM report
    WHERE merchant_id = (SELECT merchant_id FROM summary ORDER BY total_transactions DESC, merchant_id LIMIT 1)
      AND {_MONTH} = DATE '2026-04-01'
    WINDOW in_order AS (ORDER BY created_at, transaction_id)"""

_WITH_MONTHLY = f"""{WITH_MODELS},
    monthly AS (SELECT merchant_id, mcc_code, {_MONTH} AS month, {_REVENUE} AS net_revenue FROM report GROUP BY ALL)"""

TOP_MERCHANTS = f"""{_WITH_MONTHLY}
    SELECT m.month, m.mcc_code,
           CAST(row_number() OVER (PARTITION BY m.month, m.mcc_code ORDER BY m.net_revenue DESC, m.merchant_id)
               AS INTEGER) AS position,
           m.merchant_id, m.net_revenue, p.net_revenue AS previous_revenue,
           if(p.net_revenue > 0, (m.net_revenue - p.net_revenue) / p.net_revenue, NULL) AS growth
    FROM monthly m LEFT JOIN monthly p ON p.merchant_id = m.merchant_id AND p.month + INTERVAL 1 MONTH = m.month
    QUALIFY position <= 10"""

CATEGORY_CHARGEBACKS = f"""{WITH_MODELS}
    SELECT category, count(*) AS total_transactions, {CHARGEBACK_COUNT} AS chargebacks,
           {total_or_zero("if(status = 'chargeback', amount_brl, NULL)")} AS chargeback_amount,
           chargebacks / count(*) AS chargeback_rate,
           CAST(rank() OVER (ORDER BY chargebacks DESC) AS INTEGER) AS position
    FROM report LEFT JOIN mcc_categories USING (mcc_code) GROUP BY category"""

COHORT_RETENTION = f"""{_WITH_MONTHLY},
    cohorts AS (
        SELECT merchant_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
        FROM monthly GROUP BY merchant_id)
    SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
           count(*) AS active_merchants, count(*) / cohort_size AS retention, {total("net_revenue")} AS net_revenue
    FROM monthly JOIN cohorts USING (merchant_id) GROUP BY cohort_month, months_since, cohort_size"""

MERCHANT_MOVEMENT = f"""{_WITH_MONTHLY},
    months AS (SELECT CAST(unnest(generate_series(DATE '2025-11-01', DATE '2026-04-01', INTERVAL 1 MONTH)) AS DATE)
        AS month),
    states AS (
        SELECT c.month, merchant_id, bool_or(m.month = c.month) AS now,
               bool_or(m.month + INTERVAL 1 MONTH = c.month) AS before,
               bool_or(m.month < c.month) AS ever
        FROM months c LEFT JOIN monthly m ON m.month <= c.month GROUP BY ALL)
    SELECT month, {count_where("now")} AS active, {count_where("now AND before")} AS retained,
           {count_where("now AND NOT ever")} AS new_merchants, {count_where("now AND ever AND NOT before")} AS returned,
           {count_where("before AND NOT now")} AS churned, churned / nullif({count_where("before")}, 0) AS churn_rate
    FROM states GROUP BY month"""

LIFETIME_VALUE = f"""{WITH_MODELS}
    SELECT mcc_code, count(*) AS merchants, {total("total_revenue")} AS total_value,
           sum(total_revenue) / count(*) AS mean_value,
           list(total_revenue ORDER BY total_revenue)[(count(*) + 1) // 2] AS median_value,
           avg(last_transaction - first_transaction + 1) AS mean_lifetime_days
    FROM summary GROUP BY mcc_code"""

_MERCHANT_STATES = """
    states AS (
        SELECT id, CAST(NULL AS TIMESTAMPTZ) AS changed_at, false AS deleted, trade_name, mcc_code FROM raw_merchants
        UNION ALL
        SELECT id, changed_at, deleted, if(deleted, NULL, trade_name), if(deleted, NULL, mcc_code) FROM merchant_changes
        QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1)"""

MERCHANT_VERSIONS = f"""WITH {_MERCHANT_STATES},
    turns AS (
        SELECT * FROM states WINDOW history AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
        QUALIFY deleted <> lag(deleted, 1, true) OVER history OR trade_name IS DISTINCT
    FROM lag(trade_name) OVER history
             OR mcc_code IS DISTINCT FROM lag(mcc_code) OVER history),
    periods AS (SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST) AS valid_to
        FROM turns)
    SELECT id AS merchant_id, CAST(row_number() OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST) AS INTEGER)
           AS version_no,
           trade_name, mcc_code, changed_at AS valid_from, valid_to
    FROM periods WHERE NOT deleted"""

REVENUE_BY_CODE_AT_SALE = f"""WITH {changed_tables()}, {model_tables("next_")}, {_MERCHANT_STATES},
    timeline AS (SELECT id, coalesce(changed_at, TIMESTAMPTZ '-infinity') AS since, mcc_code FROM states),
    latest AS (SELECT id, arg_max_null(mcc_code, since) AS mcc_now FROM timeline GROUP BY id)
    SELECT t.mcc_code AS mcc_at_sale, mcc_now, count(*) AS transactions, {_REVENUE} AS net_revenue
    FROM report r ASOF LEFT JOIN timeline t ON t.id = r.merchant_id AND r.created_at >= t.since
    LEFT JOIN latest l ON l.id = r.merchant_id GROUP BY ALL"""

REVENUE_IN_CURRENCIES = f"""{WITH_MODELS},
    priced AS (
        SELECT p.currency, transaction_date, revenue_impact, CAST(revenue_impact * 100 AS HUGEINT) AS cents,
               CAST(CAST(brl_per_unit AS DECIMAL(18, 4)) * 10000 AS HUGEINT) AS rate
        FROM (SELECT *, unnest(['USD', 'EUR']) AS currency FROM report) p
        ASOF LEFT JOIN (FROM fx_rates WHERE brl_per_unit > 0) r ON r.currency = p.currency
            AND transaction_date >= rate_date)
    SELECT currency, {_MONTH} AS month, count(*) AS transactions, count(*) - count(rate) AS unconverted,
           {_REVENUE} AS revenue_brl,
           CAST(CAST(sum(sign(cents) * ((abs(cents) * 20000 + rate) // (2 * rate))) AS DECIMAL(29, 0)) * 0.01
               AS DECIMAL(29, 2))
               AS revenue_converted
    FROM priced GROUP BY ALL"""

APPROVAL_RATES = f"""{WITH_MODELS},
    attempts AS (FROM staged QUALIFY row_number()
        OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1),
    counted AS (
        SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS week_start, payment_method, count(*) AS attempts,
               {count_where("status IN ('captured', 'refunded', 'chargeback')")} AS approved,
               {count_where("status = 'pending'")} AS pending,
               {count_where("status = 'failed'")} AS failed, {count_where("status = 'cancelled'")} AS cancelled
        FROM attempts GROUP BY ALL)
    SELECT *, attempts - approved - pending - failed - cancelled AS unrecognized,
           approved / nullif(approved + failed, 0) AS approval_rate
    FROM counted"""

METADATA_BREAKDOWN = f"""{WITH_MODELS}
    SELECT {_json_value("channel", "VARCHAR")} AS channel,
           try_cast({_json_value("installments", "BIGINT", "UBIGINT")} AS INTEGER) AS installments,
           count(*) AS transactions, {total("amount_brl")} AS gross_volume, {CHARGEBACK_COUNT} AS chargebacks,
           {CHARGEBACK_COUNT} / count(*) AS chargeback_rate
    FROM payments GROUP BY ALL"""

DUPLICATE_CHARGES = f"""{WITH_MODELS}
    SELECT transaction_id, lag(transaction_id) OVER charges AS previous_id, merchant_id, customer_id, amount_brl,
           (epoch_us(created_at) - lag(epoch_us(created_at)) OVER charges) // 1000000 AS gap_seconds
    FROM payments WHERE status = 'captured' AND customer_id IS NOT NULL
    WINDOW charges AS (PARTITION BY merchant_id, customer_id, amount_cents ORDER BY created_at, transaction_id)
    QUALIFY epoch_us(created_at) - lag(epoch_us(created_at)) OVER charges <= 300000000"""

_CUSTOMER_DEVICE_EDGES = f"""
    SELECT customer_id AS node, {_json_value("device", "VARCHAR")} AS link FROM payments
    WHERE customer_id IS NOT NULL AND link <> ''"""

LINKED_CUSTOMERS = f"""{WITH_MODELS}, {_connected_components_sql(_CUSTOMER_DEVICE_EDGES)},
    rings AS (
        SELECT label AS group_id, count(DISTINCT node) AS group_size, count(*) AS group_transactions,
               {CHARGEBACK_COUNT} AS group_chargebacks
        FROM labels JOIN payments ON customer_id = node GROUP BY label)
    SELECT node AS customer_id, rings.* FROM labels JOIN rings ON group_id = label WHERE group_size > 1"""

REVENUE_RESTATEMENT = f"""{WITH_MODELS}, {changed_tables()}, {model_tables("next_", "next_")},
    causes AS (
        SELECT transaction_id, CASE
            WHEN b.transaction_id IS NULL THEN 'added' WHEN a.transaction_id IS NULL THEN 'removed'
            WHEN {month_of("b.transaction_date")} <> {month_of("a.transaction_date")} THEN 'redated'
            WHEN b.status <> a.status THEN 'status' WHEN b.amount_brl <> a.amount_brl THEN 'amount'
            WHEN b.settlement_id IS DISTINCT FROM a.settlement_id OR b.fee_amount IS DISTINCT FROM a.fee_amount
            THEN 'batch' ELSE 'unchanged' END AS cause
        FROM report b FULL JOIN next_report a USING (transaction_id)),
    sides AS (SELECT *, false AS is_after FROM report UNION ALL SELECT *, true FROM next_report)
    SELECT {month_of("transaction_date")} AS month, cause,
           {count_where("NOT is_after")} AS transactions_before, {count_where("is_after")} AS transactions_after,
           {total_or_zero("if(is_after, NULL, revenue_impact)")} AS revenue_before,
           {total_or_zero("if(is_after, revenue_impact, NULL)")} AS revenue_after,
           {total_or_zero("if(is_after, NULL, fee_amount)")} AS fees_before,
           {total_or_zero("if(is_after, fee_amount, NULL)")} AS fees_after
    FROM sides JOIN causes USING (transaction_id) GROUP BY ALL"""
