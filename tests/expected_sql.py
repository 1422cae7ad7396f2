"""Maps each query with an exact result to its DuckDB reference SQL."""

from settlebook.analytics import duckdb_sql as analytics_sql
from settlebook.analytics import queries as analytics
from settlebook.metrics import duckdb_sql as metrics_sql
from settlebook.metrics import queries as metrics
from settlebook.models import queries as models
from settlebook.quality import duckdb_sql as quality_sql
from settlebook.quality import queries as quality
from settlebook.sources import duckdb_sql as sources_sql
from settlebook.sources import queries as sources
from settlebook.streaming import duckdb_sql as streaming_sql
from settlebook.streaming import queries as streaming

EXPECTED_SQL = {
    sources.load_transactions: sources_sql.LOADED_TRANSACTIONS,
    sources.load_settlements: sources_sql.LOADED_SETTLEMENTS,
    sources.load_merchants: sources_sql.LOADED_MERCHANTS,
    sources.load_raw_tables: sources_sql.LOAD_REPORT,
    sources.load_rejects: sources_sql.REJECTED_LINES,
    sources.source_contract_check: sources_sql.HEADER_PROBLEMS,
    sources.required_fields: sources_sql.MISSING_REQUIRED,
    sources.truncate_load: sources_sql.EXTRACT_ROW_COUNTS,
    sources.ndjson_roundtrip: sources_sql.SETTLEMENTS_UNCHANGED,
    sources.merge_upsert: sources_sql.UPSERTED_TRANSACTIONS,
    sources.safe_cast_transactions: sources_sql.TRANSACTIONS_FROM_TEXT,
    sources.safe_cast_settlements: sources_sql.SETTLEMENTS_FROM_TEXT,
    quality.quality_report: quality_sql.QUALITY_REPORT,
    quality.quality_offenders: quality_sql.QUALITY_OFFENDERS,
    quality.source_freshness: quality_sql.SOURCE_FRESHNESS,
    quality.check_unique: quality_sql.REPEATED_KEYS,
    quality.check_not_null: quality_sql.NULL_REPORT_CELLS,
    quality.check_accepted_values: quality_sql.UNEXPECTED_VALUES,
    quality.check_value_range: quality_sql.AMOUNTS_BELOW_MINIMUM,
    quality.check_revenue_sign: quality_sql.WRONG_REVENUE_SIGNS,
    quality.check_row_count: quality_sql.REPORT_ROW_COUNT,
    quality.check_daily_row_count: quality_sql.DAILY_ROW_COUNTS,
    quality.orphan_references: quality_sql.ORPHAN_IDS,
    quality.layer_reconciliation: quality_sql.ROW_FATES,
    metrics.metrics_total: metrics_sql.METRICS_TOTAL,
    metrics.monthly_net_revenue: metrics_sql.MONTHLY_NET_REVENUE,
    metrics.monthly_gross_volume: metrics_sql.MONTHLY_GROSS_VOLUME,
    metrics.monthly_fee_income: metrics_sql.MONTHLY_FEE_INCOME,
    metrics.monthly_transactions: metrics_sql.MONTHLY_TRANSACTIONS,
    metrics.monthly_chargebacks: metrics_sql.MONTHLY_CHARGEBACKS,
    metrics.monthly_chargeback_rate: metrics_sql.MONTHLY_CHARGEBACK_RATE,
    metrics.metrics_by_dimension: metrics_sql.METRICS_BY_DIMENSION,
    metrics.metrics_by_time_grain: metrics_sql.METRICS_BY_GRAIN,
    metrics.metrics_on_spine: metrics_sql.METRICS_ON_CALENDAR,
    metrics.net_revenue_by_name_and_month: metrics_sql.NET_REVENUE_BY_NAME_AND_MONTH,
    metrics.metrics_filtered: metrics_sql.WEEKLY_CARD_METRICS,
    metrics.metrics_cube: metrics_sql.METRICS_CUBE,
    metrics.summary_reaggregate: metrics_sql.KPIS_BY_CODE,
    metrics.distinct_transactions: metrics_sql.DISTINCT_COUNTS,
    metrics.method_volume_last_month: metrics_sql.PIX_VOLUME_LAST_MONTH,
    metrics.net_revenue_since: metrics_sql.NET_REVENUE_SINCE,
    metrics.merchant_fees_last_week: metrics_sql.FEES_LAST_WEEK,
    metrics.high_chargeback_merchants: metrics_sql.HIGH_CHARGEBACK_MERCHANTS,
    metrics.high_chargeback_this_quarter: metrics_sql.HIGH_CHARGEBACK_THIS_QUARTER,
    metrics.relative_period_metrics: metrics_sql.RELATIVE_PERIOD_METRICS,
    metrics.payments_in_relative_periods: metrics_sql.PAYMENTS_IN_RELATIVE_PERIODS,
    metrics.payments_of_local_today: metrics_sql.PAYMENTS_OF_LOCAL_TODAY,
    metrics.local_day_revenue: metrics_sql.LOCAL_DAY_REVENUE,
    analytics.settlement_history: analytics_sql.SETTLEMENT_HISTORY,
    analytics.settlement_reconciliation: analytics_sql.BATCH_RECONCILIATION,
    analytics.revenue_restatement: analytics_sql.REVENUE_RESTATEMENT,
    analytics.fee_overcount_audit: analytics_sql.FEE_OVERCOUNT,
    analytics.fee_allocation: analytics_sql.FEE_SHARES,
    analytics.allocated_fees_by_merchant: analytics_sql.FEES_BY_MERCHANT,
    analytics.unsettled_aging: analytics_sql.UNSETTLED_AGING,
    analytics.settlement_lag: analytics_sql.SETTLEMENT_LAG,
    analytics.settlement_chains: analytics_sql.SETTLEMENT_FAMILIES,
    analytics.merchant_revenue_trend: analytics_sql.REVENUE_TREND,
    analytics.merchant_statement: analytics_sql.BUSIEST_MERCHANT_STATEMENT,
    analytics.top_merchants_by_month: analytics_sql.TOP_MERCHANTS,
    analytics.category_chargebacks: analytics_sql.CATEGORY_CHARGEBACKS,
    analytics.merchant_cohort_retention: analytics_sql.COHORT_RETENTION,
    analytics.merchant_churn: analytics_sql.MERCHANT_MOVEMENT,
    analytics.merchant_ltv_by_mcc: analytics_sql.LIFETIME_VALUE,
    analytics.merchant_snapshots: analytics_sql.MERCHANT_VERSIONS,
    analytics.revenue_by_code_at_sale: analytics_sql.REVENUE_BY_CODE_AT_SALE,
    analytics.revenue_in_foreign_currency: analytics_sql.REVENUE_IN_CURRENCIES,
    analytics.approval_rates: analytics_sql.APPROVAL_RATES,
    analytics.metadata_breakdown: analytics_sql.METADATA_BREAKDOWN,
    analytics.duplicate_charges: analytics_sql.DUPLICATE_CHARGES,
    analytics.linked_customer_chargebacks: analytics_sql.LINKED_CUSTOMERS,
    streaming.stream_csv_ingest: streaming_sql.INGESTED_FILES,
    streaming.stream_transaction_sync: streaming_sql.CURRENT_TRANSACTIONS,
    streaming.stream_settlement_match: streaming_sql.SETTLEMENT_MATCHES,
    streaming.stream_hourly_metrics: streaming_sql.HOURLY_METRICS,
    streaming.stream_merchant_summary: streaming_sql.MERCHANT_KPIS,
    streaming.stream_chargeback_alerts: streaming_sql.CHARGEBACK_ALERTS,
    streaming.stream_retry_sessions: streaming_sql.RETRY_SESSIONS,
    streaming.stream_feed_gaps: streaming_sql.FEED_GAPS,
}
