"""Data quality checks, freshness checks and cross-layer audits."""
