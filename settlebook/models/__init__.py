"""Data models, implemented as DataFrame transformations.

raw transactions -> stg_transactions -+
raw settlements ----------------------+-> transactions_settled -+
raw merchants ----> stg_merchants ------------------------------+-> revenue_report -> merchant_summary
"""
