"""Structured Streaming versions of the batch jobs.

Rows may arrive out of order and arbitrarily late, so there are no watermarks. Unbounded state
is persisted in tables, where batch jobs can also read it. Every job can be stopped at any
point and restarted from the same folder without losing or duplicating rows.
"""
