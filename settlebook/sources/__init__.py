"""Readers for deliveries and extracts, and table storage."""
