"""Generic DataFrame operators with no payment-specific logic."""
