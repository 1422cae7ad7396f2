"""Predictive models trained on payment history with Spark SQL and MLlib."""
