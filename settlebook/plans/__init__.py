"""Jobs that build and refresh the materialized models."""
