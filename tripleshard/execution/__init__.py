"""Execution utilities: materialized intermediate tables, size-aware joins, ID generation and concurrency."""
