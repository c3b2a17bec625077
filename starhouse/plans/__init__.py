"""Warehouse pipelines: silver cleaning, gold star schema, bronze loads, refreshes and quality checks."""
