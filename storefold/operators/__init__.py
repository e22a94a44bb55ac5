"""Reusable table transforms: current version per key, incremental loads, type-2 history, data-quality checks."""
