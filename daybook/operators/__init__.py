"""Reusable relational building blocks over DataFrames (grouping, ranking, top-k, latest row)."""
