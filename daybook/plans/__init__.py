"""The reports and loads, as functions from input DataFrames to a result DataFrame."""
