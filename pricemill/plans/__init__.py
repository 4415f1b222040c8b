"""Batch jobs, grouped by domain.

Every job is a function `(spark, data_dir, out_dir=None)` that returns a DataFrame; see
`pricemill.sources.workspace` for the two directories. Most jobs also expose their transformation
as a separate function that accepts DataFrames from any source.
"""
