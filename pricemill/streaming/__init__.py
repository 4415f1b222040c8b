"""Structured Streaming jobs that incrementally update tables from landed captures and log lines.

Each job processes all files that have landed since its last run with the same `out_dir`, in several
micro-batches, and returns its table. Schedule it as often as the table should be refreshed. Between
runs, the table directory holds the current rows as plain Parquet.

Late data is always accepted, so there are no watermarks. Results do not depend on arrival order,
batch size, duplicate delivery or where a run was interrupted.
"""
