"""Structured Streaming jobs.

Each job is a `StreamJob` built from streaming DataFrames and an output directory. Late-arriving
rows are never dropped. `shelflog.streaming.jobs` runs the jobs over stored tables.
"""
