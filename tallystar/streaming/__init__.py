"""Structured Streaming jobs that incrementally update stored tables.

Operational logs can arrive weeks late and no record may be dropped, so jobs have no watermark by
default. Daily aggregates are stateless: each micro-batch is aggregated independently and appended
to the table as a layer (see ``LayeredTable``). Runs and statements must be looked up by ID
regardless of age, so they are kept in Spark's disk-backed state store, where each batch reads only
its own keys. Every job takes the ``path`` of its output table, and a ``monthly`` flag for tables
too small to partition by day. Dimension tables are reloaded for every batch.
"""
