"""Streaming tables that are updated incrementally as exports land.

Exports can arrive weeks late, so no stream uses a watermark and late rows are never dropped. State
with one row per route is kept in Spark's state store. State that grows with the full history is
kept in change tables, to which each micro-batch appends only its changes. Every batch is
pre-aggregated before the shuffle, and writes are idempotent per batch, so results are independent
of batch size, arrival order and restarts.
"""
