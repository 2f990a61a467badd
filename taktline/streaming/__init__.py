"""Streaming jobs that update tables incrementally from out-of-order and arbitrarily late data.

A watermark would drop late rows, and a state store without one would grow unbounded in executor
memory. The published tables therefore serve as the state: each micro-batch is aggregated, merged
with the stored rows for the affected keys, and published atomically with its batch ID.
"""
