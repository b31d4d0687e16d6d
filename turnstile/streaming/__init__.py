"""Structured Streaming jobs that keep derived tables current as exports arrive.

Each micro-batch is processed with ``foreachBatch``; what the jobs keep between batches, and why a
restart neither loses nor double counts rows, is described in ``state``.
"""
