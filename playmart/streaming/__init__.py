"""Structured Streaming jobs.

Hits can arrive weeks late and must never be dropped, so no job sets a watermark. Each job keeps a
table up to date and is idempotent when Spark replays a micro-batch after a restart.
"""
