"""Structured Streaming jobs for incoming exports and load updates.

Each job stores its checkpoint and tables under one location. Writes are committed by batch ID, so they are idempotent
when Spark replays a micro-batch after a restart. No job uses a watermark, so late data is never dropped.
"""
