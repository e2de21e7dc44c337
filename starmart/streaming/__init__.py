"""Structured Streaming jobs over arriving trip records and landing files.

Every query keeps its progress in a checkpoint folder and writes idempotently
per micro-batch (a batch that is replayed after a failure rewrites exactly
its own output), so a stopped and restarted stream neither loses nor repeats
rows.
"""
