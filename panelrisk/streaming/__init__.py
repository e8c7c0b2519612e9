"""Structured Streaming versions of the batch checks.

Servicers restate months that are years old, so no watermark is set and late data is never dropped.
Spark may replay a micro-batch after a restart; every write here is idempotent, so results are
independent of batch boundaries and restarts.
"""
