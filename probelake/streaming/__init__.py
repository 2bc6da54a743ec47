"""Structured Streaming jobs.

Probes upload up to a year late and some clocks are years ahead, so no job uses a watermark.
Each micro-batch is merged into the target tables idempotently; arrival order, batch boundaries and
restarts do not change the result.
"""
