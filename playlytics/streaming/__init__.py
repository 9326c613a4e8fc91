"""Structured Streaming jobs for staging ingestion and incrementally updated live tables.

Every job is checkpointed and can be restarted without losing or duplicating messages.
"""
