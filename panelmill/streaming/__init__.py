"""Structured Streaming jobs that incrementally update persistent tables.

These jobs do not use watermarks. A revision can arrive any time after the original observation,
and results do not depend on arrival order, so late data is never dropped.
"""
