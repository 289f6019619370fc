"""Text corpus preparation for LLM training: archiving, scoring, deduplication and mixing.

Nothing else in the library depends on this subpackage.
"""
