"""Structured Streaming jobs over the readings stream, and idempotent table merges.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
without losing or repeating rows. Writers are keyed by micro-batch id or are
idempotent merges, so a replayed batch overwrites rather than adds.
"""
