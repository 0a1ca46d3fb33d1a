"""Incrementally maintained tables. Updates are idempotent and support late-arriving batches."""
