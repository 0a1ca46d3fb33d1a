"""Precomputed data layouts and indexes that reduce I/O and shuffling for searches, screens and joins."""
