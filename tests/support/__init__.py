"""Test data builders, pure-Python reference implementations of the jobs, and row comparison helpers."""
