"""Structured Streaming jobs over arriving cycler exports and raw log lines."""
