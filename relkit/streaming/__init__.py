"""Structured Streaming forms of the maintained counters and the visit merge."""
