"""Structured Streaming jobs: per-file sales totals over a watched folder and
a stateless projection over a rate-shaped stream."""
