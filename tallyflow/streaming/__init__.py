"""Structured Streaming jobs.

Each job stores its tables and checkpoint under a single ``path`` and resumes from there. By
default it processes all available data and returns. If ``every`` is set, e.g. to ``"30 seconds"``,
it keeps running with that trigger interval.
"""
