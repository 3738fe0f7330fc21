"""Structured Streaming versions of the jobs.

None of these streams use a watermark, because late data must never be dropped. Late releases are
quarantined instead, and late rows are still counted.
"""
