"""Structured Streaming: loading objects into RAW (and merging STAGING) as their notices arrive."""
