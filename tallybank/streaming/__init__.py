"""Structured Streaming jobs that apply the change rules and maintain two transaction tables.

No stream uses a watermark: rows are processed on arrival, regardless of their event date.
"""
