"""Structured Streaming jobs that incrementally update warehouse tables.

No job sets a watermark: orders arrive more than a year late, and each must count in its own period.
"""
