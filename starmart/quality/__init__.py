"""Data quality: load-blocking constraints and report-only checks."""
