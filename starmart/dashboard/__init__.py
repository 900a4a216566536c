"""Data for the sales dashboard: measures, the materialized model and one table per chart."""
