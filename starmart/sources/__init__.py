"""Readers for CRM and ERP source data: CSV files, raw lines and typed Parquet extracts."""
