"""Warehouse load jobs: full reloads of each layer and incremental merges of later batches."""
