"""Readers and writers for Parquet folders, CSV feeds and warehouse tables."""
