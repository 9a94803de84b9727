"""Batch jobs that write to a warehouse: loading, publishing and the daily refresh."""
