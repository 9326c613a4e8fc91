"""Batch jobs that load staged data into the warehouse, and the broker-to-marts pipeline."""
