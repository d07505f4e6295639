"""Batch ingestion, auditing and reporting across the folders of all reporting desks."""
