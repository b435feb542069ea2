"""Batch jobs and reports over the customer and project tables."""
