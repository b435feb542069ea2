"""Spark jobs that turn raw customer and project tables into clean datasets and churn models."""

__version__ = "0.1.0"
