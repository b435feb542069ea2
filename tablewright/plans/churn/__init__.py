"""Pipelines that build a clean churn dataset from the four customer sources and train a churn model."""
