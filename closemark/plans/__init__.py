"""Batch jobs that read incoming data and stored tables, and publish a deployment's tables."""
