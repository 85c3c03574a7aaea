"""Audit logging for pipeline runs, and reports for monitoring deployments."""
