"""Idempotent batch jobs that move data between lake tables."""
