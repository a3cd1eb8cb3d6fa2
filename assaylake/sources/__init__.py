"""Readers and sinks: raw files, stored tables, run documents and the catalog."""
