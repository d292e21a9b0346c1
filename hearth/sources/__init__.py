"""Scans and sinks: declared-schema reads, layer writes and CSV reports."""
