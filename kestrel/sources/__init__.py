"""Scans, sinks, catalog tables and output locations."""

from kestrel.sources.tables import job_path, output_root, read_table

__all__ = ["read_table", "output_root", "job_path"]
