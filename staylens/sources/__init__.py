"""Readers and writers: raw snapshot tables, CSV exports, stage tables and the catalog."""
