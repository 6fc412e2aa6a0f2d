"""Sinks for tables, CSV exports and workbook files."""
