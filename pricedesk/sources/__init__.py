"""Readers for input tables, captured files and workbooks."""
