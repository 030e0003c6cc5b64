"""Readers that load tables, files and encoded payloads into DataFrames."""
