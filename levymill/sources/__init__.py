"""Readers for tables, CSV files, workbooks and the import folder."""
