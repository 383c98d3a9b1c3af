"""Summaries, reconciliations and data quality checks, as lazy DataFrame transformations."""
