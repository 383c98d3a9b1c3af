"""Reusable ``DataFrame`` transformations."""
