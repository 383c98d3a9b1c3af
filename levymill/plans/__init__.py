"""Lazy query plans that compose the operators into lookup tables and tax fact tables."""
