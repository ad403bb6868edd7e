"""Flat exports with one row per line item: cleaning, CSV import and export, and data quality."""
