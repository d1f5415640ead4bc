"""Readers and writers for input tables, CSV files, uploaded sheets and stored results."""
