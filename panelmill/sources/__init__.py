"""Readers and writers for input tables, the statistics service, CSV files and persistent tables."""
