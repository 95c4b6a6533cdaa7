"""Readers and writers for input tables, CSV files, stored tables and the shared scratch directory."""
