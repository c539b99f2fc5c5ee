"""Readers and writers for claim CSV files, Parquet tables, versioned table stores and scratch space."""
