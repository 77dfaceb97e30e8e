"""Readers and writers for CSV, Parquet, incrementally merged tables and scratch storage."""
