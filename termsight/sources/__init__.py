"""Readers and writers: Parquet tables, raw extract lines, JSON requests, model storage."""
