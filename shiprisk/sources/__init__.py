"""Readers and writers: Parquet tables, CSV exports, fitted models."""
