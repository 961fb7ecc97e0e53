"""Readers and writers for tables (Parquet folders) and feeds (message streams)."""
