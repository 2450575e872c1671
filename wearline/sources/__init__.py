"""Readers and writers for Parquet tables, raw text files, saved neural networks and reports."""
