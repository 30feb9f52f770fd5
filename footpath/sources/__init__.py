"""Readers for Parquet tables and raw text inputs, and writers for the job outputs."""
