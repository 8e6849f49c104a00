"""Readers and writers for Parquet tables, landed CSV and XLSX files, output tables and databases."""
