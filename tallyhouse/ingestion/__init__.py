"""Loaders that ingest landed files into tables. Each takes an inbox's files and a warehouse."""
