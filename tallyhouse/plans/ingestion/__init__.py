"""Jobs for file ingestion and table maintenance."""
