"""Ingestion of small files from the landing folder into tables."""
