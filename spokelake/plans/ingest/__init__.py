"""Ingestion of staged files into the bronze tables."""
