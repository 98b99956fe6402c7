"""Checks to run after a refresh: volumes, categories, coverage, and the load and task histories."""
