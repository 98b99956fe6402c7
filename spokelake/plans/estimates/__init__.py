"""Low-cost, sketch-based estimates computed directly from the raw tables."""
