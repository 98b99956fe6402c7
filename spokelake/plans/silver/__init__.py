"""The silver layer: clean, typed and conformed tables."""
