"""A bronze, silver and gold data lake for bike-share rides and daily weather, built on PySpark."""

__version__ = "0.1.0"
