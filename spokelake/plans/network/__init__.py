"""Graph analysis of the station network formed by rides."""
