"""Models of demand, riders and stations."""
