"""Reusable DataFrame operators.  Each takes DataFrames (and parameters) and returns a
lazily planned DataFrame; none collects data to the driver or calls Python per row."""
