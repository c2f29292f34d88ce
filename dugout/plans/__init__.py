"""Jobs over a folder of input tables; each takes (spark, base_dir) and returns a DataFrame."""
