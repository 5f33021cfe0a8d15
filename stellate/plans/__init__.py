"""Named jobs over the case-report tables; each takes (spark, data_dir) and returns a DataFrame."""
