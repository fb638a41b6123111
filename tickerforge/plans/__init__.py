"""Jobs: each takes (spark, data folder) and returns a DataFrame or writes its outputs."""
