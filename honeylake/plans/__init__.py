"""Jobs and reports: each takes (spark, tables folder[, ...]) and returns a DataFrame."""
