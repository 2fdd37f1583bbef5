"""Reports on visits and encounters. Each takes `Visits` and returns a DataFrame."""
