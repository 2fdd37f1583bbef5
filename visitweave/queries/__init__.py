"""Predefined queries on a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

They run the library's jobs and reports with default settings. Queries that write output use a new
folder under `spark.checkpoint.dir`; to choose the output path, call the job directly.
"""
