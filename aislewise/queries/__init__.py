"""Named queries: each operator and job as a function taking a SparkSession and a data directory.

A data directory holds the input and catalog tables as `<table>.parquet`. A working catalog's
location can also be used. Queries never modify it. A query that runs a job writes to a new location
under `spark.checkpoint.dir` and reads its result from the tables published there.
"""
