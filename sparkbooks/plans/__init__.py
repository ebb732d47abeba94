"""Jobs: read a folder of tables, run operators, return or store results.

Each job takes ``(spark, root)`` where ``root`` holds the input tables as
``<name>.parquet``, plus keyword parameters with the defaults of the
standard report pack.
"""
