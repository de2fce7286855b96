"""Jobs: each reads the stored tables from a folder and returns one DataFrame.

Every job takes ``(spark, tables)`` where ``tables`` is the folder holding the
input tables as ``<name>.parquet``.  Beside each job sits, where the result
can be stated in SQL, an independent DuckDB statement over the same tables
(registered as views under their names) that the tests compare it with.
"""
