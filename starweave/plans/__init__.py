"""Star schemas, keyed tables and named queries, one module per subject area.

Every job here takes ``(spark, root)`` where ``root`` is the folder holding the
input tables as ``<name>.parquet``, and returns a DataFrame.
"""
