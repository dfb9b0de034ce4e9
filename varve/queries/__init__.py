"""The library's jobs and reports, configured for a garment mill's data lake.

Every public function takes a SparkSession and the directory of the mill's exported tables, and
returns a DataFrame. Jobs that write use a working copy of the lake under ``spark.checkpoint.dir``
and return the data read back from it; the export is never modified.

Each module has a companion ``_sql`` module that computes the same results in DuckDB SQL as an
independent check.
"""
