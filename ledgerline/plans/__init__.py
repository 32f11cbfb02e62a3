"""Registered queries, one module per dataset.

Every public function named after a query takes ``(spark, tables_dir)``,
reads the tables it needs from ``<tables_dir>/<table>.parquet`` and returns
a DataFrame.  The transforms they compose take and return DataFrames and
can be reused on any input, batch or streaming.
"""
