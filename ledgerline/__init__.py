"""ledgerline: ETL and event-time analytics on Apache Spark.

Raw CSV lines become typed tables, are enriched from lookup tables,
aggregated by key, calendar month or event-time window, and written as
CSV or JSON Lines.  Every transform is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so the same code runs in batch
jobs and in Structured Streaming queries.
"""

__version__ = "0.1.0"
