"""Column-level building blocks: text, numbers, times.

Each helper returns a :class:`pyspark.sql.Column` made of Spark built-in
expressions, so it stays inside whole-stage code generation.
"""
