"""Intermediate tables of one run, kept in the shared checkpoint folder.

A stored table cuts the lineage, survives the loss of any executor, and
gives later joins a fresh scan, so that adaptive execution can split a
skewed key on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import fresh_path


class Scratch:
    """Stores DataFrames as Parquet under one new folder and reads them back."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.root = fresh_path(spark, name)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the table ``name`` of this run and return the stored table."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this run stored and no longer needs."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        files.delete(path, True)
