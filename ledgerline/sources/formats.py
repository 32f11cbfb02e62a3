"""Header-named CSV files and JSON Lines result shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv_with_header(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files whose first line names the columns.

    With a schema, columns are bound by position and typed on read; without
    one, every column is read as text (no inference pass over the data).
    """
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_ndjson(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read every JSON Lines shard under ``path`` as one typed table.

    Blank lines are skipped by the JSON source; the declared schema avoids an
    inference pass and keeps types stable.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
