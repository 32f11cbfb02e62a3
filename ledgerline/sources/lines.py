"""Reading landed CSV text as one row per physical line.

Two inputs are supported:

* a *line table* (Parquet or any Spark format) with columns ``file``,
  ``line_no`` and ``line``, as written by a landing process;
* raw text files, read with Spark's splittable text source.  Line numbers
  are rebuilt without funnelling a file through one task: each input split
  counts its lines, split offsets are summed per file, and every line adds
  its position inside its split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_lookup
from ledgerline.session import scratch_root

SMALL_TABLE_BYTES = 256 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_fact_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table of landed lines that is parsed row by row.

    Parsing lines is CPU-bound, and a small Parquet table may be a single
    split.  Tables of up to ``SMALL_TABLE_BYTES`` on disk are therefore spread
    over all cores; larger ones are parsed where they are read.
    """
    lines = read_table(spark, tables_dir, name)
    if stored_bytes(spark, f"{tables_dir.rstrip('/')}/{name}.parquet") > SMALL_TABLE_BYTES:
        return lines
    return lines.repartition(spark.sparkContext.defaultParallelism)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file or folder on any Hadoop-compatible file system."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getContentSummary(location).getLength()


def read_line_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table of landed lines (``file``, ``line_no``, ``line`` ...)."""
    return spark.read.format(fmt).load(path)


def read_text_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read raw text files as ``file, line_no, line`` (1-based line numbers).

    ``path`` may be a file, a folder or a glob on any Hadoop-compatible file
    system.  Rows of one split are read in order, so a row's position in its
    split is its generated id minus the split's smallest id; a split's first
    line number is the number of lines in the file's earlier splits plus one.
    That takes a first pass that counts the lines of each split.  The counts, one
    small row per split, are stored and sent to the text, which is not shuffled.

    Without ``numbered`` the text is read once and line numbers are null.
    """
    text = spark.read.text(path)
    file = F.col("_metadata.file_path").alias("file")
    if not numbered:
        return text.select(file, F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    raw = text.select(
        file,
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file", "_block").agg(
        F.min("_row").alias("_first_row"), F.count("*").alias("_lines")
    )
    per_file = Window.partitionBy("file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn(
        "_offset", F.coalesce(F.sum("_lines").over(per_file), F.lit(0))
    )
    scratch_root(spark)
    return join_lookup(raw, splits.checkpoint(), ["file", "_block"], "inner").select(
        "file",
        (F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).alias("line_no"),
        "line",
    )
