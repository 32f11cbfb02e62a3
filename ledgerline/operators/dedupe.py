"""Repeated-line detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import starts_with_any, strip_ws
from ledgerline.operators.joins import size_checked_broadcast
from ledgerline.session import scratch_root


def repeated_lines(lines: DataFrame, header_prefixes: tuple[str, ...], line_col: str = "line") -> DataFrame:
    """Trimmed data lines that occur on two or more lines.

    Returns ``line, copies, first_file, first_line_no``.  A first pass counts
    64-bit hashes of the text (a partial aggregate that shuffles 16 bytes per
    distinct hash and task); the second pass groups only lines whose hash
    repeats by their exact text.
    """
    text = strip_ws(F.coalesce(F.col(line_col), F.lit("")))
    data = lines.select("file", "line_no", text.alias("_text")).filter(
        (F.col("_text") != "") & ~starts_with_any(F.col("_text"), header_prefixes)
    ).withColumn("_h", F.xxhash64("_text"))
    repeated_hashes = data.groupBy("_h").agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).select("_h")
    # Stored once in the shared checkpoint folder, so the size check and the
    # join read it instead of hashing every line again.
    scratch_root(lines.sparkSession)
    repeated_hashes = repeated_hashes.checkpoint(eager=True)
    candidates = data.join(size_checked_broadcast(repeated_hashes), "_h", "left_semi")
    grouped = candidates.groupBy("_text").agg(
        F.count("*").alias("copies"), F.min(F.struct("file", "line_no")).alias("_first")
    )
    return grouped.filter(F.col("copies") > 1).select(
        F.col("_text").alias("line"), "copies",
        F.col("_first.file").alias("first_file"), F.col("_first.line_no").alias("first_line_no"),
    )
