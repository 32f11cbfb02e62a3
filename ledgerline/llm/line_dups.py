"""Line dedup: lines that many documents share stay in one document only.

Lines are compared by hashes.  The hashes are dealt to tasks by range and sorted
by document and position there, so that first occurrences are found in one pass
over each range.  What comes back is one run-length coded keep bitmap per
document; no text takes part until the bitmaps are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch

SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["hash", "check"]
ROW = ["doc_id", "text_hash"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    key = F.btrim(line, F.lit(SPACE))
    return F.when(F.octet_length(key) == F.length(key), F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def keep_bitmaps(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 40, least_docs: int = 5,
    slices: int = 64,
) -> DataFrame:
    """Find the lines that go because the document with the largest id keeps them.

    A line counts if its key has ``least_chars`` code points and occurs in
    ``least_docs`` documents or more.  Returns one row per document that loses
    lines: ``doc_id``, ``text_hash``, ``n_dropped`` and ``kept``, the runs of kept
    lines as an array of ``start`` (from 0) and ``length``.

    Rows with the same id are one document, and so are all rows with a null id,
    which counts as the smallest; repeated rows share one bitmap.  Null and empty
    texts and other columns are ignored.

    A line found in very many documents is spread over ``slices`` sorted runs by
    document, and each range sends on only one row per line and document.
    """
    scratch = Scratch(docs.sparkSession, "line-duplicates")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.split(text_col, "\n", -1).alias("lines"), F.xxhash64(text_col).alias("text_hash"))
    lines = texts.select(*ROW, F.size("lines").alias("n_lines"), F.posexplode("lines").alias("position", "line"))
    long_keys = lines.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= least_chars)
    # Two hashes together, as 64 bits are few for a corpus of 10**12 lines.
    hashed = scratch.store(
        long_keys.select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"), *ROW, "position", "n_lines"),
        "lines",
    )

    ranges = hashed.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices))).repartitionByRange(*KEY, "slice")
    in_order = Window.partitionBy(*KEY, "slice").orderBy(F.desc("doc_id"), "position")
    document = F.struct("doc_id")
    first = ranges.withColumn("before", F.lag(document).over(in_order)).where(~F.col("before").eqNullSafe(document))
    shared = first.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
    shared = scratch.store(shared.where(F.col("n_docs") >= least_docs).drop("n_docs"), "shared")

    dropped = hashed.join(shared, KEY).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    per_doc = dropped.groupBy(*ROW, "n_lines").agg(F.array_sort(F.collect_set("position")).alias("dropped"))
    return per_doc.select(*ROW, F.size("dropped").alias("n_dropped"), _runs_between(F.col("dropped"), F.col("n_lines")).alias("kept"))


def _runs_between(dropped: Column, n_lines: Column) -> Column:
    """Runs of line numbers below ``n_lines`` that lie between the sorted numbers in ``dropped``."""

    def run(end: Column, i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
        return F.struct(start.alias("start"), (end - start).alias("length"))

    return F.filter(F.transform(F.concat(dropped, F.array(n_lines)), run), lambda r: r["length"] > 0)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the lines that their bitmap drops.

    Returns one row per input row: ``doc_id``, ``n_lines`` (before dropping),
    ``n_dropped`` and ``text``.  A null or empty text is one empty line.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text_col).alias("text_hash"))
    marks = bitmaps.select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"), "n_dropped", "kept")
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text"))
    lines = F.split("text", "\n", -1)
    kept = F.flatten(F.transform("kept", lambda r: F.slice(lines, r["start"] + 1, r["length"])))
    return rows.join(marks, same, "left").select(
        "doc_id",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
    )
