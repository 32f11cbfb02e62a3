"""Exact duplicates by polynomial fingerprints and a chunkwise comparison.

A text is cut into chunks of ``CHUNK`` bytes.  All chunk hashes are computed
at once and combine by shifting: ``hash(a + b) = hash(a) * base ** len(b) +
hash(b)``.  Equal fingerprints only nominate copies: every nominated text is
then compared, chunk by chunk, with the text that would stay.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch

CHUNK = 1024
PRIME = (1 << 31) - 1
BASES = (911_382_323, 972_663_749)
PIECE_BYTES = 1 << 16
ROW = ["doc_id", "sha256"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Powers of both bases for the places of one chunk, highest first.  A byte times
# a power, summed over a chunk, stays under 2**53, so float64 products are exact.
POWERS = np.array([[pow(b, CHUNK - 1 - i, PRIME) for b in BASES] for i in range(CHUNK)], np.float64)


def chunk_hashes(data: bytes) -> np.ndarray:
    """Hashes of all chunks of ``data`` under both bases; the first chunk may be short."""
    padded = np.zeros(-(-len(data) // CHUNK) * CHUNK, np.uint8)
    padded[len(padded) - len(data) :] = np.frombuffer(data, np.uint8)
    return (padded.reshape(-1, CHUNK).astype(np.float64) @ POWERS).astype(np.int64) % PRIME


def combine(left: int, right: int, right_length: int, base: int) -> int:
    """Hash of two joined texts from their hashes and the length of the right one."""
    return (left * pow(base, right_length, PRIME) + right) % PRIME


def polynomial_fingerprint(data: bytes) -> int:
    """62-bit fingerprint: the combined chunk hashes under both bases."""
    hashes = chunk_hashes(data).tolist() if data else []
    first, second = (
        reduce(lambda h, c, b=base, k=k: combine(h, c[k], CHUNK, b), hashes, 0) for k, base in enumerate(BASES)
    )
    return first << 31 | second


def exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", fingerprint=polynomial_fingerprint
) -> DataFrame:
    """Find texts that are identical after lower-casing A-Z only.

    Returns one row per distinct pair of id and text: ``doc_id``, ``keep_id``
    (the largest id with an equal text), ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text in UTF-8).  Null texts count as
    empty.  Rows with a null id belong to no group and are kept.  Other
    columns are ignored.

    ``fingerprint`` may be any function of bytes.  Texts that share one without
    being equal are told apart by the comparison and grouped among themselves.
    """
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    text = F.coalesce(F.col(text_col), F.lit(""))
    marks = docs.select(F.col(id_col).alias("doc_id"), _text_marks(text, fingerprint).alias("mark"))
    prints = scratch.store(marks.select("doc_id", "mark.*").distinct(), "fingerprints")
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))

    groups: list[DataFrame] = []
    open_prints = prints.where("doc_id IS NOT NULL")
    while True:
        turn = len(groups)
        keepers = open_prints.groupBy("size", "print").agg(
            F.max(F.struct("doc_id", "sha256")).alias("keep"), F.count("*").alias("n")
        )
        keepers = scratch.store(keepers.where("n > 1").drop("n"), f"keepers-{turn}")
        members = scratch.store(open_prints.join(keepers, ["size", "print"]), f"members-{turn}")
        different = scratch.store(differing_texts(texts, members, scratch, turn), f"different-{turn}")
        groups.append(members.join(different, ROW, "left_anti").select(*ROW, F.col("keep.doc_id").alias("keep_id"), "keep"))
        if different.isEmpty():
            break
        open_prints = members.join(different, ROW, "left_semi").drop("keep")
    settled = scratch.store(reduce(DataFrame.union, groups), "groups")
    sizes = scratch.store(settled.groupBy("keep").agg(F.count("*").alias("group_size")), "group-sizes")
    result = prints.join(settled.join(sizes, "keep").drop("keep"), ROW, "left")
    return result.select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def differing_texts(texts: DataFrame, members: DataFrame, scratch: Scratch, turn: int) -> DataFrame:
    """Members whose text is not equal to the text that their group keeps, found piece by piece."""
    lowered = texts.join(members, "doc_id").withColumn("text", F.translate("text", UPPER, LOWER).cast("binary"))
    cut = F.transform(
        F.sequence(F.lit(0), F.floor(F.octet_length("text") / PIECE_BYTES).cast("int")),
        lambda i: F.struct(
            i.alias("piece_no"), F.substring("text", i * PIECE_BYTES + 1, F.lit(PIECE_BYTES)).alias("piece")
        ),
    )
    pieces = lowered.where(F.sha2("text", 256) == F.col("sha256")).select(*ROW, "keep", F.explode(cut).alias("at"))
    pieces = scratch.store(pieces.select(*ROW, "keep", "at.*"), f"pieces-{turn}")
    is_kept = F.struct(*ROW) == F.col("keep")
    kept = pieces.where(is_kept).select("keep", "piece_no", F.col("piece").alias("kept_piece"))
    compared = pieces.where(~is_kept).join(kept, ["keep", "piece_no"])
    return compared.where("piece <> kept_piece").select(*ROW).distinct()


def _text_marks(text: Column, fingerprint) -> Column:
    @F.pandas_udf("size long, print long, sha256 string")
    def marks(texts: pd.Series) -> pd.DataFrame:
        lowered = [t.lower() for t in texts]
        return pd.DataFrame(
            {
                "size": [len(t) for t in lowered],
                "print": [fingerprint(t) for t in lowered],
                "sha256": [hashlib.sha256(t).hexdigest() for t in lowered],
            }
        )

    return marks(text.cast("binary"))
