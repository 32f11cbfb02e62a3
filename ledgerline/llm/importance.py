"""Importance resampling: draw the documents that look most like a target corpus.

Runs of words are counted in hashed buckets over the documents and over the
target.  A document weighs the sum of its buckets' log-ratios, noise makes the
choice a random draw without replacement, and the highest scores are drawn.

The bucket of a feature is its CRC-32.  A CRC is linear: each byte contributes a
value that depends only on the byte and its distance from the end, so the
checksums of all features of many texts are one table lookup per byte and one
XOR per feature.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch

BLOCK = 64
SLAB_BYTES = 1 << 20
# CRC-32 of 0 to BLOCK zero bytes, and what a byte adds when so many bytes follow it.
ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
ADDED = np.array([[zlib.crc32(bytes([b]) + bytes(d)) for b in range(256)] for d in range(BLOCK)], np.uint32) ^ ZEROS[1:, None]
ONES = np.uint32(0xFFFFFFFF)

# Bytes in lower case, and whether they belong to words: digits, letters, and all of any other script.
LOWERED = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IN_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


def span_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``; spans may overlap but not be empty.

    Spans are cut from their end into blocks of ``BLOCK`` bytes.  The blocks of a
    long span are folded one after another; a folded value moves on by a block as
    if its four bytes stood before it.
    """
    blocks = -(-lengths // BLOCK)
    first = np.cumsum(blocks) - blocks
    nth = np.arange(blocks.sum()) - np.repeat(first, blocks)
    head = lengths - (blocks - 1) * BLOCK
    sizes = np.where(nth == 0, np.repeat(head, blocks), BLOCK)
    begins = np.repeat(starts, blocks) + np.where(nth == 0, 0, np.repeat(head, blocks) + (nth - 1) * BLOCK)
    values = np.concatenate([
        _block_values(data, begins[i : i + SLAB_BYTES // BLOCK], sizes[i : i + SLAB_BYTES // BLOCK])
        for i in range(0, len(begins), SLAB_BYTES // BLOCK)
    ] or [np.zeros(0, np.uint32)])

    result = values[first] ^ ZEROS[head] ^ ONES
    turn, long_spans = 1, np.flatnonzero(blocks > 1)
    while len(long_spans):
        carried = result[long_spans]
        moved = np.bitwise_xor.reduce([ADDED[BLOCK - 1 - k, carried >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)])
        result[long_spans] = moved ^ values[first[long_spans] + turn]
        turn += 1
        long_spans = long_spans[blocks[long_spans] > turn]
    return result ^ ONES


def _block_values(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """XOR of what the bytes of each block add."""
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1])
    distance = np.repeat(ends, sizes) - 1 - place
    byte = data[place + np.repeat(begins - ends + sizes, sizes)]
    return np.bitwise_xor.reduceat(ADDED[distance, byte], ends - sizes)


def text_features(texts: list[bytes | None], longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per group of texts: for every word its text, and for every feature its text and bucket.

    Features are all runs of 1 to ``longest`` words of one text, joined by one space.
    """
    begin = 0
    while begin < len(texts):
        end, size = begin, 0
        while end < len(texts) and (end == begin or size < SLAB_BYTES):
            size += len(texts[end] or b"")
            end += 1
        group = [t or b"" for t in texts[begin:end]]
        # A line break after each text ends its last word.
        data = LOWERED[np.frombuffer(b"\n".join([*group, b""]), np.uint8)]
        inside = np.concatenate([[False], IN_WORD[data]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        text_ends = np.cumsum([len(t) + 1 for t in group])
        owner = begin + np.searchsorted(text_ends, starts, "right")

        keep = inside[1:]
        keep[ends] = True
        data[ends] = 0x20
        joined, lengths = data[keep], ends - starts
        starts = np.cumsum(lengths + 1) - lengths - 1
        of_text, found = [], []
        for n in range(1, longest + 1):
            whole = np.flatnonzero(owner[: max(len(owner) - n + 1, 0)] == owner[n - 1 :])
            span = starts[whole + n - 1] + lengths[whole + n - 1] - starts[whole]
            of_text.append(owner[whole])
            found.append(span_checksums(joined, starts[whole], span) % np.uint32(buckets))
        yield owner, np.concatenate(of_text), np.concatenate(found).astype(np.int64)
        begin = end


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """Features per bucket over all texts; the driver receives ``buckets`` numbers, whatever the input size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in text_features(batch.column(0).to_pylist(), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    known = texts.select(F.col(text_col).cast("binary").alias("text")).dropna()
    sums = known.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[sums["bucket"].to_numpy(int)] = sums["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more frequent each bucket is in the target, as 1000 times the logarithm of the ratio, rounded down."""
    size, sources, targets = len(source), int(source.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (sources + size) / ((s + 1.0) * (targets + size))))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)
    ], np.int64)


def document_weights(gains: np.ndarray, text: Column, longest: int) -> Column:
    """Struct of ``n_words``, ``n_features`` and ``weight`` of every whole text."""
    shared = np.asarray(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        result = np.zeros((3, len(texts)), np.int64)
        for words, features, found in text_features(list(texts), longest, len(shared)):
            np.add.at(result[0], words, 1)
            np.add.at(result[1], features, 1)
            np.add.at(result[2], features, shared[found])
        return pd.DataFrame(result.T, columns=["n_words", "n_features", "weight"])

    return weigh(text.cast("binary"))


def draw_like_target(
    docs: DataFrame, target: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
    longest: int = 1, buckets: int = 10_000, least_words: int = 20, percent: int = 10, seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents so that together they resemble ``target``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  Only documents of at least ``least_words`` words take part in the
    draw.  Returns one row per input row: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (1 is the highest score, equal scores by id; null if the
    document was not drawn).  Reruns agree.

    Null and empty texts have no features and weigh 0.  Null ids come last among
    equal scores, repeated rows are documents of their own, and other columns are
    ignored.
    """
    scratch = Scratch(docs.sparkSession, "importance")
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, target_col, longest, buckets))
    found = docs.select(F.col(id_col).alias("doc_id"), document_weights(gains, F.col(text_col), longest).alias("found"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = found.select(
        "doc_id", "found.n_features", "found.weight",
        (F.col("found.weight") + F.floor(-1000 * F.log(-F.log(chance)))).cast("long").alias("score"),
        (F.col("found.n_words") >= least_words).alias("takes_part"),
    )
    return _ranked(scratch.store(scored, "scored"), scratch, percent)


def _ranked(scored: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """Add ``rank`` to the drawn documents without gathering them.

    Rows are dealt to tasks by ranges of their final order, and numbered there.
    The rank is that number plus the rows in all earlier ranges.
    """
    order = [F.desc("takes_part"), F.desc("score"), F.asc_nulls_last("doc_id")]
    numbered = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    numbered = scratch.store(numbered, "numbered").withColumn("range", F.shiftright("at", 33))
    sizes = numbered.groupBy("range").agg(F.count("*").alias("rows"), F.count_if("takes_part").alias("taking_part"))
    # One row per task of the sort.
    everything = Window.orderBy("range")
    sizes = sizes.select(
        "range", (F.sum("rows").over(everything) - F.col("rows")).alias("before"),
        F.sum("taking_part").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
    )
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    drawn = F.col("takes_part") & (rank <= F.floor(F.col("n") * percent / 100))
    return numbered.join(F.broadcast(sizes), "range").select("doc_id", "n_features", "weight", "score", F.when(drawn, rank).alias("rank"))
