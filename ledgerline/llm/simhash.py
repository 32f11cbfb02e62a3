"""SimHash near-duplicates: bit fingerprints linked within a Hamming distance.

The search follows the generalised pigeonhole principle.  The 64 bits are
grouped into partitions, correlated bits together.  If partition ``i`` is
searched up to ``t_i`` differing bits and the sum of all ``t_i + 1`` is one
more than the maximum distance, then every pair within that distance agrees
to ``t_i`` bits in some partition.  Dynamic programming picks the ``t_i``
with the fewest estimated candidates; candidates are then verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.scratch import Scratch

BITS = 64
HASH_SEED = 42
BLOCK_BYTES = 1 << 20


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, as an unsigned number.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    ones, total = np.zeros(BITS, np.int64), 0
    for hashes in _shingle_hashes(text.lower(), shingle_words):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _shingle_hashes(text: bytes, k: int) -> Iterator[np.ndarray]:
    """Hashes of all shingles, block by block, so that a long text needs little memory."""
    tail: list[bytes] = []
    seen = False
    for block in _word_blocks(text):
        words = tail + block
        if len(words) >= k:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(k)), strict=False))
            digest = xxhash.xxh64_intdigest
            yield np.array([digest(s, HASH_SEED) for s in shingles], "<u8")
            seen = True
        tail = words[-(k - 1) :] if k > 1 else []
    if tail and not seen:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(tail), HASH_SEED)], "<u8")


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text`` in blocks of about ``BLOCK_BYTES``, cut between words."""
    start = 0
    while start < len(text):
        end = start + BLOCK_BYTES
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield text[start:end].split()
        start = end


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Fingerprint of a text column as a signed ``long``; null counts as an empty text."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        prints = np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    return of(F.coalesce(text, F.lit("")).cast("binary"))


def simhash_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    partitions: int | None = None,
    pair_limit: int = 256,
) -> DataFrame:
    """Group documents whose fingerprints are linked within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable over links.  There is one row
    per input row, so repeated rows stay; other columns are ignored.  Null
    texts count as empty, and all texts without words share fingerprint 0.  A
    row with a null id gets a component but never names one, unless the whole
    component has no id.

    Equal fingerprints are joined first, so copies cost nothing further.
    ``partitions`` defaults to one more than ``max_distance``.  Pairs are
    compared only in buckets of up to ``pair_limit`` fingerprints; larger ones
    are linked exactly through the values between two fingerprints
    (:func:`_links_by_midpoint`), whose number grows in proportion.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.store(
        docs.select(
            F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("bits")
        ),
        "fingerprints",
    )
    distinct = scratch.store(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct")
    links = hamming_links(distinct, scratch, max_distance, partitions or max_distance + 1, pair_limit)
    components = connected_components(links, scratch)
    named = distinct.join(components.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    first_ids = scratch.store(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "first-ids")
    named = scratch.store(named.join(first_ids, "component").select("bits", "component_id"), "named")
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def hamming_links(
    distinct: DataFrame, scratch: Scratch, max_distance: int, partitions: int, pair_limit: int
) -> DataFrame:
    """Links ``a``-``b`` that connect all fingerprints (``bits``, distinct) within the distance.

    Every link holds, and any two fingerprints within the distance are
    connected, directly or over others.
    """
    together = bit_counts(distinct)
    groups = correlated_groups(together, partitions)
    masks = [_signed(sum(1 << b for b in group)) for group in groups]
    values = distinct.select(
        "bits",
        F.explode(
            F.array(*(F.struct(F.lit(i).alias("part"), _masked(m).alias("value")) for i, m in enumerate(masks)))
        ).alias("at"),
    ).select("bits", "at.*")
    buckets = scratch.store(values.groupBy("part", "value").count(), "buckets")
    same = dict(
        buckets.groupBy("part").agg(F.sum(F.least("count", F.lit(pair_limit)) * F.col("count") / 2.0)).collect()
    )
    reach = allocate_thresholds(
        [estimated_costs(together, g, same.get(i, 0.0), max_distance) for i, g in enumerate(groups)],
        max_distance,
    )
    probes = reduce(
        DataFrame.union,
        (
            distinct.select(
                "bits",
                F.lit(i).alias("part"),
                F.explode(_neighbours(_masked(masks[i]), _flips(groups[i], t))).alias("value"),
            )
            for i, t in enumerate(reach)
            if t >= 0
        ),
    )
    large = scratch.store(buckets.where(F.col("count") > pair_limit).select("part", "value"), "large")
    searched = [i for i, t in enumerate(reach) if t >= 0]
    index = values.where(F.col("part").isin(searched)).withColumnRenamed("bits", "other")
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= max_distance
    pairs = (
        probes.join(large, ["part", "value"], "left_anti")
        .join(index, ["part", "value"])
        .where((F.col("bits") < F.col("other")) & near)
        .select(F.col("bits").alias("a"), F.col("other").alias("b"))
    )
    crowded = probes.join(large, ["part", "value"], "left_semi").select("bits").distinct()
    return pairs.union(_links_by_midpoint(crowded, max_distance))


def _links_by_midpoint(crowded: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints of large buckets without comparing pairs.

    Two values are within ``d`` bits exactly if some value lies within
    ``d // 2`` bits of one and ``d - d // 2`` bits of the other.  All members
    of such a midpoint link to its smallest member of the inner radius.
    """
    inner, outer = max_distance // 2, max_distance - max_distance // 2
    steps = _flips(range(BITS), outer)
    around = crowded.select("bits", F.explode(steps).alias("step")).select(
        F.col("bits").bitwiseXOR(F.col("step")).alias("middle"), "bits", F.bit_count("step").alias("away")
    )
    members = around.groupBy("middle").agg(
        F.min(F.when(F.col("away") <= inner, F.col("bits"))).alias("a"), F.collect_list("bits").alias("members")
    )
    return members.where("a IS NOT NULL AND size(members) > 1").select("a", F.explode("members").alias("b")).where("a <> b")


def bit_counts(distinct: DataFrame) -> np.ndarray:
    """64 x 64 matrix: how many fingerprints have both bits set (one bit: the diagonal)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False), "<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = bits.astype(np.float32)
            together += bits.T @ bits
        cells = np.arange(BITS * BITS)
        yield pa.record_batch({"cell": cells, "n": together.ravel().astype(np.int64)})

    parts = distinct.select("bits").mapInArrow(count, "cell long, n long")
    cells = parts.groupBy("cell").agg(F.sum("n")).collect()
    matrix = np.zeros(BITS * BITS)
    for cell, n in cells:
        matrix[cell] = n
    total = distinct.count()
    return np.pad(matrix.reshape(BITS, BITS) / max(total, 1), ((0, 0), (0, 0)))


def correlated_groups(together: np.ndarray, partitions: int) -> list[list[int]]:
    """Split the bits into groups of nearly equal size, strongly correlated bits together."""
    p = together.diagonal()
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    tie = np.abs(together - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(tie, 0)
    free, groups = set(range(BITS)), []
    for left in range(partitions, 0, -1):
        group = [max(sorted(free), key=lambda b: tie[b, sorted(free)].sum())]
        free.remove(group[0])
        while len(group) < math.ceil((len(free) + len(group)) / left):
            group.append(max(sorted(free), key=lambda b: tie[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def estimated_costs(together: np.ndarray, group: list[int], same: float, max_distance: int) -> list[float]:
    """Estimated comparisons and probes of one partition for thresholds -1, 0, 1, ...

    ``same`` counts the pairs that agree in the whole partition.  Pairs that
    differ in ``t`` bits are estimated from the bits' frequencies.
    """
    p = together.diagonal()[group]
    odds = 2 * p * (1 - p) / np.maximum(1 - 2 * p * (1 - p), 1e-9)
    sums = np.zeros(max_distance + 1)
    sums[0] = 1
    for o in odds:
        sums[1:] += o * sums[:-1]
    costs, probes = [0.0], 0
    for t in range(max_distance + 1):
        probes += math.comb(len(group), t)
        costs.append(same * sums[: t + 1].sum() + probes)
    return costs


def allocate_thresholds(costs: list[list[float]], max_distance: int) -> list[int]:
    """Thresholds of least total cost; ``t + 1`` over all partitions sums to ``max_distance + 1``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for k, c in enumerate(cost[: max_distance + 2 - used]):
                if used + k not in following or so_far + c < following[used + k][0]:
                    following[used + k] = (so_far + c, [*chosen, k - 1])
        best = following
    return best[max_distance + 1][1]


def _flips(bits, most: int) -> Column:
    """Array literal of all masks with up to ``most`` of the given bits."""
    masks = [_signed(sum(1 << b for b in c)) for t in range(most + 1) for c in combinations(bits, t)]
    return F.array(*map(F.lit, masks)).cast("array<long>")


def _neighbours(value: Column, flips: Column) -> Column:
    return F.transform(flips, value.bitwiseXOR)


def _masked(mask: int) -> Column:
    return F.col("bits").bitwiseAND(F.lit(mask).cast("long"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask
