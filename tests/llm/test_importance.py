"""Importance resampling compared with a brute-force version.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm.importance import BLOCK, draw_like_target, span_checksums

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_checksums_of_spans():
    data = random.Random(1).randbytes(5000)
    spans = [(0, 1), (3, BLOCK), (3, BLOCK + 1), (10, 3 * BLOCK), (0, 5000), (4999, 1), (100, 1000), (90, 1000)]
    starts, lengths = np.array(spans).T
    found = span_checksums(np.frombuffer(data, np.uint8), starts, lengths)
    assert found.tolist() == [zlib.crc32(data[a : a + n]) for a, n in spans]


def expected(rows, target, longest, buckets, least_words, percent, seed):
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = (words[i : i + n] for n in range(1, longest + 1) for i in range(len(words) - n + 1))
        return len(words), [zlib.crc32(" ".join(r).encode()) % buckets for r in runs]

    texts, wanted = [features(t) for _, t in rows], Counter(b for t in target for b in features(t)[1])
    have = Counter(b for _, found in texts for b in found)
    s, t = have.total() + buckets, wanted.total() + buckets
    table = []
    for (doc, _), (words, found) in zip(rows, texts, strict=True):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((have[b] + 1) * t))) for b in found)
        h = int(hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        table.append([doc, len(found), weight, weight + noise, words >= least_words])
    drawn = sorted((r for r in table if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = [(*r[:4], i) for i, r in enumerate(drawn, 1)]
    cut = len(drawn) * percent // 100
    return sorted(ranks[:cut] + [(*r[:4], None) for r in ranks[cut:]] + [(*r[:4], None) for r in table if not r[4]], key=str)


@pytest.mark.parametrize(("longest", "buckets", "percent"), [(1, 10_000, 10), (3, 97, 50), (2, 10_000, 100)])
def test_draw(spark, longest, buckets, percent):
    pick = random.Random(2)
    words = "the river Stone, über_façade 42 lantern; quiet 语言 a1b2 --".split()
    rows = [(i, " ".join(pick.choices(words, k=pick.randint(0, 60)))) for i in range(200)]
    rows += [(500, None), (501, ""), (502, "é" * 40_000), (503, "Word " * 30_000), (None, rows[0][1]), (3, rows[3][1]), (504, "end")]
    target = ["quiet river " * 20, None, "", "LANTERN lantern 42"]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, score string, rank int").repartition(5)
    wanted = spark.createDataFrame([(t, 0) for t in target], "text string, doc_id int")
    found = draw_like_target(docs, wanted, longest=longest, buckets=buckets, percent=percent, least_words=20)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, target, longest, buckets, 20, percent, 2024)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert draw_like_target(empty, empty).count() == 0
