"""Line dedup compared with a brute-force version.  All texts are made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

from ledgerline.llm.line_dups import apply_bitmaps, keep_bitmaps

SCHEMA = "doc_id long, text string, kept string, hash int, n_lines string"
SPACE = " \t\n\x0b\f\r"
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def rows():
    """Unique and repeated ids, null ids and texts, shared lines in other case and with spaces, a very long text."""
    pick = random.Random(5)
    shared = [f"Line {i} of the notice that MANY pages carry, É {i}" for i in range(6)]
    texts = []
    for i in range(60):
        lines = [pick.choice([*shared, "short", "", f"own line {i} {pick.random()} which nobody else has at all"]) for _ in range(pick.randint(1, 9))]
        texts.append("\n".join(f" {x.upper()}\t" if pick.random() < 0.2 else x for x in lines))
    table = [(i, t) for i, t in enumerate(texts)]
    table += [(7, texts[7]), (7, shared[0] + "\n" + shared[0]), (None, shared[1] + "\nend"), (None, shared[1]), (90, None), (91, "")]
    return [*table, (92, "\n".join([shared[2]] * 3 + ["x" * 300_000] + ["filler"] * 50_000)), (93, shared[2])]


def expected(table, least_chars, least_docs):
    def key(line):
        return line.strip(SPACE).translate(UPPER)

    holders = defaultdict(set)
    for doc, text in table:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc is None else doc)
    result = Counter()
    for doc, text in table:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines
            if len(key(x)) < least_chars or len(holders[key(x)]) < least_docs or max(holders[key(x)]) == (-1 if doc is None else doc)
        ]
        result[doc, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return result


@pytest.mark.parametrize(("least_chars", "least_docs", "slices"), [(40, 5, 64), (40, 5, 1), (5, 2, 3)])
def test_line_dedup(spark, least_chars, least_docs, slices):
    table = rows()
    docs = spark.createDataFrame([(*r, "clash", 0, None) for r in table], SCHEMA).repartition(4)
    bitmaps = keep_bitmaps(docs, least_chars=least_chars, least_docs=least_docs, slices=slices)
    found = Counter(tuple(r) for r in apply_bitmaps(docs, bitmaps).collect())
    assert found == expected(table, least_chars, least_docs)
    assert sum(n for (_, _, dropped, _), n in found.items() if dropped) > 20


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert apply_bitmaps(docs, keep_bitmaps(docs)).count() == 0
