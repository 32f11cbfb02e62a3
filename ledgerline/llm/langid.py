"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 14
LONGEST = 3
SLAB_CHARS = 1 << 18
UNDETERMINED = "und"
SPACE = 32
DOCUMENTS = -1


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point its lower-case letter, or a space for anything but a letter."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _slabs(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut texts into pieces and yield them together: letters, piece starts, text numbers.

    Every piece begins with the ``LONGEST - 1`` characters before it, or
    spaces, so that n-grams neither cross texts nor get lost between pieces.
    """
    lead = LONGEST - 1
    pieces, owners, waiting = [], [], 0
    for number, text in enumerate(texts):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = np.concatenate([np.full(lead, SPACE, np.uint32), letter_table()[codes]])
        for start in range(0, len(codes), SLAB_CHARS):
            pieces.append(letters[start : start + SLAB_CHARS + lead])
            owners.append(number)
            waiting += len(pieces[-1])
            if waiting >= SLAB_CHARS:
                yield _joined(pieces, owners)
                pieces, owners, waiting = [], [], 0
    if pieces:
        yield _joined(pieces, owners)


def _joined(pieces: list[np.ndarray], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *(len(p) for p in pieces[:-1])])
    return np.concatenate(pieces), starts, np.array(owners)


def _grams(letters: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, the bucket of the n-gram that ends at each character, and the piece starts among them.

    N-grams that end in a piece's lead or in a space after a space are not counted.
    """
    lead = LONGEST - 1
    own = np.ones(len(letters), bool)
    for k in range(lead):
        own[starts + k] = False
    own[1:] &= (letters[1:] != SPACE) | (letters[:-1] != SPACE)
    own[0] = False
    places = np.flatnonzero(own)
    begins = np.searchsorted(places, starts)
    gram = np.zeros(len(places), np.uint64)
    for n in range(LONGEST):
        gram = gram * np.uint64(0x110001) + letters[places - n] + np.uint64(n + 1)
        yield ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)).astype(np.int64), begins


@dataclass
class LanguageModel:
    """Learned languages and, per bucket, the log-probability under each."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each whole text and its posterior probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [t or "" for t in texts]
        sums = np.zeros((len(texts), len(self.languages)))
        lettered = np.zeros(len(texts), bool)
        for letters, starts, owners in _slabs(known):
            np.logical_or.at(lettered, owners, np.add.reduceat(letters != SPACE, starts) > 0)
            for buckets, begins in _grams(letters, starts):
                ends = np.append(begins[1:], len(buckets))
                full = begins < ends
                if full.any():
                    scores = np.add.reduceat(self.log_probability[buckets], begins[full], axis=0)
                    np.add.at(sums, owners[full], scores)
        sums += self.log_prior
        best = sums.argmax(axis=1)
        share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
        return names, np.where(lettered, share, 0.0)


def fit_languages(labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of all labelled texts; rows without a text or label are left out.

    The driver receives ``BUCKETS`` counts per language, whatever the input size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            names = sorted(set(langs))
            place = np.array([names.index(x) for x in langs], np.int64)
            total = np.zeros((len(names), BUCKETS + 1), np.int64)
            np.add.at(total[:, DOCUMENTS], place, 1)
            for letters, starts, owners in _slabs(texts):
                for buckets, begins in _grams(letters, starts):
                    row = np.repeat(place[owners], np.diff([*begins, len(buckets)]))
                    cells = np.bincount(row * BUCKETS + buckets, minlength=len(names) * BUCKETS)
                    total[:, :BUCKETS] += cells.reshape(len(names), BUCKETS)
            for name, row in zip(names, total, strict=True):
                counts[name] = counts.get(name, 0) + row
        for name, row in counts.items():
            cells = np.flatnonzero(row)
            yield pa.record_batch({"lang": [name] * len(cells), "cell": cells, "n": row[cells]})

    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    parts = known.mapInArrow(count, "lang string, cell long, n long")
    cells = parts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(cells["lang"].unique())
    total = np.zeros((len(languages), BUCKETS + 1))
    total[cells["lang"].map(languages.index).to_numpy(int), cells["cell"].to_numpy(int)] = cells["n"]
    grams = total[:, :BUCKETS] + 1.0
    documents = total[:, DOCUMENTS]
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32),
        np.log(documents / max(documents.sum(), 1)),
    )


def language(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for every whole text.

    Texts that are null or have no letter give ``und`` and 0.  The model is
    broadcast once; its size is ``BUCKETS`` numbers per language.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(list(texts))
        return pd.DataFrame({"lang": names, "score": scores})

    return predict(text)
