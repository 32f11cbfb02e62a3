"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

A text is split into words by ``PATTERN``.  The distinct words of a batch
become rows of (word, position, token); a recursive query joins neighbouring
tokens with the merge table and contracts the leftmost pair of lowest rank of
every word until no pair is left.  Decoding joins ids with the vocabulary and
joins their bytes in order.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Words by far most often begin with a letter, so that case is tried first; no other can match there.
PATTERN = r""" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_PER_QUERY = 20_000
TOKENS_PER_QUERY = 250_000
REMEMBERED_WORDS = 400_000
SLICE_BYTES = 1 << 22
# The recursive query keeps every step, which for one word grows with the
# square of its length; longer words are merged by a heap instead.
LONGEST_QUERIED = 200

ENCODE_SQL = """
WITH RECURSIVE steps AS (
    SELECT 0 AS step, word, list(token ORDER BY pos) AS tokens FROM letters GROUP BY word
    UNION ALL
    (
        WITH pairs AS (
            SELECT word, generate_subscripts(tokens[2:], 1) AS pos,
                   unnest(tokens[:-2]) AS first, unnest(tokens[2:]) AS second
            FROM steps
        ),
        leftmost AS (
            SELECT word, min((merged::BIGINT << 32) | pos) AS pair FROM pairs JOIN merges USING (first, second) GROUP BY word
        ),
        places AS (SELECT word, (pair >> 32)::INTEGER AS merged, pair & 4294967295 AS pos FROM leftmost)
        SELECT step + 1, word, tokens[:pos - 1] || [merged] || tokens[pos + 2:] FROM steps JOIN places USING (word)
    )
)
SELECT word, unnest(tokens) AS token
FROM (SELECT word, arg_max(tokens, step) AS tokens FROM steps GROUP BY word)
ORDER BY word
"""

DECODE_SQL = """
SELECT text, string_agg(piece, '' ORDER BY pos) AS decoded
FROM ids JOIN vocabulary USING (token)
GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class WordNumbers(dict):
    """Numbers words in order of first sight and lists those not merged yet."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class Codec:
    """Encoder and decoder for one rank table; one per Python worker."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.split = regex.compile(PATTERN).findall
        self.forget()
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[t[:i]], ranks[t[i:]], rank)
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        ]
        first, second, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        tables = {
            "merges": pa.table({"first": first, "second": second, "merged": merged}),
            # Each byte is kept as the character of the same number, since text can be joined in order.
            "vocabulary": pa.table(
                {"token": pa.array(ranks.values(), pa.int32()), "piece": [t.decode("latin-1") for t in ranks]}
            ),
        }
        for name, table in tables.items():
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.db.unregister("given")

    def forget(self) -> None:
        """Start with no remembered words."""
        self.words = WordNumbers()
        self.ids = np.zeros(0, np.int32)
        self.begins = np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; each distinct word is merged once."""
        numbers = []
        for text in texts:
            words = self.split(text)
            numbers.append(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)))
        return self._ids_of(numbers)

    def _ids_of(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """Ids of texts given as word numbers, once the new words among them are merged."""
        for start in range(0, len(self.words.new), WORDS_PER_QUERY):
            self._learn(self.words.new[start : start + WORDS_PER_QUERY])
        self.words.new = []
        encoded = []
        for numbers in texts:
            begins = self.begins[numbers]
            lengths = self.begins[numbers + 1] - begins
            ends = np.cumsum(lengths)
            places = np.arange(ends[-1] if len(ends) else 0)
            places += np.repeat(begins - ends + lengths, lengths)
            encoded.append(self.ids[places])
        if len(self.words) > REMEMBERED_WORDS:
            self.forget()
        return encoded

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words: one id for words that are tokens, merged ids for all others."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        found = {i: [self.ranks[d]] for i, d in enumerate(data) if d in self.ranks}
        found |= {i: merge_long(d, self.ranks) for i, d in enumerate(data) if i not in found and len(d) > LONGEST_QUERIED}
        open_words = [i for i in range(len(words)) if i not in found]
        if open_words:
            lengths = np.array([len(data[i]) for i in open_words])
            letters = np.frombuffer(b"".join(data[i] for i in open_words), np.uint8)
            first = np.repeat(np.cumsum(lengths) - lengths, lengths)
            rows = {
                "word": np.repeat(np.array(open_words, np.int32), lengths),
                "pos": (np.arange(len(letters)) - first).astype(np.int32),
                "token": self.byte_ids[letters],
            }
            self.db.register("letters", pa.table(rows))
            merged = self.db.execute(ENCODE_SQL).fetchnumpy()
            self.db.unregister("letters")
            own, begins = np.unique(merged["word"], return_index=True)
            found |= dict(zip(own.tolist(), np.split(merged["token"], begins[1:]), strict=True))
        ids = [found[i] for i in range(len(words))]
        self.ids = np.concatenate([self.ids, *ids]).astype(np.int32)
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum([len(x) for x in ids])])

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """Bytes of each list of ids; an id outside the vocabulary adds nothing."""
        lengths = np.array([len(x) for x in ids], np.int64)
        decoded = [b""] * len(ids)
        group = np.cumsum(lengths) // TOKENS_PER_QUERY
        for g in np.unique(group[lengths > 0]):
            chosen = np.flatnonzero((group == g) & (lengths > 0))
            tokens = np.concatenate([ids[i] for i in chosen]).astype(np.int32)
            rows = pa.table(
                {"text": np.repeat(chosen, lengths[chosen]), "pos": np.arange(len(tokens)), "token": tokens}
            )
            self.db.register("ids", rows)
            for i, text in self.db.execute(DECODE_SQL).fetchall():
                decoded[i] = text.encode("latin-1")
            self.db.unregister("ids")
        return decoded


def merge_long(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one long word: the same merges, with the next pair taken from a heap."""
    ends = list(range(1, len(data) + 1))
    before = list(range(-1, len(data) - 1))
    alive = [True] * len(data)
    heap = [(ranks[data[i : i + 2]], i, i + 2) for i in range(len(data) - 1) if data[i : i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not alive[start] or middle >= len(data) or ends[middle] != end or not alive[middle]:
            continue
        alive[middle], ends[start] = False, end
        if end < len(data):
            before[end] = start
            if (longer := data[start : ends[end]]) in ranks:
                heapq.heappush(heap, (ranks[longer], start, ends[end]))
        if (left := before[start]) >= 0 and (longer := data[left:end]) in ranks:
            heapq.heappush(heap, (ranks[longer], left, end))
    return [ranks[data[i : ends[i]]] for i in range(len(data)) if alive[i]]


@lru_cache(maxsize=1)
def _codec(ranks: tuple[tuple[bytes, int], ...]) -> Codec:
    return Codec(dict(ranks))


class Tokenizer:
    """Encodes and decodes tables of documents with the rank table at ``path``.

    The table is read by Spark's driver and broadcast; it has a fixed size.
    Rows pass through in slices of about ``SLICE_BYTES``, so that a task needs
    little memory beside its longest text.  Null texts count as empty; null ids
    and repeated rows stay as they are, and other columns are ignored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.shared = spark.sparkContext.broadcast(tuple(read_ranks(path).items()))

    def encode(self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``doc_id`` and ``ids``, the tokens of each whole text without special tokens."""
        rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
        return self._map(rows, lambda codec, texts: {"ids": codec.encode(texts)}, "ids array<int>")

    def decode(self, encoded: DataFrame) -> DataFrame:
        """``doc_id`` and ``data``, the bytes that the ``ids`` of each row stand for."""
        rows = encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
        return self._map(
            rows, lambda codec, ids: {"data": codec.decode([np.array(x, np.int32) for x in ids])}, "data binary"
        )

    def round_trip(self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Encode and decode in one pass and keep only digests.

        Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian
        unsigned 32-bit integers) and ``decoded_sha256``.
        """

        def digests(codec: Codec, texts: list[str]) -> dict[str, list]:
            ids = codec.encode(texts)
            return {
                "n_tokens": [len(x) for x in ids],
                "ids_sha256": [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in codec.decode(ids)],
            }

        rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
        return self._map(rows, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")

    def _map(self, rows: DataFrame, work: Callable[[Codec, list], dict[str, list]], columns: str) -> DataFrame:
        shared = self.shared

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codec = _codec(shared.value)
            for batch in batches:
                step = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
                for start in range(0, len(batch), step):
                    part = batch.slice(start, step)
                    yield pa.record_batch({"doc_id": part.column(0)} | work(codec, part.column(1).to_pylist()))

        return rows.mapInArrow(run, f"doc_id long, {columns}")
