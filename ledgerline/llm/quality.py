"""Text quality from bytes: a small convolutional network trained and run in numpy.

Learned filters slide over the bytes of overlapping chunks that together cover
the whole document.  Filter responses are averaged per chunk, combined by a
hidden layer, max-pooled over all chunks, and joined into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 256
STEP_BYTES = 192
WIDTH = 6
STRIDE = 2
EMBEDDED = 6
FILTERS = 24
HIDDEN = 64
SLAB_CHUNKS = 256
LEAST_TURNS = 600


def cut_chunks(text: bytes) -> np.ndarray:
    """All overlapping chunks of a text as rows of bytes; the last one is filled with zeros."""
    rows = max(1, -(-(len(text) - CHUNK_BYTES) // STEP_BYTES) + 1)
    padded = np.zeros((rows - 1) * STEP_BYTES + CHUNK_BYTES, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[::STEP_BYTES]


@dataclass
class ByteConvNet:
    """Weights by name; all methods take chunks of bytes and the first chunk of each document.

    ``has_learned`` is false if there was no label to learn from, so that scores mean nothing.
    """

    weights: dict[str, np.ndarray]
    has_learned: bool = True

    @classmethod
    def start(cls, seed: int) -> ByteConvNet:
        noise = np.random.default_rng(seed)
        shapes = {
            "embed": (256, EMBEDDED),
            "filter": (WIDTH * EMBEDDED, FILTERS),
            "hidden": (FILTERS, HIDDEN),
            "out": (HIDDEN, 1),
        }
        drawn = {k: noise.normal(0, np.sqrt(2 / s[0]), s) for k, s in shapes.items()}
        drawn["embed"] = noise.normal(0, 1, shapes["embed"])
        drawn |= {"filter_bias": np.zeros(FILTERS), "hidden_bias": np.zeros(HIDDEN), "out_bias": np.zeros(1)}
        return cls({k: v.astype(np.float32) for k, v in drawn.items()})

    def chunk_features(self, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Windows, filter responses, their mean per chunk, and the hidden layer."""
        w = self.weights
        windows = np.lib.stride_tricks.sliding_window_view(chunks, WIDTH, axis=1)[:, ::STRIDE]
        seen = w["embed"][windows].reshape(len(chunks), -1, WIDTH * EMBEDDED)
        response = np.maximum(seen @ w["filter"] + w["filter_bias"], 0)
        mean = response.mean(axis=1)
        return windows, seen, response, mean, np.maximum(mean @ w["hidden"] + w["hidden_bias"], 0)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for whole texts, in slabs of chunks of bounded size."""
        best = np.zeros((len(texts), HIDDEN), np.float32)
        pending: list[np.ndarray] = []
        owners: list[np.ndarray] = []
        waiting = 0

        def pool() -> None:
            hidden = self.chunk_features(np.concatenate(pending))[-1]
            np.maximum.at(best, np.concatenate(owners), hidden)

        for i, text in enumerate(texts):
            chunks = cut_chunks(text)
            for start in range(0, len(chunks), SLAB_CHUNKS):
                part = chunks[start : start + SLAB_CHUNKS]
                pending.append(part)
                owners.append(np.full(len(part), i))
                waiting += len(part)
                if waiting >= SLAB_CHUNKS:
                    pool()
                    pending, owners, waiting = [], [], 0
        if pending:
            pool()
        logits = best @ self.weights["out"][:, 0] + self.weights["out_bias"][0]
        return 1 / (1 + np.exp(-np.clip(logits.astype(float), -30, 30)))

    def gradients(self, chunks: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over documents whose chunks begin at ``starts``."""
        w = self.weights
        windows, seen, response, mean, hidden = self.chunk_features(chunks)
        pooled = np.maximum.reduceat(hidden, starts)
        logits = pooled @ w["out"][:, 0] + w["out_bias"][0]
        error = ((1 / (1 + np.exp(-logits)) - labels) / len(labels)).astype(np.float32)
        grads = {"out": (pooled.T @ error)[:, None], "out_bias": error.sum(keepdims=True)}
        counts = np.diff([*starts, len(chunks)])
        is_top = (hidden == np.repeat(pooled, counts, axis=0)) & (hidden > 0)
        to_hidden = is_top * np.repeat(error, counts)[:, None] * w["out"][:, 0]
        grads |= {"hidden": mean.T @ to_hidden, "hidden_bias": to_hidden.sum(0)}
        to_mean = to_hidden @ w["hidden"].T / response.shape[1]
        to_response = (response > 0) * to_mean[:, None, :]
        flat = to_response.reshape(-1, FILTERS)
        grads |= {"filter": seen.reshape(len(flat), -1).T @ flat, "filter_bias": flat.sum(0)}
        to_embed = (flat @ w["filter"].T).reshape(-1, EMBEDDED)
        codes = windows.ravel()
        grads["embed"] = np.stack(
            [np.bincount(codes, to_embed[:, k], 256) for k in range(EMBEDDED)], axis=1
        ).astype(np.float32)
        return grads


def train(
    chunks: list[np.ndarray], labels: np.ndarray, *, epochs: int = 12, least_turns: int = 0, batch: int = 32, rate: float = 4e-3,
    chunks_per_text: int = 24, seed: int = 5,
) -> ByteConvNet:
    """Fit the network with Adam on the chunks of each text.

    Each epoch draws ``chunks_per_text`` chunks of a long text anew.  Few texts are
    gone through more often, until the weights have been changed ``least_turns``
    times.
    """
    net, noise = ByteConvNet.start(seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square = {k: np.zeros_like(v) for k, v in net.weights.items()}
    batches = -(-len(chunks) // batch)
    epochs = max(epochs, -(-least_turns // batches))
    turns = epochs * batches
    turn = 0
    for _ in range(epochs):
        for picked in np.array_split(noise.permutation(len(chunks)), batches):
            turn += 1
            drawn = [
                c if len(c) <= chunks_per_text else c[noise.choice(len(c), chunks_per_text, replace=False)]
                for c in (chunks[i] for i in picked)
            ]
            starts = np.cumsum([0, *map(len, drawn[:-1])])
            grads = net.gradients(np.concatenate(drawn), starts, labels[picked])
            pace = rate * (1 - turn / (turns + 1))
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                fixed = np.sqrt(square[k] / (1 - 0.999**turn)) + 1e-7
                net.weights[k] = (net.weights[k] - pace * mean[k] / (1 - 0.9**turn) / fixed).astype(np.float32)
    return net


def fit_quality(
    labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    sample_rows: int = 3_000, sample_bytes: int = 16_384,
) -> ByteConvNet:
    """Fit the network on a bounded sample of labelled texts.

    The sample holds about ``sample_rows`` rows, those with the smallest hashed
    ids, and of a longer text ``sample_bytes`` in stretches spread evenly from its
    start to its end, so that the driver needs about 50 MB at any input size.  Rows
    with a null label or text are left out.  Without both labels the network stays untrained and returns
    the only label it has seen, or 0.5.
    """
    data = F.col(text_col).cast("binary")
    size, stretches = F.octet_length(data), max(2, sample_bytes // CHUNK_BYTES)
    spread = F.transform(F.sequence(F.lit(0), F.lit(stretches - 1)), lambda i: F.substring(
        data, F.floor(i * (size - CHUNK_BYTES).cast("long") / (stretches - 1)).cast("int") + 1, F.lit(CHUNK_BYTES)
    ))
    known = labelled.where(F.col(label_col).isin(0, 1))
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 40))
    drawn = known.where(draw < int((1 << 40) * min(1, sample_rows / max(known.count(), 1))))
    rows = drawn.where(F.col(text_col).isNotNull()).select(
        draw.alias("draw"),
        F.col(label_col).cast("int").alias("label"),
        F.when(size <= sample_bytes, F.array(data)).otherwise(spread).alias("stretches"),
    ).collect()
    rows.sort(key=lambda r: (r.draw, r.stretches, r.label))
    labels = np.array([r.label for r in rows], np.float32)
    if len(set(labels.tolist())) < 2:
        net = ByteConvNet.start(0)
        net.weights["out"] *= 0
        net.weights["out_bias"][0] = 20 * (2 * labels[0] - 1) if len(labels) else 0
        net.has_learned = len(labels) > 0
        return net
    chunks = [np.concatenate([cut_chunks(bytes(s)) for s in r.stretches]) for r in rows]
    return train(chunks, labels, least_turns=LEAST_TURNS)


def quality_score(net: ByteConvNet, text: Column) -> Column:
    """Column with the probability, from 0 to 1, that a text has label 1.

    Reads every byte of the text.  Null counts as empty, and an empty text gets
    the score of one chunk of zeros.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(net.score(list(texts)), dtype=float)

    return score(F.coalesce(text, F.lit("")).cast("binary"))
