"""Embedding near-duplicates: exact threshold pairs by dual traversal of cover trees.

The top level is common to all unit vectors: up to ``TOP_NODES`` nodes with the
covering radii that all their members measure.  Neighbouring nodes share a bin,
bins are cut into blocks of bounded size, and two bins meet only if nodes of
theirs come close enough to hold a link.  Every block gets a cover tree: nested
levels of nodes with halving radii.  For two blocks the traversal prunes node
pairs by the same bound, from the top level down to single vectors.  Node pairs whose balls lie within
the threshold altogether are linked as a whole, so a dense cluster is never
written out pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import connected_components
from ledgerline.llm.scratch import Scratch

RADII = (0.25, 0.125, 0.0625)
TOP_NODES = 1024
TILE = 512
SLACK = 1e-9
# Distances from a product of matrices are exact to about 1e-8 only; top-level radii rest on them.
ROUNDING = 1e-6
BLOCK = ["ids", "units", "covers"]


@dataclass
class Level:
    """Nodes of one level: centre, covering radius, and members and children as runs of sorted lists."""

    centres: np.ndarray
    radii: np.ndarray
    members: np.ndarray
    member_starts: np.ndarray
    children: np.ndarray
    child_starts: np.ndarray


def cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Give every point a node so that it lies within ``radius`` of the node's first point."""
    node = np.full(len(points), -1)
    heads: list[int] = []
    for start in range(0, len(points), TILE):
        block = points[start : start + TILE]
        if heads:
            apart = distances(block, points[heads])
            nearest = apart.argmin(axis=1)
            near = apart[np.arange(len(block)), nearest] <= radius
            node[start : start + len(block)][near] = nearest[near]
        within = distances(block, block) <= radius
        for i in range(len(block)):
            if node[start + i] < 0:
                free = within[i] & (node[start : start + len(block)] < 0)
                node[start : start + len(block)][free] = len(heads)
                heads.append(start + i)
    return node


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of ``a`` and ``b``."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def nested_covers(points: np.ndarray) -> np.ndarray:
    """The node of every unit vector on each level, one row per radius."""
    nodes = [cover(points, RADII[0])]
    for radius in RADII[1:]:
        finer, used = np.zeros(len(points), int), 0
        for _, members in _runs(nodes[-1]):
            own = cover(points[members], radius) if len(members) > 1 else np.zeros(1, int)
            finer[members] = own + used
            used += own.max() + 1
        nodes.append(finer)
    return np.array(nodes, np.int32)


def cover_tree(points: np.ndarray, covers: np.ndarray) -> list[Level]:
    """Levels of a cover tree from its nested covers; the last level holds the single vectors."""
    nodes, levels = [*covers, np.arange(len(points))], []
    for depth, node in enumerate(nodes):
        order = np.argsort(node, kind="stable")
        starts = np.searchsorted(node[order], np.arange(node.max() + 2))
        centres = np.add.reduceat(points[order], starts[:-1]) / np.diff(starts)[:, None]
        apart = np.sqrt(((points - centres[node]) ** 2).sum(1))
        radii = np.maximum.reduceat(apart[order], starts[:-1])
        below = nodes[min(depth + 1, len(nodes) - 1)]
        pairs = np.unique(np.stack([node, below], axis=1), axis=0)
        levels.append(
            Level(centres, radii, order, starts, pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(node.max() + 2)))
        )
    return levels


def _runs(node: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(node, kind="stable")
    starts = np.flatnonzero(np.diff(node[order], prepend=-1))
    yield from enumerate(np.split(order, starts[1:]))


def _products(left: np.ndarray, left_starts: np.ndarray, right: np.ndarray, right_starts: np.ndarray, a, b):
    """All combinations of the list of ``a[i]`` and the list of ``b[i]``, for every i."""
    na, nb = np.diff(left_starts)[a], np.diff(right_starts)[b]
    size = na * nb
    pair = np.repeat(np.arange(len(a)), size)
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return left[left_starts[a][pair] + place // nb[pair]], right[right_starts[b][pair] + place % nb[pair]]


def linked_vectors(
    first: np.ndarray, first_covers: np.ndarray, second: np.ndarray, second_covers: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dual traversal of two blocks of unit vectors.

    Returns how many vectors of ``second`` each vector of ``first`` links with,
    the reverse, and a component number for all vectors of both blocks.
    """
    trees = cover_tree(first, first_covers), cover_tree(second, second_covers)
    reach = np.sqrt(2 - 2 * cosine)
    counts = np.zeros(len(first), np.int64), np.zeros(len(second), np.int64)
    labels = np.arange(len(first) + len(second))
    top = trees[0][0], trees[1][0]
    # One product gives all squared distances; the widest nodes bound the first choice of pairs.
    ones = [np.ones(len(level.centres)) for level in top]
    squares = [(level.centres**2).sum(1) for level in top]
    rows = np.column_stack([top[0].centres, squares[0], ones[0]])
    columns = np.column_stack([-2 * top[1].centres, ones[1], squares[1]]).T
    widest = (reach + SLACK + top[0].radii.max() + top[1].radii.max()) ** 2 + SLACK
    for start in range(0, len(rows), TILE):
        a, b = np.nonzero(rows[start : start + TILE] @ columns <= widest)
        a += start
        for depth, (one, two) in enumerate(zip(*trees, strict=True)):
            if depth == len(RADII):
                linked = (first[a] * second[b]).sum(1) >= cosine
                a, b = a[linked], b[linked]
                np.add.at(counts[0], a, 1)
                np.add.at(counts[1], b, 1)
                labels = _joined(labels, a, b + len(first))
                break
            apart = np.sqrt(((one.centres[a] - two.centres[b]) ** 2).sum(1))
            radii = one.radii[a] + two.radii[b]
            whole = apart + radii <= reach - SLACK
            if whole.any():
                x, y = a[whole], b[whole]
                sizes = np.diff(one.member_starts), np.diff(two.member_starts)
                gained = np.bincount(x, sizes[1][y], len(sizes[0])), np.bincount(y, sizes[0][x], len(sizes[1]))
                for count, level, gain in zip(counts, (one, two), gained, strict=True):
                    count[level.members] += np.repeat(gain, np.diff(level.member_starts)).astype(np.int64)
                heads = one.members[one.member_starts[x]], two.members[two.member_starts[y]] + len(first)
                labels = _joined(labels, *heads)
                for level, nodes, shift in ((one, np.unique(x), 0), (two, np.unique(y), len(first))):
                    lengths = np.diff(level.member_starts)[nodes]
                    inside = np.isin(np.repeat(np.arange(len(level.radii)), np.diff(level.member_starts)), nodes)
                    heads_of = np.repeat(level.members[level.member_starts[nodes]], lengths)
                    labels = _joined(labels, heads_of + shift, level.members[inside] + shift)
            open_pairs = ~whole & (apart <= reach + SLACK + radii)
            a, b = _products(one.children, one.child_starts, two.children, two.child_starts, a[open_pairs], b[open_pairs])
    return *counts, labels


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking ``a`` with ``b``: the smallest number in each component."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            break
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


@dataclass
class TopNodes:
    """Centres of the top level for vectors of one length, numbered from ``first``."""

    first: int
    centres: np.ndarray


def top_nodes(usable: DataFrame) -> dict[int, TopNodes]:
    """Cover ``TOP_NODES`` vectors, chosen by hashed id, with nodes of the widest radius.

    The choice only decides which vectors lie together, never which are compared.
    """
    chosen = usable.orderBy(F.xxhash64("vec_id")).limit(TOP_NODES).select("length", "numbers", "norm").toArrow()
    nodes, used = {}, 0
    for length in chosen["length"].unique().to_pylist():
        units = _units(chosen.filter(pc.equal(chosen["length"], length)))
        heads = np.unique(cover(units, RADII[0]), return_index=True)[1]
        nodes[length] = TopNodes(used, units[heads])
        used += len(heads)
    return nodes


def _nearest(nodes: dict[int, TopNodes]):
    """Add the nearest top node and its distance; node -1 takes vectors of lengths without any."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TILE):
                part = pa.Table.from_batches([batch.slice(start, TILE)])
                lengths = part["length"].to_numpy()
                node, apart = np.full(len(part), -1, np.int32), np.zeros(len(part))
                for length in np.intersect1d(lengths, list(nodes)).tolist():
                    own = np.flatnonzero(lengths == length)
                    away = distances(_units(part.take(own)), nodes[length].centres)
                    node[own], apart[own] = away.argmin(axis=1) + nodes[length].first, away.min(axis=1)
                yield from part.append_column("node", pa.array(node)).append_column("apart", pa.array(apart)).to_batches()

    return find


def plan_bins(
    nodes: dict[int, TopNodes], rows: np.ndarray, radii: np.ndarray, cosine: float, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every top node, and all pairs of bins (smaller first) that may hold a link.

    ``rows`` and ``radii`` give the members and the covering radius of each node.
    Nodes that reach one another lie side by side; a bin takes nodes up to
    ``block_rows`` members, or one node with more.
    """
    bins, used, near = np.zeros(len(rows), np.int32), -1, [np.zeros((0, 2), np.int32)]
    reach = np.sqrt(2 - 2 * cosine) + ROUNDING
    for top in nodes.values():
        own = slice(top.first, top.first + len(top.centres))
        a, b = np.nonzero(distances(top.centres, top.centres) <= radii[own, None] + radii[own] + reach)
        room = -1
        for i in np.argsort(_joined(np.arange(len(top.centres)), a, b), kind="stable") + top.first:
            if rows[i] > room:
                used, room = used + 1, block_rows
            bins[i] = used
            room -= rows[i]
        near.append(np.unique(np.sort(bins[own][np.stack([a, b], axis=1)], axis=1), axis=0))
    return bins, np.concatenate(near)


def vector_groups(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.9,
    block_rows: int = 4096,
) -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine``, without exception.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (whether the row names its component).  A vector
    that is null, zero, or holds a null or non-finite number links with
    nothing, nor do vectors of different lengths, nor rows with a null id.
    Rows that repeat an id count as vectors of their own in ``n_links``.
    Other columns are ignored.

    Two blocks meet in one task, which holds about ``2 * block_rows`` vectors,
    unless the top level shows that no vectors of theirs can link.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    numbers = F.col(vector_col).cast("array<double>")
    norm = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda s, x: s + x * x))
    rows = scratch.store(
        vectors.select(F.col(id_col).alias("vec_id"), numbers.alias("numbers"), norm.alias("norm")), "vectors"
    )
    usable = rows.where("vec_id IS NOT NULL AND norm > 0 AND norm < double('Infinity')")
    usable = usable.withColumn("length", F.size("numbers"))
    blocks, near = _deal(usable, scratch, cosine, block_rows)
    counts = blocks.groupBy("length", F.col("bin").alias("other_bin")).agg(F.max("blocks").alias("other_blocks"))
    first_other = F.when(F.col("bin") == F.col("other_bin"), F.col("block")).otherwise(0)
    meetings = (
        blocks.select("length", "bin", "block")
        .join(F.broadcast(near), "bin")
        .join(counts, ["length", "other_bin"])
        .withColumn("other", F.explode(F.sequence(first_other, F.col("other_blocks") - 1)))
    )
    others = blocks.select(
        "length", F.col("bin").alias("other_bin"), F.col("block").alias("other"),
        *(F.col(c).alias(f"other_{c}") for c in BLOCK),
    )
    met = meetings.join(blocks, ["length", "bin", "block"]).join(others, ["length", "other_bin", "other"])
    met = met.select("length", *BLOCK, *(f"other_{c}" for c in BLOCK))
    links = scratch.store(met.mapInArrow(_links(cosine), "vec_id long, n long, root long"), "links")
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), scratch)
    counted = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    found = counted.join(components.withColumnRenamed("node", "vec_id"), "vec_id")
    component = F.coalesce("component", "vec_id")
    return rows.join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def _deal(usable: DataFrame, scratch: Scratch, cosine: float, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Packed blocks of neighbouring vectors, and the pairs of bins that have to meet."""
    nodes = top_nodes(usable)
    columns = T.StructType([*usable.schema, T.StructField("node", T.IntegerType()), T.StructField("apart", T.DoubleType())])
    placed = scratch.store(usable.mapInArrow(_nearest(nodes), columns), "placed")
    # One row per top node, so at most TOP_NODES.
    measured = placed.where("node >= 0").groupBy("node").agg(F.count("*").alias("n"), F.max("apart").alias("r")).collect()
    rows, radii = np.zeros((2, sum(len(top.centres) for top in nodes.values())))
    for node, n, r in measured:
        rows[node], radii[node] = n, r
    bins, near = plan_bins(nodes, rows, radii, cosine, block_rows)
    bin_of = F.element_at(F.lit([-1, *bins.tolist()]), F.col("node") + 2)
    dealt = placed.withColumn("bin", bin_of).drop("node", "apart")
    sizes = dealt.groupBy("length", "bin").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    dealt = dealt.join(scratch.store(sizes, "sizes"), ["length", "bin"])
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    packed = dealt.groupBy("length", "bin", "blocks", "block").applyInArrow(
        _pack, "length int, bin int, blocks int, block int, ids binary, units binary, covers binary"
    )
    pairs = np.concatenate([[[-1, -1]], near]).astype(np.int32)
    near_bins = usable.sparkSession.createDataFrame(pa.table({"bin": pairs[:, 0], "other_bin": pairs[:, 1]}))
    return scratch.store(packed, "blocks"), near_bins


def _units(vectors: pa.Table) -> np.ndarray:
    """Unit vectors of rows that all have the same length."""
    numbers = vectors["numbers"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return numbers.reshape(len(vectors), -1) / vectors["norm"].to_numpy()[:, None]


def _pack(block: pa.Table) -> pa.Table:
    """One row with the ids, unit vectors and nested covers of a block."""
    block = block.sort_by("vec_id")
    units = _units(block)
    keys = {k: block[k][:1] for k in ("length", "bin", "blocks", "block")}
    data = block["vec_id"].to_numpy(), units, nested_covers(units)
    return pa.table(keys | {name: [x.tobytes()] for name, x in zip(BLOCK, data, strict=True)})


def _unpack(length: int, ids: bytes, units: bytes, covers: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.frombuffer(units).reshape(-1, length)
    return np.frombuffer(ids, np.int64), vectors, np.frombuffer(covers, np.int32).reshape(-1, len(vectors))


def _links(cosine: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, *data in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                (ids, *one), (other_ids, *two) = _unpack(length, *data[:3]), _unpack(length, *data[3:])
                same = data[0] == data[3]
                counts, reverse, labels = linked_vectors(*one, *two, cosine)
                everyone = np.concatenate([ids, other_ids])
                if same:
                    counts, reverse = counts - 1, np.zeros_like(reverse)
                n = np.concatenate([counts, reverse])
                linked = n > 0
                yield pa.record_batch({"vec_id": everyone[linked], "n": n[linked], "root": everyone[labels[linked]]})

    return find
