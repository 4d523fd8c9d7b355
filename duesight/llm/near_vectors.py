"""Vectors that are nearly the same, by an epsilon grid order join.

For unit vectors a cosine of at least c means a distance of at most eps = sqrt(2 - 2c). Vectors are
sorted by their cell in a grid of width eps over the leading principal directions and cut into
intervals. Two intervals are joined only if the boxes around them are within eps; the join halves
them again and again, skips halves that are provably too far apart, and compares the rest in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.llm.graph import connected_components, scratch_table
from duesight.llm.vectors import is_usable, matrix, sample_matrix

_LEAF = 256
_BLOCK_SCHEMA = "block long, part string, low array<double>, high array<double>, nodes binary, copies binary, units binary"


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows**2).sum(1))[:, None]


def _pack(directions: np.ndarray, size: int):
    """Consecutive rows of a sorted partition as blocks of at most ``size`` rows of one part."""

    def run(batches):
        number, part, held = TaskContext.get().partitionId() << 33, None, []

        def block():
            nodes, copies, units = (np.concatenate(x) for x in zip(*held))
            place = units @ directions
            return pa.RecordBatch.from_pylist([{"block": number, "part": part, "low": place.min(0).tolist(), "high": place.max(0).tolist(), "nodes": nodes.tobytes(), "copies": copies.tobytes(), "units": units.tobytes()}])

        for batch in batches:
            parts = np.array(batch.column("part").to_pylist())
            nodes, copies = (batch.column(c).to_numpy() for c in ("node", "copies"))
            edges = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]]))
            for a, b in zip(edges, np.append(edges[1:], len(parts))):
                units = _unit(matrix(batch.column("vector").slice(a, b - a)))
                while a < b:
                    free = size - sum(len(x[0]) for x in held)
                    if held and (parts[a] != part or free <= 0):
                        yield block()
                        number, held = number + 1, []
                        continue
                    part, taken = str(parts[a]), min(free if held else size, b - a)
                    held.append((nodes[a : a + taken], copies[a : a + taken], units[:taken]))
                    a, units = a + taken, units[taken:]
        if held:
            yield block()

    return run


def join_intervals(a: np.ndarray, b: np.ndarray, places: tuple[np.ndarray, np.ndarray], least: float, first: tuple[int, int] = (0, 0)):
    """Linked row pairs of two sorted sequences of unit vectors, as arrays of row numbers."""
    eps = np.sqrt(2 - 2 * least) + 1e-6
    pa_, pb = places
    gap = np.maximum(0, np.maximum(pa_.min(0) - pb.max(0), pb.min(0) - pa_.max(0)))
    if (gap**2).sum() > eps**2:
        return
    if max(len(a), len(b)) <= _LEAF:
        i, j = np.nonzero(a @ b.T >= least)
        yield i + first[0], j + first[1]
        return
    halves = lambda n: [(0, n // 2), (n // 2, n)] if n > _LEAF else [(0, n)]
    for s, e in halves(len(a)):
        for t, f in halves(len(b)):
            yield from join_intervals(a[s:e], b[t:f], (pa_[s:e], pb[t:f]), least, (first[0] + s, first[1] + t))


def _lowest(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each of ``count`` rows by links i - j."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[i], root[j])
        after = root.copy()
        np.minimum.at(after, i, low)
        np.minimum.at(after, j, low)
        after = np.minimum(after, after[after])
        if (after == root).all():
            return root
        root = after


def _join_blocks(directions: np.ndarray, least: float):
    def run(batches):
        for batch in batches:
            for pair in range(batch.num_rows):
                value = lambda c, kind: np.frombuffer(batch.column(c)[pair].as_buffer(), kind)
                nodes, copies, units = zip(*[(value(f"{x}_nodes", np.int64), value(f"{x}_copies", np.int64), value(f"{x}_units", np.float64)) for x in "ab"])
                units = [u.reshape(len(n), -1) for u, n in zip(units, nodes)]
                same = batch.column("a")[pair].as_py() == batch.column("b")[pair].as_py()
                size, shift = len(nodes[0]) + (0 if same else len(nodes[1])), 0 if same else len(nodes[0])
                links, some_i, some_j = np.zeros(size, np.int64), [], []
                for i, j in join_intervals(*units, tuple(u @ directions for u in units), least):
                    if same:
                        i, j = i[i < j], j[i < j]
                    np.add.at(links, i, copies[1][j])
                    np.add.at(links, j + shift, copies[0][i])
                    # Of many links between few rows only as many are kept as connect them.
                    if len(i):
                        rows, both = np.unique(np.concatenate([i, j + shift]), return_inverse=True)
                        root = _lowest(len(rows), both[: len(i)], both[len(i) :])
                        some_i.append(rows), some_j.append(rows[root])
                if some_i:
                    root = _lowest(size, np.concatenate(some_i), np.concatenate(some_j))
                    names = nodes[0] if same else np.concatenate(nodes)
                    linked = np.flatnonzero(links)
                    yield pa.RecordBatch.from_pydict({"node": names[linked], "links": links[linked], "root": names[root[linked]]})

    return run


def near_vectors(embeddings: DataFrame, least: float = 0.93, sample: int = 10000, leading: int = 6, block: int = 1024) -> DataFrame:
    """Links and components of vectors with the same label and a cosine of at least ``least``.

    ``embeddings`` has vec_id (long), embedding and label. The grid's directions are learned from at
    most about ``sample`` vectors, which affects speed only. Equal vectors of a label are compared as one.

    Returns one row per input row: vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id that links reach) and kept (whether that is its own). Rows without a label or
    vec_id, and vectors that are null, empty, zero or hold null or non-finite numbers link with
    nothing; vectors of different length don't link. Other columns are ignored.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), F.concat_ws("/", F.size("embedding"), F.col("label").cast("string")).alias("part"), (is_usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).alias("usable"))
    key = [F.xxhash64("vector").alias("hash1"), F.xxhash64(F.reverse("vector")).alias("hash2")]
    named = scratch_table(rows.select("vec_id", "part", "usable", *key), "near_vectors")
    usable = rows.where("usable").select("vec_id", "part", "vector", *key)
    nodes = usable.groupBy("part", "hash1", "hash2").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.min("vector").alias("vector"))
    nodes = scratch_table(nodes, "near_vectors")

    lengths = [r[0] for r in nodes.select(F.size("vector").alias("n")).distinct().collect()]  # one row per length of vectors
    results = []
    for length in lengths:
        own = nodes.where(F.size("vector") == length)
        learned = _unit(sample_matrix(own, "node", sample))
        spread = np.cov(learned, rowvar=False).reshape(length, length) if len(learned) > 1 else np.eye(length)
        directions = np.linalg.eigh(spread)[1][:, ::-1][:, :leading]
        results.append(_links(own, directions, least, block))
    none = nodes.sparkSession.createDataFrame([], "node long, links long, root long")
    links = none
    for found in results:
        links = links.union(found)
    links = scratch_table(links, "near_vectors")

    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b"))).select("node", "component")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    of_node = nodes.select("part", "hash1", "hash2", "node", "copies").join(counts, "node", "left").join(components, "node", "left")
    of_node = of_node.select("part", "hash1", "hash2", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "node").alias("component"), F.lit(True).alias("usable"))
    joined = named.join(of_node, ["part", "hash1", "hash2", "usable"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def _links(nodes: DataFrame, directions: np.ndarray, least: float, block: int) -> DataFrame:
    """node, links to copies of others, and a node that these connect it with; several rows per node."""
    eps = float(np.sqrt(2 - 2 * least))

    def cells(vector: pa.Array) -> pa.Array:
        place = np.floor(_unit(matrix(vector)) @ directions / eps).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(place) + 1) * place.shape[1], pa.int32()), pa.array(place.reshape(-1)))

    ordered = nodes.select("part", "node", "copies", "vector", F.arrow_udf(cells, "array<int>").asNondeterministic()("vector").alias("cell"))
    ordered = ordered.repartitionByRange("part", "cell").sortWithinPartitions("part", "cell", "node")
    blocks = scratch_table(ordered.drop("cell").mapInArrow(_pack(directions, block), _BLOCK_SCHEMA), "near_vectors")

    # Intervals meet on the cells that they cover along the first direction.
    boxes = blocks.select("block", "part", "low", "high")
    cover = lambda more: F.explode(F.sequence(F.floor(F.col("low")[0] / eps) - more, F.floor(F.col("high")[0] / eps) + more))
    a = boxes.select(F.col("block").alias("a"), "part", F.col("low").alias("a_low"), F.col("high").alias("a_high"), cover(0).alias("cell"))
    b = boxes.select(F.col("block").alias("b"), "part", F.col("low").alias("b_low"), F.col("high").alias("b_high"), cover(1).alias("cell"))
    gap = lambda low, high: F.zip_with(low, high, lambda x, y: F.greatest(x - y, F.lit(0.0)))
    apart = F.aggregate(F.zip_with(gap("a_low", "b_high"), gap("b_low", "a_high"), lambda x, y: x + y), F.lit(0.0), lambda t, x: t + x * x)
    pairs = a.join(b, ["part", "cell"]).where((F.col("a") <= F.col("b")) & (apart <= (eps + 1e-6) ** 2)).select("a", "b").distinct()
    for x in "ab":
        pairs = pairs.join(blocks.select(F.col("block").alias(x), *[F.col(c).alias(f"{x}_{c}") for c in ("nodes", "copies", "units")]), x)
    return pairs.mapInArrow(_join_blocks(directions, least), "node long, links long, root long")
