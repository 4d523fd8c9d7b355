"""Nearest neighbours by inner product with multi-index hashing.

Vectors get binary codes of 64 bits: a projection and rotation, learned so that signs lose little,
and the signs. Codes are cut into eight substrings with an index each. If two codes differ in at most
r bits, then in at least one substring they differ in at most r / 8 (pigeonhole). So looking up all
substrings that are that close finds every code within r; these are ranked by their true vectors.

An extra coordinate gives vectors the same length, so that the largest inner product is also the
smallest angle, which codes measure. The more length it has to add, the less angles differ, so
vectors are split into bands of similar length, and each band is searched by itself. Where fewer than
k codes lie within the radius, it is widened until there are enough or the band is exhausted.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesight.llm.vectors import is_usable, matrix, sample_matrix

_BITS, _PARTS = 64, 8
#: The longest vectors of a band are this many times as long as its shortest.
_BAND = 1.1
_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


def _band_of(lengths: np.ndarray) -> np.ndarray:
    """Whole powers lie in the middle of a band, so that vectors of length 1 share one."""
    return np.round(np.log(np.clip(lengths, 1e-150, 1e150)) / math.log(_BAND)).astype(int)


class Coder(NamedTuple):
    """What codes are made with: the middle of the vectors, and the projection whose signs are the bits."""

    middle: np.ndarray
    turn: np.ndarray

    def codes(self, level: np.ndarray) -> np.ndarray:
        """One row of eight bytes per vector of length 1."""
        return np.packbits((level - self.middle) @ self.turn > 0, axis=1)


def levelled(rows: np.ndarray) -> np.ndarray:
    """Vectors of one band, over the length of the longest, with the coordinate that brings each to length 1."""
    rows = rows / np.linalg.norm(rows, axis=1).max()
    return np.column_stack([rows, np.sqrt(np.maximum(1 - (rows**2).sum(1), 0))])


def learn(level: np.ndarray, rounds: int = 30) -> Coder:
    """Principal directions, then the rotation whose signs lie closest to the projected sample."""
    middle = level.mean(0)
    _, directions = np.linalg.eigh((level - middle).T @ (level - middle))
    directions = directions[:, ::-1][:, :_BITS]
    directions = np.pad(directions, ((0, 0), (0, _BITS - directions.shape[1])))
    projected = (level - middle) @ directions
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(_BITS, _BITS)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(projected.T @ np.sign(projected @ turn))
        turn = left @ right
    return Coder(middle, directions @ turn)


class Index:
    """Codes of a block of vectors, listed by the value of each substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes.view(np.uint64)[:, 0]
        self.rows = [np.argsort(codes[:, p], kind="stable") for p in range(_PARTS)]
        self.begin = [np.searchsorted(codes[r, p], np.arange(257)) for p, r in enumerate(self.rows)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes that differ in at most ``radius`` bits."""
        seen = np.zeros(len(self.codes), bool)
        for p in range(_PARTS):
            for value in np.flatnonzero(_NEAR[code[p]] <= radius // _PARTS):
                seen[self.rows[p][self.begin[p][value] : self.begin[p][value + 1]]] = True
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.codes[rows] ^ code.view(np.uint64)[0]) <= radius]


def _search(coder: Coder, k: int, radius: int):
    """Finds the best rows of each band of a block."""

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            asked, query_ids = matrix(queries.column("vector")), queries.column("vec_id").to_numpy()
            directions = asked / np.linalg.norm(asked, axis=1)[:, None]
            codes = coder.codes(np.column_stack([directions, np.zeros(len(asked))]))
            whole, bands = matrix(rows.column("vector")), rows.column("band").to_numpy()
            for band in np.unique(bands):
                ids, stored = rows.column("vec_id").to_numpy()[bands == band], whole[bands == band]
                level = levelled(stored)
                index, rough = Index(coder.codes(level)), level[:, :-1].astype(np.float32)
                for query, direction, code, own in zip(asked, directions, codes, query_ids):
                    for reach in range(radius, _BITS + _PARTS, _PARTS):
                        near = index.within(code, reach)
                        near = near[ids[near] != own]
                        if len(near) >= k:
                            break
                    if len(near) > 4 * k:  # single precision is enough to leave out what is far behind
                        score = rough[near] @ direction.astype(np.float32)
                        least = np.partition(score, len(score) - k)[len(score) - k]
                        near = near[score >= least - 1e-4]
                    score = stored[near] @ query
                    best = np.lexsort((ids[near], -score))[:k]
                    found["query_id"].append(np.full(len(best), own))
                    found["vec_id"].append(ids[near[best]])
                    found["score"].append(score[best])
        types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({c: pa.array(np.concatenate(v) if v else [], types[c]) for c, v in found.items()})

    return run


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 20, radius: int = 30, sample: int = 10000, block: int = 16384) -> DataFrame:
    """The ``k`` nearest other vectors found for each query.

    ``embeddings`` has vec_id (long) and embedding; ``is_query`` tells which rows are queries. Codes
    are learned from at most about ``sample`` vectors; all are indexed, in blocks of about ``block``,
    and every block of queries meets every block of vectors. A larger ``radius`` finds more.

    Returns query_id, rank (from 1), vec_id and score (inner product in double precision), ties to
    the smaller vec_id. Vectors that are null, empty, zero or hold null or non-finite numbers take no
    part, nor do those whose length differs from most. If rows share a vec_id, one of them asks and
    the others are not its neighbours. Other columns are ignored.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    vectors = vectors.where(is_usable(F.col("vector")) & F.col("vec_id").isNotNull())
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    band = F.round(F.log(F.greatest(F.lit(1e-150), F.least(F.lit(1e150), norm))) / math.log(_BAND)).cast("int")
    vectors = vectors.withColumn("band", band)
    bands = vectors.groupBy(F.size("vector").alias("size"), "band").agg(F.count("*").alias("rows"), F.sum(F.col("asks").cast("long")).alias("asking")).collect()
    if not bands:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = Counter()
    for b in bands:
        sizes[b["size"]] += b["rows"]
    usual = min(sizes, key=lambda size: (-sizes[size], size))
    vectors = vectors.where(F.size("vector") == usual)
    bands = sorted((b for b in bands if b["size"] == usual), key=lambda b: b["band"])

    # Bands are laid end to end and cut into blocks; a band's rows go by hash to the blocks that it spans.
    first, count, laid = F.lit(0), F.lit(1), 0
    for b in bands:
        here, begin = F.col("band") == b["band"], laid // block
        laid += b["rows"]
        first, count = F.when(here, begin).otherwise(first), F.when(here, (laid - 1) // block + 1 - begin).otherwise(count)
    blocks = (laid - 1) // block + 1
    drawn = sample_matrix(vectors, "vec_id", sample)
    drawn_bands = _band_of(np.linalg.norm(drawn, axis=1))
    coder = learn(np.concatenate([levelled(drawn[drawn_bands == x]) for x in np.unique(drawn_bands)]))

    query_blocks = max(1, -(-sum(b["asking"] for b in bands) // (block // 8)))
    in_block = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = vectors.select("vec_id", "vector", "band", (first + in_block(count, "row")).alias("r"), each(query_blocks).alias("q"))
    queries = vectors.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = queries.select("vec_id", "vector", in_block(F.lit(query_blocks), "query").alias("q"), each(blocks).alias("r"))
    found = queries.groupBy("q", "r").cogroup(rows.groupBy("q", "r")).applyInArrow(_search(coder, k, radius), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
