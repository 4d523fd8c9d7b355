"""Hard negatives for contrastive training, found with coordinate pruning in length buckets.

For each anchor vector, its positives are the rows of its own label with the largest inner products.
A hard negative of a positive is a row of another label whose inner product is a stated share of the
positive's: close enough to teach something, not so close that it is probably a positive itself.

Rows lie in buckets of similar length, and a bucket has a sorted list of values for each coordinate
of its unit vectors. A score that an anchor still needs is an angle that rows of the bucket must keep
to. This bounds their values in the anchor's focus coordinates, its largest ones. Only rows within
all of these ranges are scored, in whole numbers. What an anchor needs is first learned from a part
of the rows and rises with every bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesight.llm.graph import scratch_table
from duesight.llm.vectors import all_finite, matrix
from duesight.sources.sinks import Scratch

_BUCKET = 4096
_CHUNK = 256
_FOCUS = 3
#: The share of the rows that tells at first which scores an anchor needs is one in so many.
_FIRST = 32
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62
_FOUND = "anchor_id long, slot int, vec_id long, score long"


class Bucket:
    """Rows of similar length with a sorted list of each coordinate's values."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray):
        self.longest, self.shortest = lengths.max(), lengths.min()
        unit = rows / np.where(lengths > 0, lengths, 1)[:, None]
        self.unit = unit
        self.order = np.argsort(unit, axis=0)
        self.values = np.take_along_axis(unit, self.order, axis=0)

    def least_cosine(self, needed: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The smallest cosine with which a row can reach the ``needed`` scores of vectors of these lengths."""
        reach = lengths * np.where(needed > 0, self.longest, self.shortest)
        free = np.where(needed > 0, np.inf, -np.inf)
        return np.divide(needed, reach, out=free, where=reach > 0)

    def within(self, focus: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray | None:
        """Rows whose values in the ``focus`` coordinates lie in the ranges; None if a range leaves out little."""
        begin = [np.searchsorted(self.values[:, f], x, "left") for f, x in zip(focus, low)]
        end = [np.searchsorted(self.values[:, f], x, "right") for f, x in zip(focus, high)]
        tightest = int(np.argmin(np.subtract(end, begin)))
        if end[tightest] - begin[tightest] > len(self.unit) // 4:
            return None
        rows = self.order[begin[tightest] : end[tightest], focus[tightest]]
        values = self.unit[rows[:, None], focus]
        return rows[((values >= low) & (values <= high)).all(axis=1)]


def _best(k: int, lows: np.ndarray, highs: np.ndarray, anchor: np.ndarray, ids: np.ndarray, score: np.ndarray):
    """The k best scores within each band: arrays of band (anchor * bands + number), id and score, by band and rank."""
    bands = lows.shape[1]
    of_band, kept = [], []
    for band in range(bands):
        own = np.flatnonzero((score >= lows[anchor, band]) & (score <= highs[anchor, band]))
        of_band.append(anchor[own] * bands + band)
        kept.append(own)
    of_band, kept = np.concatenate(of_band), np.concatenate(kept)
    order = np.lexsort((ids[kept], -score[kept], of_band))
    of_band, kept = of_band[order], kept[order]
    top = np.arange(len(of_band)) - np.searchsorted(of_band, of_band) < k
    return of_band[top], ids[kept[top]], score[kept[top]]


def _search(k: int, same: bool):
    """Finds the k best rows of a block in each band of each anchor, of the anchor's label or of other labels."""

    def run(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "slot": [], "vec_id": [], "score": []}
        if asked.num_rows and rows.num_rows:
            anchors, stored = matrix(asked.column("x")), matrix(rows.column("x"))
            ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            lengths = np.sqrt((stored**2).sum(axis=1))
            order = np.argsort(-lengths, kind="stable")
            # Doubles hold the sums exactly up to 2^53; longer vectors are multiplied as whole numbers.
            exact = np.abs(anchors).max() * np.abs(stored).max() * stored.shape[1] < 2.0**53
            kind = np.float64 if exact else np.int64
            buckets = [(o, Bucket(stored[o], lengths[o]), stored[o].astype(kind)) for o in np.split(order, range(_BUCKET, len(order), _BUCKET))]
            asking = anchors.astype(kind)
            lows, highs = (matrix(asked.column(c), np.int64) for c in ("lows", "highs"))
            lows = np.where(lows <= highs, lows, _HIGHEST)
            anchor_ids, anchor_labels = asked.column("anchor_id").to_numpy(), asked.column("label").to_numpy()
            for a in range(0, len(anchors), _CHUNK):
                part = slice(a, a + _CHUNK)
                best = _chunk(k, same, anchors[part], asking[part], anchor_ids[part], anchor_labels[part], lows[part], highs[part], buckets, ids, labels)
                found["anchor_id"].append(anchor_ids[part][best[0] // lows.shape[1]])
                found["slot"].append(best[0] % lows.shape[1])
                found["vec_id"].append(best[1])
                found["score"].append(best[2])
        types = {"anchor_id": pa.int64(), "slot": pa.int32(), "vec_id": pa.int64(), "score": pa.int64()}
        return pa.table({c: pa.array(np.concatenate(v) if v else [], types[c]) for c, v in found.items()})

    return run


def _chunk(k, same, anchors, asking, anchor_ids, anchor_labels, lows, highs, buckets, ids, labels):
    """The best rows of all buckets for a few anchors; ``lows`` rise as better rows are found."""
    bands = lows.shape[1]
    lengths = np.sqrt((anchors**2).sum(axis=1))
    unit = anchors / np.where(lengths > 0, lengths, 1)[:, None]
    focus = np.argsort(-np.abs(unit), axis=1)[:, :_FOCUS]
    angle = np.arccos(np.clip(np.take_along_axis(unit, focus, axis=1), -1, 1))
    best = [np.zeros(0, np.int64)] * 3
    for order, bucket, stored in buckets:
        cosine = bucket.least_cosine(lows.min(axis=1), lengths) - 1e-9
        open_ = np.flatnonzero(cosine <= 1)
        # A row within an angle of the anchor is within it in every coordinate's angle, too.
        reach = np.arccos(np.clip(cosine, -1, 1))[:, None]
        low, high = np.cos(np.minimum(angle + reach, np.pi)) - 1e-9, np.cos(np.maximum(angle - reach, 0)) + 1e-9
        pairs, whole = [], []
        for i in open_:
            rows = bucket.within(focus[i], low[i], high[i])
            if rows is None:
                whole.append(i)
            else:
                pairs.append((np.full(len(rows), i), order[rows], stored[rows] @ asking[i]))
        if whole:
            score = asking[whole] @ stored.T
            i, j = np.nonzero(score >= lows[whole].min(axis=1)[:, None])
            pairs.append((np.array(whole)[i], order[j], score[i, j]))
        if not pairs:
            continue
        i, rows, score = (np.concatenate(x) for x in zip(*pairs))
        fits = ((labels[rows] == anchor_labels[i]) == same) & (ids[rows] != anchor_ids[i])
        i, rows, score = i[fits], rows[fits], score[fits].astype(np.int64)
        new = _best(k, lows, highs, i, ids[rows], score)
        of_band, some, score = (np.concatenate(x) for x in zip(best, new))
        ranked = np.lexsort((some, -score, of_band))
        of_band, some, score = of_band[ranked], some[ranked], score[ranked]
        place = np.arange(len(of_band)) - np.searchsorted(of_band, of_band)
        last = place == k - 1
        lows.reshape(-1)[of_band[last]] = np.maximum(lows.reshape(-1)[of_band[last]], score[last])
        best = [x[place < k] for x in (of_band, some, score)]
    return best


def _top(asked: DataFrame, rows: DataFrame, k: int, same: bool, row_blocks: int, anchor_blocks: int) -> DataFrame:
    """anchor_id, slot, vec_id, score and rank of the k best rows in each band of each anchor."""
    in_block = lambda key, n, salt: F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = rows.select("vec_id", "label", "x", in_block("vec_id", row_blocks, "row").alias("r"), each(anchor_blocks).alias("q"))
    asked = asked.select("anchor_id", "label", "x", "lows", "highs", in_block("anchor_id", anchor_blocks, "anchor").alias("q"), each(row_blocks).alias("r"))
    found = asked.groupBy("q", "r").cogroup(stored.groupBy("q", "r")).applyInArrow(_search(k, same), _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _search_all(asked: DataFrame, rows: DataFrame, k: int, same: bool, row_blocks: int, anchor_blocks: int) -> DataFrame:
    """As ``_top``; a part of the rows is searched first, whose k-th score is the least that counts among all."""
    part = rows.where(F.pmod(F.xxhash64("vec_id", F.lit("first")), F.lit(_FIRST)) == 0)
    reached = _top(asked, part, k, same, -(-row_blocks // _FIRST), anchor_blocks).where(F.col("rank") == k)
    reached = reached.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("reached"))
    lows = F.transform("lows", lambda low, slot: F.greatest(low, F.try_element_at("reached", slot)))
    asked = asked.join(reached, "anchor_id", "left").withColumn("lows", F.when(F.col("reached").isNull(), F.col("lows")).otherwise(lows))
    return _top(asked, rows, k, same, row_blocks, anchor_blocks)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256, block: int = 32768) -> DataFrame:
    """The hardest negatives for the nearest positives of every anchor.

    ``embeddings`` has vec_id (long), embedding and label; ``is_anchor`` tells which rows are anchors.
    Components are multiplied by ``scale`` and rounded down, so that scores, their inner products,
    are exact whole numbers. An anchor's positives are the ``positives`` best other rows of its label;
    the negatives of each are the ``negatives`` best rows of other labels with a score of ``low`` to
    ``high`` percent of the positive's. Ties go to the smaller vec_id; where there are fewer rows, all count.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows
    without vec_id or label, and vectors that are null, empty, or hold null or non-finite numbers take no
    part, nor do those whose length differs from most or whose scores could exceed 64 bits. Vectors of
    zeros do. If rows share a vec_id, one of them is the anchor and none its positive or negative.
    Other columns are ignored. An empty table gives an empty result.

    All rows are searched, in blocks of about ``block`` rows, each against blocks of half as many anchors.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & all_finite(F.col("vector")) & (F.size("vector") > 0))
    short = F.forall("vector", lambda c: F.abs(c.cast("double")) * scale * F.sqrt(F.size("vector")) < 2.0**31)
    rows = rows.where(short).withColumn("x", F.transform("vector", lambda c: F.floor(c.cast("double") * scale).cast("long"))).drop("vector")
    with Scratch(spark, "hard_negatives") as scratch:
        rows = scratch.table(rows)
        sizes = rows.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("anchors")).collect()  # one row per length of vectors
        usual = min(sizes, key=lambda s: (-s["rows"], s["size"]), default={"size": 0, "rows": 0, "anchors": 0})
        rows = rows.where(F.size("x") == usual["size"])
        row_blocks = max(1, -(-usual["rows"] // block), min(spark.sparkContext.defaultParallelism, usual["rows"] // 2048))
        blocks = (row_blocks, max(1, -(-usual["anchors"] // (block // 2))))

        band = lambda bound: F.array(F.lit(bound).cast("long"))
        anchors = rows.where("asks").groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "x")).alias("a")).select("anchor_id", "a.*")
        near = _search_all(anchors.withColumns({"lows": band(_LOWEST), "highs": band(_HIGHEST)}), rows, positives, True, *blocks)
        near = scratch.table(near.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))

        # One band of scores per positive, all of an anchor's in one search.
        scores = F.transform(F.sort_array(F.collect_list(F.struct("slot", "positive_score"))), lambda p: p["positive_score"])
        scores = near.groupBy("anchor_id").agg(scores.alias("scores"))
        filled = F.concat("scores", F.array_repeat(F.lit(None).cast("long"), F.lit(positives) - F.size("scores")))
        # The least whole number of at least low percent, the largest of at most high percent; an impossible band for a missing positive.
        share = lambda p, percent: p.cast("decimal(19,0)") * percent / 100
        lows = F.transform(filled, lambda p: F.coalesce(F.ceil(share(p, low)).cast("long"), F.lit(_HIGHEST)))
        highs = F.transform(filled, lambda p: F.coalesce(F.floor(share(p, high)).cast("long"), F.lit(_LOWEST)))
        far = _search_all(anchors.join(scores, "anchor_id").withColumns({"lows": lows, "highs": highs}), rows, negatives, False, *blocks)
        mined = far.join(near, ["anchor_id", "slot"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        return scratch_table(mined, "hard_negatives")
