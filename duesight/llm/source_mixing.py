"""Mixing document sources to target weights by entropy balancing.

Every document gets a rate, the expected number of copies, between 0 and 2. Among all rates that
give each source its target number of words, balancing takes those that stray least (in relative
entropy) from taking every document as a fair draw of 0 to 2 copies. These are exponentially
tilted: rate = 2 / (1 + exp(-tilt * length)), with one tilt per source. Newton's method finds the
tilts, each step an aggregation over how many documents of each length a source has. Last, rates
are rounded to whole copies so that the words of a source still come out near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesight.llm.graph import scratch_table

_MOST = 2


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float) -> DataFrame:
    """source, source_size and target: ``share`` of all words dealt to sources by weight.

    ``weights`` repeat over the sources in code-point order, null last. A target stops at twice the
    source's words; what it gives up goes to the others by weight, until none is above. So targets
    are weight * level or that limit, with the one level at which they add up to the whole.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(_MOST)
    by_fill = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    full = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(0, Window.unboundedFollowing)
    # With all earlier sources full, the others could rise to this level. It rises as long as that is true, then falls.
    level = (F.lit(share) * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(most).over(full), F.lit(0.0))) / F.sum("weight").over(rest)
    found = sources.withColumn("weight", weight).withColumn("level", level)
    target = F.least(most, F.max("level").over(Window.partitionBy()) * F.col("weight"))
    return found.select("source", "source_size", target.alias("target"))


def _rate(tilt: Column, length: Column) -> Column:
    return _MOST / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), tilt * length))))


def balance(lengths: DataFrame, targets: DataFrame, tolerance: float = 1e-6, steps: int = 60) -> DataFrame:
    """The tilt of every source.

    ``lengths`` has source, size, documents. Newton steps that leave the interval known to hold the
    answer are replaced by halving it, so that every source converges.
    """
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    state = targets.select("*", F.lit(0.0).alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), (F.col("target") >= F.col("source_size") * _MOST).alias("done"))
    mean = lengths.groupBy("source").agg((F.sum(F.col("size") * F.col("documents")) / F.sum("documents")).alias("mean"))
    state = state.join(mean, same(state, mean)).select(state["*"], F.greatest("mean", F.lit(1e-9)).alias("mean"))
    state = scratch_table(state, "mixing")
    for _ in range(steps):
        both = state.where(~F.col("done")).join(lengths, same(state, lengths)).select(state["*"], "size", "documents")
        length = F.col("size") / F.col("mean")
        rate, words = _rate(F.col("tilt"), length), F.col("size") * F.col("documents")
        sums = both.groupBy("source").agg(F.sum(words * rate).alias("got"), F.sum(words * length * rate * (1 - rate / _MOST)).alias("slope"))
        known = state.join(sums, same(state, sums), "left").select(state["*"], "got", "slope")
        low = F.when(F.col("got") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("got") > F.col("target"), F.col("tilt")).otherwise(F.col("high"))
        known = known.withColumns({"low": low, "high": high, "newton": F.col("tilt") + (F.col("target") - F.col("got")) / F.nullif("slope", F.lit(0.0))})
        near = F.abs(F.col("got") - F.col("target")) <= tolerance * F.col("target")
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        following = F.when(F.col("done") | near, F.col("tilt")).when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        state = scratch_table(known.select("source", "source_size", "target", following.alias("tilt"), "low", "high", (F.col("done") | F.coalesce(near, F.lit(True))).alias("done"), "mean"), "mixing")
        if not state.where("not done").limit(1).count():
            break
    return state


def plan_copies(sizes: DataFrame, weights: list[int], share: float) -> DataFrame:
    """How many copies documents of each source and size get.

    ``sizes`` has source, size and pick, a hash of the document. Returns source, size, source_size,
    target, copies and threshold: documents whose pick is at most the threshold get one copy more.
    """
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    lengths = scratch_table(sizes.groupBy("source", "size").agg(F.count("*").alias("documents")), "mixing")
    targets = scratch_table(source_targets(lengths.select("source", (F.col("size") * F.col("documents")).alias("size")), weights, share), "mixing")
    tilts = balance(lengths, targets)
    cells = lengths.join(tilts, same(lengths, tilts)).select(lengths["*"], "source_size", "target", "tilt", "mean")
    full = F.col("target") >= F.col("source_size") * _MOST
    expected = F.when(full, F.col("documents") * float(_MOST)).otherwise(F.col("documents") * _rate(F.col("tilt"), F.col("size") / F.col("mean")))

    # Running totals from the longest documents on keep the rounding of neighbours in balance.
    down = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    total = F.floor(F.sum("expected").over(down) + 0.5)
    before = F.floor(F.sum("expected").over(down) - F.col("expected") + 0.5)
    most = F.col("documents") * _MOST
    cells = cells.withColumn("expected", expected).withColumn("taken", F.least(most, F.greatest(F.lit(0), total - before)))
    # What is still missing or too much is settled with the shortest documents, in steps of their small size.
    off = F.col("target") - F.sum(F.col("taken") * F.col("size")).over(Window.partitionBy("source"))
    cells = cells.withColumn("off", off).withColumn("room", F.when(F.col("off") > 0, most - F.col("taken")).otherwise(F.col("taken")))
    up = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.abs("off") - F.coalesce(F.sum(F.col("room") * F.col("size")).over(up), F.lit(0))
    change = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.col("room"), F.floor(left / F.greatest("size", F.lit(1)) + 0.5)))).otherwise(0)
    cells = cells.withColumn("taken", (F.col("taken") + F.signum("off") * change).cast("long"))
    cells = cells.withColumn("copies", F.expr("taken div documents")).withColumn("extra", F.col("taken") - F.col("copies") * F.col("documents"))
    cells = scratch_table(cells.select("source", "size", "source_size", "target", "copies", "extra"), "mixing")

    # The threshold is the pick of the last document that gets one more, counted in slices of each cell.
    slices = sizes.withColumn("slice", F.shiftrightunsigned("pick", 40))
    some = cells.where("extra > 0").select("source", "size", "extra")
    on = lambda a, b: same(a, b) & (a["size"] == b["size"])
    counts = slices.groupBy("source", "size", "slice").agg(F.count("*").alias("documents"))
    earlier = F.coalesce(F.sum("documents").over(Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.withColumn("earlier", earlier)
    last = counts.join(some, on(counts, some)).where("earlier < extra and extra <= earlier + documents").select(counts["source"].alias("in_source"), counts["size"].alias("in_size"), F.col("slice").alias("in_slice"), (F.col("extra") - F.col("earlier")).alias("place"))
    at = F.col("source").eqNullSafe(F.col("in_source")) & (F.col("size") == F.col("in_size")) & (F.col("slice") == F.col("in_slice"))
    ranked = slices.join(last, at).select("source", "size", "pick", "place")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("source", "size").orderBy("pick"))).where("rank = place")
    thresholds = ranked.select("source", "size", F.col("pick").alias("threshold"))
    return scratch_table(cells.join(thresholds, on(cells, thresholds), "left").select(cells["*"], "threshold").drop("extra"), "mixing")


def _pick(key: Column) -> Column:
    """A number from 0 to 2^48 - 1 that depends on the document alone."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit("mixing")), 16)


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    joined = rows.join(plan, rows["source"].eqNullSafe(plan["source"]) & (rows["size"] == plan["size"]))
    return joined.select(rows["*"], "source_size", "target", (F.col("copies") + F.coalesce(F.col("pick") <= F.col("threshold"), F.lit(False)).cast("int")).alias("copies"))


def mix_documents(documents: DataFrame, weights: list[int], share: float) -> DataFrame:
    """How often the mix takes each document (doc_id, source, text).

    Returns doc_id, size (words), source_size, target (words of its source), copies and taken
    (copies * size), one row per input row. Null texts have size 0; null is a source of its own;
    rows that are equal get the same number of copies. Other columns are ignored.
    """
    sizes = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), _pick(F.col("doc_id")).alias("pick"))
    sizes = scratch_table(sizes, "mixing")
    mixed = _with_copies(sizes, plan_copies(sizes.drop("doc_id"), weights, share))
    return mixed.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(documents: DataFrame, weights: list[int], share: float) -> DataFrame:
    """The documents themselves, each as often as the mix takes it: not at all, once or twice."""
    columns = documents.columns
    rows = documents.select(F.struct(*columns).alias("row"), "source", word_count(F.col("text")).alias("size"), _pick(F.col("doc_id")).alias("pick"))
    sizes = scratch_table(rows.select("source", "size", "pick"), "mixing")
    mixed = _with_copies(rows, plan_copies(sizes, weights, share)).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
