"""Documents whose word sequences are nearly the same, by a grouped prefix join.

A document is the set of its runs of ``width`` words (shingles). Two sets are linked when their
overlap is at least ``percent`` of their union. All sets are put in one fixed order, shingles that
are rare in the corpus first; then two linked sets must share a shingle among their first few, the
prefix. The join works in these steps:

1. Equal sets become one; sets of the same size with the same prefix become a group.
2. Groups that share a prefix shingle are candidates. First every group is tried against a single
   partner, which already connects most families of near copies.
3. Only where sets of different components still share a prefix shingle, all of them are paired,
   filtered by size, by the parity of their shingles in 256 buckets (each bucket that is odd in one
   set and even in the other holds a shingle that they don't share) and by how many shingles they
   have in each of 64 buckets, and verified.

So families of copies cost about as much as their rows, not the square of them, while every link
between components is still tried.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.llm.graph import connected_components, scratch_table
from duesight.llm.word_blocks import NOT_SPACE, Block, mix, text_blocks, words
from duesight.sources.sinks import Scratch

_SPREAD = 64
#: Parities are kept as this many 64-bit numbers.
_PARITY_WORDS = 4
_ORDER_BITS = 22
#: Shingle hashes keep this many bits, so that a row number fits beside them while sorting.
_HASH_BITS = np.uint64(52)


def shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a block's rows: the row of each, and its hash; by row, then hash.

    A row of fewer words than ``width`` has its whole sequence as its one shingle.
    """
    w = words(block, NOT_SPACE)
    counts = np.bincount(w.row, minlength=block.last - block.first)
    padded = np.concatenate([w.hash, np.zeros(width - 1, np.uint64)])
    rows = np.concatenate([w.row, np.full(width - 1, -1)])
    size = len(w.row)
    total = np.zeros(size, np.uint64)
    for k in range(width):
        total = mix(total + np.where(rows[k : k + size] == w.row, padded[k : k + size], np.uint64(k)))
    first = np.concatenate([[True], w.row[1:] != w.row[:-1]]) if size else np.zeros(0, bool)
    whole = (rows[width - 1 : width - 1 + size] == w.row) | (first & (counts[w.row] < width))
    keys = np.unique((w.row[whole].astype(np.uint64) << _HASH_BITS) | (total[whole] >> (np.uint64(64) - _HASH_BITS)))
    return (keys >> _HASH_BITS).astype(np.int64), keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1))


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << _ORDER_BITS) - 1)).astype(np.int64)


def _levels(counts: np.ndarray) -> np.ndarray:
    """Counts as single bytes that keep their order: exact below 64, then five steps for each doubling."""
    return np.minimum(np.where(counts < 64, counts, 64 + 5 * np.log2(np.maximum(counts, 64) / 64)), 255).astype(np.uint8)


def shingle_levels(texts: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each of 2^22 slots are, over all rows: a table of 4 MB, whatever the input.

    Levels only order the shingles, so that shared slots and levels cost time but never a link. Tasks
    turn counts into levels, as the table passes through the driver to every executor.
    """
    parts, per_part = 64, (1 << _ORDER_BITS) // 64

    def count(batches):
        total = np.zeros(1 << _ORDER_BITS, np.int32)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                total += np.bincount(_slot(shingles(block, width)[1]), minlength=len(total)).astype(np.int32)
        for part in range(parts):
            own = total[part * per_part : (part + 1) * per_part]
            if own.any():
                own = own.astype(np.uint16) if own.max() < 65536 else own
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "wide": [own.dtype != np.uint16], "counts": pa.array([own.tobytes()], pa.binary())})

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(per_part, np.int64)
        for batch in batches:
            for wide, counts in zip(batch.column("wide").to_pylist(), batch.column("counts")):
                total += np.frombuffer(counts.as_buffer(), np.int32 if wide else np.uint16)
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "levels": pa.array([_levels(total).tobytes()], pa.binary())})

    counted = texts.mapInArrow(count, "part int, wide boolean, counts binary")
    levels = np.zeros((parts, per_part), np.uint8)
    for r in counted.groupBy("part").applyInArrow(add, "part int, levels binary").toLocalIterator():
        levels[r["part"]] = np.frombuffer(r["levels"], np.uint8)
    return levels.reshape(-1)


def prefix_length(size: np.ndarray, percent: int) -> np.ndarray:
    """How many first shingles must hold one of any linked set: all but the least overlap, plus one."""
    return size - -(-size * percent // 100) + 1


def _lists(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values))


def _set_sums(hashes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Two sums over each row's shingles, whatever their order; 0 for rows without any."""
    both = np.zeros((len(hashes) + 1, 2), np.uint64)
    both[:-1, 0], both[:-1, 1] = mix(hashes + np.uint64(1)), mix(hashes * np.uint64(3) + np.uint64(7))
    start = np.concatenate([[0], np.cumsum(size)])[:-1].astype(np.int64)
    return np.where((size > 0)[:, None], np.add.reduceat(both, start, axis=0), np.uint64(0))


def set_summary(text: Column, levels: np.ndarray, width: int, percent: int, spark) -> Column:
    """For each text: the size of its set, two 64-bit sums that tell sets apart, its prefix, how many shingles fall in each of 64 buckets, and whether those in each of 256 are odd in number."""
    order = spark.sparkContext.broadcast(levels)

    def summarise(column: pa.Array) -> pa.Array:
        sizes, lengths, prefixes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        sums, spreads, parities = [np.zeros((0, 2), np.uint64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for block in text_blocks(column):
            row, hashes = shingles(block, width)
            size = np.bincount(row, minlength=block.last - block.first)
            start = np.concatenate([[0], np.cumsum(size)])
            sums.append(_set_sums(hashes, size))
            # Rarest first, ties by hash: the hash is already ascending within a row.
            rank = np.argsort((row.astype(np.int64) << 8) | order.value[_slot(hashes)], kind="stable")
            length = np.where(size > 0, prefix_length(size, percent), 0)
            place = np.arange(len(hashes)) - start[row]
            prefixes.append(hashes[rank[place < length[row]]])
            buckets = _SPREAD * _PARITY_WORDS
            held = np.bincount(row * buckets + (hashes % np.uint64(buckets)).astype(np.int64), minlength=len(size) * buckets)
            spreads.append(held.reshape(-1, _PARITY_WORDS, _SPREAD).sum(axis=1, dtype=np.int32).reshape(-1))
            parities.append(np.packbits((held & 1).astype(bool)).view(np.int64))
            sizes.append(size)
            lengths.append(length)
        first, second = (np.ascontiguousarray(x) for x in np.concatenate(sums).view(np.int64).T)
        prefix = _lists(np.concatenate(lengths), np.concatenate(prefixes).view(np.int64))
        spread = _lists(np.full(len(column), _SPREAD), np.concatenate(spreads))
        parity = _lists(np.full(len(column), _PARITY_WORDS), np.concatenate(parities))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(first), pa.array(second), prefix, spread, parity], ["size", "sum1", "sum2", "prefix", "spread", "parity"])

    return F.arrow_udf(summarise, "size long, sum1 long, sum2 long, prefix array<long>, spread array<int>, parity array<long>").asNondeterministic()(text)


def _wanted_slots(keys: DataFrame, slots: int) -> np.ndarray:
    """A bitmap of ``slots`` bits with those set that hashes of the column ``key`` fall on."""
    place = F.pmod(F.xxhash64("key"), F.lit(slots)) + 1
    bits = keys.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    wanted = np.zeros((slots // 32768, 4096), np.uint8)
    for r in bits.toLocalIterator():
        wanted[r["part"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return wanted.reshape(-1)


def _whole_sets(texts: DataFrame, nodes: DataFrame, width: int, scratch: Scratch, slots: int = 1 << 24) -> DataFrame:
    """node and the hashes of its whole set, for the wanted ``nodes``.

    The texts are not shuffled: a bitmap of fixed size over hashes of the wanted ids goes to every
    task, and the few other documents that it lets pass are dropped by the join that follows.
    """
    known = texts.sparkSession.sparkContext.broadcast(_wanted_slots(nodes.select(F.col("node.doc_id").alias("key")), slots))

    def whole(places: pa.Array, column: pa.Array) -> pa.Array:
        at = places.fill_null(0).to_numpy(zero_copy_only=False)
        hit = ((known.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool)
        sizes, hashes, sums = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for block in text_blocks(column.filter(pa.array(hit))):
            row, own = shingles(block, width)
            sizes.append(np.bincount(row, minlength=block.last - block.first))
            hashes.append(own)
            sums.append(_set_sums(own, sizes[-1])[:, 0])
        length, sum1 = np.zeros(len(column), np.int64), np.zeros(len(column), np.uint64)
        length[hit], sum1[hit] = np.concatenate(sizes), np.concatenate(sums)
        return pa.StructArray.from_arrays([pa.array(sum1.view(np.int64)), _lists(length, np.concatenate(hashes).view(np.int64))], ["sum1", "members"])

    found = F.arrow_udf(whole, "sum1 long, members array<long>").asNondeterministic()
    sets = texts.select("doc_id", found(F.pmod(F.xxhash64("doc_id"), F.lit(slots)), "text").alias("set")).where(F.size("set.members") > 0)
    sets = sets.select(F.struct("doc_id", "set.sum1").alias("node"), "set.members")
    return scratch.table(sets.join(nodes, "node", "left_semi").dropDuplicates(["node"]))


def _linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int, scratch: Scratch) -> DataFrame:
    """Document ids (a, b) of the pairs of nodes whose whole sets are linked.

    Pairs that the spread over buckets rules out go first: two sets share no more shingles in a
    bucket than the smaller of their counts there.
    """
    a, b = (nodes.select(F.col("node").alias(x), F.col("size").alias(f"{x}_size"), F.col("spread").alias(f"{x}_spread")) for x in "ab")
    most = F.aggregate(F.zip_with("a_spread", "b_spread", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    likely = pairs.join(a, "a").join(b, "b").where(most * 100 >= (F.col("a_size") + F.col("b_size") - most) * percent)
    likely = scratch.table(likely.select("a", "b"))
    sets = _whole_sets(texts, likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct(), width, scratch)
    a, b = (sets.select(F.col("node").alias(x), F.col("members").alias(f"{x}_set")) for x in "ab")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    linked = likely.join(a, "a").join(b, "b").where(shared * 100 >= union * percent)
    found = scratch.table(linked.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")))
    scratch.drop(likely, sets)
    return found


def _may_link(percent: int) -> Column:
    """Whether sides a and b, each one set or several, differ in few enough buckets for a link.

    ``all`` has the buckets that are odd in every set of a side, ``any`` those odd in at least one.
    """
    apart = [f"bit_count((a_all[{i}] & ~b_any[{i}]) | (b_all[{i}] & ~a_any[{i}]))" for i in range(_PARITY_WORDS)]
    return F.expr(f"({' + '.join(apart)}) * {100 + percent} <= (a_size + b_size) * {100 - percent}")


def near_text_components(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Connected components of documents (doc_id: long, text) whose shingle sets are linked.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links reach; one row per
    input row. Words are runs of characters other than white space, with A-Z lower-cased. A text
    that is null or without words has no shingles and no links. Rows that share a doc_id count as
    one document that has the links of all of them. A row without doc_id links with nothing and
    has a null component. Other columns are ignored. The result is a stored table; all other
    intermediate tables are removed.
    """
    with Scratch(documents.sparkSession, "near_text") as scratch:
        return scratch_table(_components(documents, width, percent, scratch), "near_text")


def _components(documents: DataFrame, width: int, percent: int, scratch: Scratch) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels = shingle_levels(texts.select("text"), width)
    summary = texts.select("doc_id", set_summary(F.col("text"), levels, width, percent, spark).alias("s")).select("doc_id", "s.*")
    summary = scratch.table(summary)

    # One node per distinct set, named by its smallest document; nodes of one size and prefix form a group.
    key = ["size", "sum1", "sum2"]
    first = summary.where("size > 0 and doc_id is not null").groupBy(*key).agg(F.min(F.struct("doc_id", "prefix", "spread", "parity")).alias("first"))
    nodes = first.select(F.struct("first.doc_id", "sum1").alias("node"), *key, "first.prefix", "first.spread", "first.parity", F.xxhash64("first.prefix").alias("prefix_key"))
    nodes = scratch.table(nodes)
    named = summary.select("doc_id", F.col("size").alias("n_shingles"), *key).join(nodes.select(*key, F.col("node.doc_id").alias("first_id")), key, "left")
    named = scratch.table(named.select("doc_id", "n_shingles", "first_id"))
    scratch.drop(summary)
    groups = nodes.groupBy("size", "prefix_key").agg(F.min(F.struct("node", "prefix")).alias("first"))
    groups = groups.select("size", "prefix_key", F.col("first.node").alias("group"), F.col("first.prefix").alias("prefix"))
    members = nodes.select("node", "size", "parity", "prefix_key").join(groups.drop("prefix"), ["size", "prefix_key"]).select("node", "size", "parity", "group")
    members = scratch.table(members)

    # Prefix shingles that several groups share; the smallest of these is the hub that the others are tried against.
    postings = groups.select("group", "size", F.explode("prefix").alias("shingle"))
    hubs = postings.groupBy("shingle").agg(F.min(F.struct("group", "size")).alias("hub"), F.max("group").alias("last")).where("hub.group < last").drop("last")
    postings = scratch.table(postings.join(hubs, "shingle"))
    fits = lambda x, y: F.least(x, y) * 100 >= F.greatest(x, y) * percent
    to_hub = postings.where((F.col("group") > F.col("hub.group")) & fits(F.col("size"), F.col("hub.size")))
    to_hub = to_hub.groupBy(F.col("group").alias("a")).agg(F.min("hub.group").alias("b"))
    to_leader = members.where("node > group").select(F.col("node").alias("a"), F.col("group").alias("b"))
    links = _linked(to_hub.union(to_leader), nodes, texts, width, percent, scratch)

    # Where different components still share a prefix shingle or a group, all their members are tried.
    reached = connected_components(links)
    members = members.join(reached.select(F.col("node").alias("doc_id"), "component"), F.col("node.doc_id") == F.col("doc_id"), "left")
    ungrouped, members = members, scratch.table(members.select("node", "size", "parity", "group", F.coalesce("component", "node.doc_id").alias("component")))
    scratch.drop(ungrouped)
    every, some = (F.array(*[F.expr(f"{f}(parity[{i}])") for i in range(_PARITY_WORDS)]) for f in ("bit_and", "bit_or"))
    parts = members.groupBy("group", "size", "component").agg(every.alias("all"), some.alias("any"))
    lists = postings.select("shingle", "group").join(parts, "group")
    mixed = lists.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    lists = scratch.table(lists.join(mixed, "shingle"))
    scratch.drop(postings)
    side = lambda df, x: df.select(*[F.col(c).alias(c if c == "shingle" else f"{x}_{c}") for c in df.columns])
    apart = (F.col("a_component") < F.col("b_component")) & fits(F.col("a_size"), F.col("b_size")) & _may_link(percent)
    across = side(lists, "a").join(side(lists, "b"), "shingle").where(apart).drop("shingle")
    within = side(parts, "a").join(side(parts, "b"), F.col("a_group") == F.col("b_group")).where((F.col("a_component") < F.col("b_component")) & _may_link(percent))
    pairs = across.unionByName(within).select("a_group", "a_component", "b_group", "b_component").distinct()
    own = members.select("group", "component", "node", "size", F.col("parity").alias("all"), F.col("parity").alias("any"))
    pairs = pairs.join(side(own, "a"), ["a_group", "a_component"]).join(side(own, "b"), ["b_group", "b_component"]).where(_may_link(percent))
    pairs = pairs.select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
    links = links.union(_linked(pairs.select("a", "b"), nodes, texts, width, percent, scratch))

    # Rows that share an id tie their nodes together.
    repeated = named.groupBy("doc_id").agg(F.min("first_id").alias("a"), F.max("first_id").alias("last")).where("a < last").select("doc_id", "a")
    links = links.union(named.join(repeated, "doc_id").select("a", F.col("first_id").alias("b")))
    components = connected_components(links).select(F.col("node").alias("first_id"), "component")
    known = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
    return named.join(components, "first_id", "left").select("doc_id", "n_shingles", known.alias("component_id"))


def drop_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component only the row with the smallest doc_id stays.

    If several rows have that id, one of them stays. Rows without a doc_id all stay.
    """
    found = near_text_components(documents, width, percent)
    copies = found.where("component_id <> doc_id").select("doc_id").distinct()
    kept = documents.join(copies, "doc_id", "left_anti").select(*documents.columns)
    repeated = found.where("component_id = doc_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.limit(1).count():
        return kept
    one = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(*documents.columns).unionByName(one)
