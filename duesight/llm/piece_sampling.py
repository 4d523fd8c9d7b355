"""Sampling distinct segmentations of texts into the pieces of a SentencePiece vocabulary.

All ways to cut a text into pieces form a lattice; the probability of a way is in proportion to
the product of its pieces' probabilities. Gumbel top-k sampling draws k different ways without
replacement: every way gets its log-probability plus Gumbel noise, and the k largest win. The noise
is never made for all ways. A search like A* knows the largest value in each part of the lattice
that it has not yet opened, opens the part with the largest one, and so reaches the winners in
order. The noise comes from hashes of the row's key, so that reruns agree.

Pieces never run over the start of a word, which keeps lattices short and shared: each distinct
word of a block is laid out once. Long words are laid out in parts where no piece runs over, which
leaves out no way to cut them. Any text comes back exactly from its pieces, as single bytes are
pieces too.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.llm.word_blocks import Block, hash_of, mix, span_hashes, text_blocks

_BLOCK_BYTES = 1 << 19
_SPACE = 32
#: Words longer than this many bytes are laid out in parts, if there are places that no piece runs over.
_WORD_BYTES = 40
_SCHEMA = "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double"


class Vocabulary:
    """Pieces of a model file as a trie over bytes, with log-probabilities.

    A unigram model has its own; of a merge (BPE) model, a piece's merge rank r gives 1 / (r + 3),
    as word frequencies fall with rank. Single bytes are far less likely than any piece.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            proto.ParseFromString(f.read())
        unigram = proto.trainer_spec.model_type == proto.trainer_spec.UNIGRAM
        processor = SentencePieceProcessor(model_file=model_file)
        size = processor.get_piece_size()
        self.text = [b""] * size
        self.byte_ids = np.full(256, processor.unk_id(), np.int32)
        entries = []
        for i, piece in enumerate(proto.pieces):
            if processor.is_byte(i):
                self.text[i] = bytes([int(piece.piece[3:5], 16)])
                self.byte_ids[self.text[i][0]] = i
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                self.text[i] = piece.piece.replace("▁", " ").encode()
                entries.append((self.text[i], i, piece.score if unigram else -np.log(min(-piece.score, size) + 3)))
        self.byte_weight = min(x[2] for x in entries) - 3
        index: dict[tuple[int, int], int] = {}
        ends = {0: (-1, 0.0)}
        for spelled, i, weight in entries:
            node = 0
            for byte in spelled:
                node = index.setdefault((node, byte), len(index) + 1)
            ends[node] = (i, weight)
        # The largest array of a worker, so its numbers are as narrow as they can be.
        self.following = np.zeros((len(index) + 1, 256), np.min_scalar_type(len(index)))
        for (node, byte), child in index.items():
            self.following[node, byte] = child
        self.piece = np.full(len(index) + 1, -1, np.int32)
        self.weight = np.zeros(len(index) + 1)
        for node, (i, weight) in ends.items():
            self.piece[node], self.weight[node] = i, np.exp(weight)

    def decode(self, ids) -> str:
        """The text of a sequence of piece ids; the space that encoding puts first is taken off."""
        return b"".join([self.text[i] for i in ids])[1:].decode(errors="replace")


@lru_cache(maxsize=1)
def _vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


class Lattice:
    """Lattices of many words: at each byte of a word, the choices of a next piece.

    Positions are numbered by how many bytes they are from the end of their word, ``position`` has
    their numbers in text order, and the last number is the end of any word. The choices of position
    p are begin[p] to begin[p + 1]: piece, target (the position after it), chance, and upto (chances
    added up); longer pieces, which are mostly likelier, come first.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        size = len(data)
        longest = int((ends - starts).max(initial=0))
        left = (np.repeat(ends, ends - starts) - np.arange(size)).astype(np.min_scalar_type(longest))
        by_left = np.argsort(left, kind="stable")
        self.position = np.empty(size, np.int32)
        self.position[by_left] = np.arange(size, dtype=np.int32)
        self.end = size
        # Every byte is a piece; longer ones are found by walking the trie from all positions at once.
        count = np.ones(size, np.int32)
        found = [(np.arange(size), np.zeros(size, np.int32), vocabulary.byte_ids[data], np.exp(vocabulary.byte_weight), 1)]
        at, node, depth = np.arange(size), np.zeros(size, np.int32), 0
        while len(at):
            node = vocabulary.following[node, data[at + depth]]
            at, node, depth = at[node > 0], node[node > 0], depth + 1
            whole = vocabulary.piece[node] >= 0
            here, ended = at[whole], node[whole]
            found.append((here, count[here], vocabulary.piece[ended], vocabulary.weight[ended], depth))
            count[here] += 1
            more = left[at] > depth
            at, node = at[more], node[more]
        self.begin = np.concatenate([[0], np.cumsum(count[by_left])])
        last = self.begin[self.position + 1] - 1
        self.piece, self.target = np.empty(self.begin[-1], np.int32), np.empty(self.begin[-1], np.int32)
        self.chance, self.upto = np.empty(self.begin[-1]), np.empty(self.begin[-1])
        following = np.append(self.position, size)
        for here, slot, piece, weight, length in found:
            place = last[here] - slot
            self.piece[place], self.chance[place] = piece, weight
            self.target[place] = np.where(left[here] == length, size, following[here + length])
        # From the ends of the words back: the weight of all ways to the end, as a logarithm where it could get too small.
        total = np.ones(size + 1)
        plain = int(600 / -vocabulary.byte_weight)
        bounds = np.searchsorted(left[by_left], np.arange(1, longest + 2))
        for distance, (a, b) in enumerate(zip(bounds, bounds[1:]), 1):
            if distance == plain + 1:
                total = np.log(total)
            if a < b:
                own = slice(self.begin[a], self.begin[b])
                first, choices = self.begin[a:b] - self.begin[a], np.diff(self.begin[a : b + 1])
                if distance <= plain:
                    ways = self.chance[own] * total[self.target[own]]
                    total[a:b] = whole = np.add.reduceat(ways, first)
                else:
                    ways = np.log(self.chance[own]) + total[self.target[own]]
                    most = np.maximum.reduceat(ways, first)
                    ways = np.exp(ways - np.repeat(most, choices))
                    whole = np.add.reduceat(ways, first)
                    total[a:b] = most + np.log(whole)
                ways /= np.repeat(whole, choices)
                self.chance[own] = ways
                sums = np.cumsum(ways)
                self.upto[own] = sums - np.repeat((sums - ways)[first], choices)
        self.upto[self.begin[1:] - 1] = 2.0

    def choose(self, at: np.ndarray, u: np.ndarray) -> np.ndarray:
        """The choice at each position that a number between 0 and 1 falls on."""
        choice = self.begin[at]
        open_, over = np.arange(len(at)), u > self.upto[choice]
        while over.any():
            open_ = open_[over]
            choice[open_] += 1
            over = u[open_] > self.upto[choice[open_]]
        return choice


def _free_places(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places in the given words that no piece runs over, about one in each half of ``_WORD_BYTES``."""
    size = ends - starts
    at = np.repeat(ends - np.cumsum(size), size) + np.arange(size.sum())
    end, reach = np.repeat(ends, size), at + 1
    open_, node, depth = np.arange(len(at)), np.zeros(len(at), np.int32), 0
    while len(open_):
        node = vocabulary.following[node, data[at[open_] + depth]]
        open_, node, depth = open_[node > 0], node[node > 0], depth + 1
        whole = open_[vocabulary.piece[node] >= 0]
        reach[whole] = at[whole] + depth
        more = end[open_] > at[open_] + depth
        open_, node = open_[more], node[more]
    free = np.flatnonzero(np.maximum.accumulate(reach)[:-1] <= at[1:]) + 1
    stretch = (at[free] - np.repeat(starts, size)[free]) // (_WORD_BYTES // 2)
    fresh = np.ones(len(free), bool)
    fresh[1:] = (np.diff(stretch) != 0) | (np.diff(end[free]) != 0)
    return at[free[fresh]]


def _word_starts(vocabulary: Vocabulary, block: Block) -> np.ndarray:
    """Where words begin: at a row's start, at a space after another character, and in long words where no piece runs over."""
    data = block.data
    start = np.zeros(len(data), bool)
    start[1:] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    start[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    first = np.flatnonzero(start)
    end = np.append(first[1:], len(data))
    long = end - first > _WORD_BYTES
    if long.any():
        start[_free_places(vocabulary, data, first[long], end[long])] = True
    return np.flatnonzero(start)


def _uniform(*keys) -> np.ndarray:
    """Numbers strictly between 0 and 1 that depend on the keys alone."""
    total = np.uint64(0x243F6A8885A308D3)
    for k in keys:
        total = mix(total ^ np.asarray(k).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return ((total >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def _finish(lattice: Lattice, word: np.ndarray, at: np.ndarray, step: np.ndarray, seed: np.ndarray, sample: int):
    """Draw pieces from each position ``at`` to the end of its word; arrays of word, step and choice."""
    found = []
    while len(word):
        choice = lattice.choose(at, _uniform(seed + (step * 64 + sample).astype(np.uint64)))
        found.append((word, step, choice))
        at = lattice.target[choice]
        more = np.flatnonzero(at < lattice.end)
        word, at, step, seed = word[more], at[more], step[more] + 1, seed[more]
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3


def _in_order(parts: list[np.ndarray], words: int) -> list[np.ndarray]:
    """Pieces sorted by word and step, which are numbered without gaps."""
    word, step = parts[0], parts[1]
    begin = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=words))])
    place = np.empty(len(word), np.int64)
    place[begin[word] + step] = np.arange(len(word))
    return [x[place] for x in parts]


def sample_block(vocabulary: Vocabulary, block: Block, seeds: np.ndarray, wanted: np.ndarray):
    """Up to as many distinct segmentations of each row as are ``wanted``, likeliest noise first.

    Yields (rows, offsets, ids, log_prob, value) for each sample, then the next value per row that
    would have won, which tells how likely each way was to be among the winners.
    """
    rows = len(block.offsets) - 1
    start = _word_starts(vocabulary, block)
    end = np.append(start[1:], len(block.data))
    row = np.searchsorted(block.offsets, start, "right") - 1
    _, first, which = np.unique(hash_of(span_hashes(block.data), start, end), return_index=True, return_inverse=True)
    size = (end - start)[first]
    begin = np.concatenate([[0], np.cumsum(size)])
    data = block.data[np.repeat(start[first] - begin[:-1], size) + np.arange(begin[-1])]
    lattice = Lattice(vocabulary, data, begin[:-1], begin[1:])
    place = np.arange(len(start)) - np.searchsorted(row, row)  # a word's number in its row

    word_seed = mix(seeds[row] + place.astype(np.uint64))
    top = -np.log(-np.log(_uniform(seeds, np.uint64(1))))
    alive = np.diff(block.offsets) > 0
    words, begins = np.arange(len(start)), lattice.position[begin[:-1]][which]
    path = _in_order(_finish(lattice, words, begins, np.zeros(len(start), np.int64), word_seed, 0), len(start))
    fresh = np.ones(len(path[0]), bool)
    opened, taken = [], {}  # taken: the choices already made where a path left another
    least = top
    for sample in range(wanted.max()):
        word, step, choice = path
        of_row = row[word]
        bounds = np.searchsorted(of_row, np.arange(rows + 1))
        chance = lattice.chance[choice]
        # In steps of 2^-28 sums are exact, and so the same whichever rows share a block.
        log_chance = np.round(np.log(chance) * 2.0**28) / 2.0**28
        running = np.append(0, np.cumsum(log_chance))
        before = running[:-1] - running[bounds[:-1]][of_row]
        log_prob = np.where(bounds[1:] > bounds[:-1], np.add.reduceat(np.append(log_chance, 0), bounds[:-1]), 0.0)
        yield alive, bounds, lattice.piece[choice], log_prob, top
        # What remains beside each newly taken piece, and the largest value in it, which stays below this sample's.
        rest = np.maximum(1 - chance, 0)
        for i, others in taken.items():
            at = np.searchsorted(lattice.begin, choice[i], "right") - 1
            rest[i] = sum(lattice.chance[c] for c in range(lattice.begin[at], lattice.begin[at + 1]) if c not in others)
        value = np.full(len(word), -np.inf)
        some = np.flatnonzero(fresh & (rest > 1e-15) & alive[of_row])
        noise = -np.log(_uniform(word_seed[word[some]] + (step[some] * 64 + sample).astype(np.uint64), np.uint64(2)))
        value[some] = -np.logaddexp(-top[of_row[some]], np.log(noise) - before[some] - np.log(rest[some]))
        opened.append((path, value, bounds, taken))
        # The part of any path with the largest value is opened next.
        best = np.full((len(opened), rows), -np.inf)
        for i, (_, v, b, _) in enumerate(opened):
            filled = b[1:] > b[:-1]
            if filled.any():
                best[i, filled] = np.maximum.reduceat(v, b[:-1][filled])
        source, top = best.argmax(0), best.max(0)
        least = np.where(wanted > sample, top, least)
        alive = (top > -np.inf) & (wanted > sample + 1)
        if not alive.any():
            break
        kept, added, left_at = [], [], {}
        for i, (own, v, b, own_taken) in enumerate(opened):
            here = np.flatnonzero(alive & (source == i))
            if not len(here):
                continue
            of_row = row[own[0]]
            hit = np.flatnonzero(v == np.where(alive & (source == i), top, np.nan)[of_row])
            cut = hit[np.unique(of_row[hit], return_index=True)[1]]
            v[cut] = -np.inf
            chosen = np.full(rows, -1)
            chosen[here] = cut
            keep = np.flatnonzero(np.arange(len(of_row)) < chosen[of_row])
            kept.append([x[keep] for x in own] + [np.zeros(len(keep), bool)])
            # Another piece at the cut, in proportion to the chances of those not yet taken there.
            w, s, old = (x[cut] for x in own)
            u, other = _uniform(word_seed[w] + (s * 64 + sample).astype(np.uint64), np.uint64(3)), old.copy()
            at = np.searchsorted(lattice.begin, old, "right") - 1
            for j, position in enumerate(at):
                others = own_taken.get(cut[j], {old[j]})
                free = [c for c in range(lattice.begin[position], lattice.begin[position + 1]) if c not in others]
                sums = np.cumsum(lattice.chance[free])
                other[j] = free[min(int(np.searchsorted(sums, u[j] * sums[-1])), len(free) - 1)]
                left_at[w[j], s[j]] = others | {other[j]}
            kept.append([w, s, other, np.ones(len(w), bool)])
            at = lattice.target[other]
            more = at < lattice.end
            cut_word = np.full(rows, len(start))
            cut_word[here] = w
            later = np.flatnonzero(words > cut_word[row])
            onward = np.concatenate([w[more], later])
            steps = np.concatenate([s[more] + 1, np.zeros(len(later), np.int64)])
            added.append(_finish(lattice, onward, np.concatenate([at[more], begins[later]]), steps, word_seed[onward], sample + 1))
        kept += [[*part, np.ones(len(part[0]), bool)] for part in added]
        *path, fresh = _in_order([np.concatenate(x) for x in zip(*kept)], len(start))
        first_piece = np.searchsorted(path[0], np.array([w for w, _ in left_at]))
        taken = {int(i) + int(s): others for i, ((_, s), others) in zip(first_piece, left_at.items())}
    yield least


def _segment(model_file: str, fill: bool = False):
    """Segments rows of doc_id, text, seed and wanted; ``fill`` repeats the first way of a text that has fewer than wanted."""


    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(SparkFiles.get(model_file))
        for batch in batches:
            seeds = batch.column("seed").to_numpy(zero_copy_only=False).view(np.uint64)
            wanted = batch.column("wanted").to_numpy(zero_copy_only=False)
            # Encoding puts a space before every text.
            for block in text_blocks(batch.column("text"), _BLOCK_BYTES):
                *samples, least = sample_block(vocabulary, block, mix(seeds[block.first : block.last]), wanted[block.first : block.last])
                missing = wanted[block.first : block.last] - np.maximum(1, sum(alive.astype(np.int64) for alive, *_ in samples))
                for number, (alive, bounds, ids, log_prob, _) in enumerate(samples, 1):
                    rows = np.flatnonzero(alive | ((number == 1) & (np.diff(block.offsets) == 0)))
                    lengths = np.diff(bounds)
                    with np.errstate(over="ignore", divide="ignore"):
                        over = np.exp(np.minimum(log_prob - least, 50))
                        inclusion = np.where(over > 1e-9, np.log(-np.expm1(-over)), log_prob - least)
                    inclusion = np.where(np.isneginf(least), 0.0, inclusion)
                    offsets = np.concatenate([[0], np.cumsum(lengths[rows])])
                    values = ids[np.repeat(np.isin(np.arange(len(lengths)), rows), lengths)]
                    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
                    keys = batch.column("doc_id").slice(block.first, block.last - block.first).take(pa.array(rows))
                    found = pa.RecordBatch.from_arrays([keys, pa.array(np.full(len(rows), number), pa.int32()), lists, pa.array(log_prob[rows]), pa.array(inclusion[rows])], ["doc_id", "sample", "ids", "log_prob", "log_inclusion"])
                    yield found
                    if fill and number == 1 and missing.any():
                        yield found.take(pa.array(np.repeat(np.arange(len(rows)), missing[rows])))

    return run


def sample_segmentations(documents: DataFrame, model_file: str, k: int = 2) -> DataFrame:
    """k distinct segmentations of each whole text, drawn without replacement.

    ``documents`` has doc_id (long) and text; ``model_file`` is a SentencePiece model, which is sent
    to all executors. Returns doc_id, sample (from 1), ids, log_prob and log_inclusion, the
    logarithm of the chance that a way at least as likely is among the k drawn. A text with fewer
    than k ways gives fewer rows; a null or empty text gives one row without ids. Rows with the
    same id and text get the same samples. Other columns are ignored.
    """
    return _rows(documents, model_file, F.lit(k)).mapInArrow(_segment(os.path.basename(model_file)), _SCHEMA)


def segment_copies(documents: DataFrame, model_file: str) -> DataFrame:
    """One segmentation of each row, a different one for every copy of a document.

    Rows with the same doc_id and text are copies. Returns the columns of ``sample_segmentations``,
    one row per input row; only if a text has fewer ways than copies, its first one is repeated.
    """
    copies = documents.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    return _rows(copies, model_file, F.col("copies")).mapInArrow(_segment(os.path.basename(model_file), fill=True), _SCHEMA)


def _rows(documents: DataFrame, model_file: str, wanted: Column) -> DataFrame:
    documents.sparkSession.sparkContext.addFile(model_file)
    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).otherwise("")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64("doc_id").alias("seed"), wanted.cast("long").alias("wanted"))


def decode_pieces(segmented: DataFrame, model_file: str) -> DataFrame:
    """``segmented`` with a column text, decoded from ids; null ids give null."""
    segmented.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def decode(ids: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(SparkFiles.get(name))
        return pa.array([None if x is None else vocabulary.decode(x) for x in ids.to_pylist()], pa.string())

    return segmented.withColumn("text", F.arrow_udf(decode, "string")("ids"))
