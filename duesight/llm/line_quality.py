"""Quality rules for documents, with lines that repeat across a host's documents.

Menus, notices and teasers stand in many documents of a host. Lines are compared without case,
punctuation and the values of numbers; those in more distinct documents of their host than a limit are
removed, and documents of which too little remains are rejected. Rules on the text alone come first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.llm.graph import scratch_table
from duesight.llm.word_blocks import AS_WRITTEN, NOT_SPACE, hash_of, mix, span_hashes, text_blocks, words

#: Runs of so many words are looked for more than once in a text.
WINDOW = 5
SYMBOLS = "#*$%&|<>"
#: With more frequent lines than this, they are joined by host instead of being sent to all tasks.
MAX_BROADCAST_LINES = 1_000_000
_SALTS = 64
_BLOCK_BYTES = 1 << 18
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))


def _repeated(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur twice or more in their row."""
    _, which, counts = np.unique(mix(hashes + mix(row.astype(np.uint64))), return_inverse=True, return_counts=True)
    return counts[which] > 1


def _count_block(block) -> np.ndarray:
    """The five counts of each row of a block, one row for each count."""
    data, rows = block.data, block.last - block.first
    per_row = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[block.offsets])
    found = words(block, NOT_SPACE, AS_WRITTEN)
    character = (data & 0xC0) != 0x80
    # Runs of words: each starts at a word that has enough others after it in its row.
    size = len(found.row)
    starts = np.flatnonzero(found.row[WINDOW - 1 :] == found.row[: max(size - WINDOW + 1, 0)])
    total = np.zeros(len(starts), np.uint64)
    for k in range(WINDOW):
        total = mix(total + found.hash[starts + k])
    again = starts[_repeated(found.row[starts], total)]
    covered = np.zeros(size + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW, -1)
    repeats = np.bincount(found.row[np.cumsum(covered[:-1]) > 0], minlength=rows)
    # Lines end at a line break or with their row; those without a word don't count.
    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    begin = begin[begin < len(data)]
    end = np.append(begin[1:], len(data))
    end = end - ((end > begin) & (data[end - 1] == 10))
    worded = np.concatenate([[0], np.cumsum(NOT_SPACE[data])])
    full = worded[end] > worded[begin]
    begin, end = begin[full], end[full]
    row = np.searchsorted(block.offsets, begin, "right") - 1
    line = mix(hash_of(span_hashes(data), begin, end) + mix(row.astype(np.uint64)))
    _, first = np.unique(line, return_index=True)
    repeated_lines = np.bincount(row, minlength=rows) - np.bincount(row[first], minlength=rows)
    return np.stack([np.bincount(found.row, minlength=rows), per_row(NOT_SPACE[data] & character), per_row(_IS_SYMBOL[data]), repeated_lines, repeats])


def text_counts(text: Column) -> Column:
    """A struct of counts over a text: words, their characters, symbols, repeated lines, and words in repeated runs."""

    def count(column: pa.Array) -> pa.Array:
        blocks = [_count_block(b) for b in text_blocks(column, _BLOCK_BYTES)]
        counts = np.concatenate([np.zeros((len(_COUNTS), 0), np.int64), *blocks], axis=1)
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in counts], _COUNTS)

    return F.arrow_udf(count, ", ".join(f"{c} long" for c in _COUNTS)).asNondeterministic()(text)


def _plain(text: Column) -> Column:
    """Lower case, with one space for all that is no letter, digit or line break, and 0 for every number."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " "), "[0-9]+", "0")


def _line_key(line: Column) -> Column:
    """What equal lines have in common; null for a line without letters and digits."""
    return F.when(F.trim(line) != "", F.xxhash64(F.trim(line)))


def frequent_lines(documents: DataFrame, share: float, least: int) -> DataFrame:
    """host and line of the lines in more than ``least`` and more than a ``share`` of their host's documents.

    ``documents`` has host and text. Exact copies of a document count as one, so that a document that
    was merely stored often keeps its lines. A host has at most as many frequent lines as its documents
    have lines on average, divided by ``share``.
    """
    lines = F.array_distinct(F.array_compact(F.transform(F.split(_plain(F.col("text")), "\n"), _line_key)))
    once = documents.where(F.col("text").isNotNull()).select("host", F.xxhash64("text").alias("copy"), lines.alias("lines")).dropDuplicates(["host", "copy"])
    once = scratch_table(once.select("host", "lines"), "frequent_lines")
    held = once.select("host", F.explode("lines").alias("line")).groupBy("host", "line").count().where(F.col("count") > least)
    hosts = once.groupBy("host").agg(F.count("*").alias("documents"))
    return held.join(hosts, "host").where(F.col("count") > F.col("documents") * share).select("host", "line")


def judge_documents(documents: DataFrame, host: str = "source", share: float = 0.02, least: int = 10) -> DataFrame:
    """Counts and a verdict for every document, and its text without frequent lines.

    ``documents`` has doc_id, text and the column named by ``host``; rows without a host share one. Returns,
    per row: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer than 10
    words, or more than a fifth of them in runs that repeat), clean_text, n_left (its words) and kept. A
    document that did not fail is kept if 10 words and half of its words are left.

    Null and empty texts have no words and fail. Repeated rows stay repeated, other columns are ignored, and
    an empty table gives an empty result.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit(""))
    rows = documents.select("doc_id", "text", named.alias("host"))
    frequent = scratch_table(frequent_lines(rows, share, least), "frequent_lines")
    of_host = frequent.groupBy("host").agg(F.collect_list("line").alias("frequent"))
    if frequent.count() <= MAX_BROADCAST_LINES:
        rows = rows.join(F.broadcast(of_host), "host", "left")
    else:  # a host with very many documents is spread over several tasks
        salted = of_host.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
        rows = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id", "text"), F.lit(_SALTS)).cast("int")).join(salted, ["host", "salt"], "left")
    stays = lambda line: ~F.coalesce(F.array_contains("frequent", _line_key(_plain(line))), F.lit(False))
    clean = F.when(F.col("frequent").isNull(), F.col("text")).otherwise(F.array_join(F.filter(F.split("text", "\n"), stays), "\n"))
    judged = rows.select("doc_id", text_counts(F.col("text")).alias("counts"), clean.alias("clean_text")).select("doc_id", "counts.*", "clean_text")
    left = F.coalesce(F.regexp_count("clean_text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    judged = judged.withColumns({"base_failed": failed, "n_left": left})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("n_left") >= 10) & (F.col("n_left") * 2 >= F.col("n_words")))
