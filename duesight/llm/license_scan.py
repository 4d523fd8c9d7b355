"""Finding license notices with a positional index of rare words.

Every text is asked which license words it has. A template that lacks too many of its words there is
out; of the others, the words that the text has and that are rarest in the corpus are looked up, so
many that enough are left in any notice that may count. Every hit says where the notice would begin;
places on which several hits agree are compared with the template word by word, and the template's
key phrase must stand there in full, followed by the version that the label names, if any. Short base
phrases are found wherever their words stand in a row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.llm.word_blocks import ALPHANUMERIC, LOWER, text_blocks, word_hash, words

#: Base phrases and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices: label, words of the notice, and the phrase that must be there.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial license", "attribution noncommercial"),
    ("cc0", "to the extent possible under law the author has waived all copyright", "waived all copyright"),
]

#: Up to how many words after the key phrase a version may end, as in "published by ..., either version 3".
_VERSION_WITHIN = 12
_DIGITS = {word_hash(str(n)): str(n) for n in range(10)}
_V_DIGITS = {word_hash(f"v{n}"): str(n) for n in range(10)}
_VERSION_WORDS = {word_hash("version"), word_hash("v")}


def stated_version(following: list[int]) -> str | None:
    """First digit of the first version in the words (hashes) after a license's name: "version 3", "v 3", "v3", or "3" right after it."""
    for k, word in enumerate(following[:_VERSION_WITHIN]):
        if word in _V_DIGITS:
            return _V_DIGITS[word]
        if word in _DIGITS and (k == 0 or following[k - 1] in _VERSION_WORDS):
            return _DIGITS[word]
    return None


class Templates:
    """Templates as word hashes, with the vocabulary they use and where each word stands."""

    def __init__(self, templates=TEMPLATES, phrases=BASE_PHRASES):
        self.labels = [label for label, _, _ in templates]
        self.words = [np.array([word_hash(w) for w in notice.split()], np.uint64) for _, notice, _ in templates]
        # Of these licenses, no two versions begin with the same digit as the one named.
        versions = [re.search(r"-([0-9])\.[0-9]$", label) for label in self.labels]
        self.versions = [v and v[1] for v in versions]
        self.keys = []
        for _, notice, key in templates:
            before = notice.split(f"{key}", 1)[0].split()
            self.keys.append(slice(len(before), len(before) + len(key.split())))
        self.phrases = [(np.array([word_hash(w) for w in p.split()], np.uint64), label) for p, label in phrases.items()]
        self.spelled = [p.encode().split() for p in phrases]
        self.vocabulary = np.unique(np.concatenate([*self.words, *[p for p, _ in self.phrases]]))


def word_frequencies(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many texts each word of the templates occurs, over all rows of the one column."""

    def count(batches):
        total, rows = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for block in text_blocks(batch.column(0)):
                w = words(block, ALPHANUMERIC)
                place = np.minimum(np.searchsorted(vocabulary, w.hash), len(vocabulary) - 1)
                hit = vocabulary[place] == w.hash
                total += np.bincount(np.unique(w.row[hit] * len(vocabulary) + place[hit]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(vocabulary) + 1), "texts": np.append(total, rows)})

    counted = texts.mapInArrow(count, "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    found = np.zeros(len(vocabulary) + 1, np.int64)
    for r in counted.collect():  # one row per template word
        found[r["word"]] = r["texts"]
    return found


def _places(hashes: np.ndarray, row: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Word indexes at which the words of ``phrase`` stand in a row, within one text."""
    at = np.flatnonzero(hashes == phrase[0])
    at = at[at + len(phrase) <= len(hashes)]
    for k, word in enumerate(phrase[1:], 1):
        at = at[(hashes[at + k] == word) & (row[at + k] == row[at])]
    return at


def scan_licenses(documents: DataFrame, templates: Templates | None = None, agreement: int = 2, least: float = 0.8) -> DataFrame:
    """License notices in whole texts of documents (doc_id, text).

    A notice counts where a template's key phrase is there, with the version if its label names one,
    and a share of ``least`` of its words stand in their place. Each text is searched for a template by
    those of the template's words that it has, highest inverse document frequency in these documents
    first: as many as may still be missing and ``agreement`` more, so that at least ``agreement`` of
    them point to the start of every such notice.

    Returns doc_id, n_words, n_base (places of base phrases), first_word and last_word (smallest and
    largest start of those, null if none), base_labels, labels (base and template labels, distinct,
    sorted, joined by commas) and score (1 with a base phrase, else the best share of a notice's
    words, else 0); one row per input row. A null text counts as empty. Other columns are ignored.
    """
    t = templates or Templates()
    frequency = word_frequencies(documents.select("text"), t.vocabulary)
    idf = np.log((frequency[-1] + 1) / (frequency[:-1] + 1))
    places = [np.searchsorted(t.vocabulary, notice) for notice in t.words]
    rarest = [np.argsort(-idf[place], kind="stable") for place in places]

    def begins(w, rows: int) -> Iterator[tuple[int, int]]:
        """Templates and word indexes at which they may begin in a block of texts."""
        place = np.minimum(np.searchsorted(t.vocabulary, w.hash), len(t.vocabulary) - 1)
        hits = np.flatnonzero(t.vocabulary[place] == w.hash)
        hits = hits[np.argsort(place[hits], kind="stable")]
        first_hit = np.searchsorted(place[hits], np.arange(len(t.vocabulary) + 1))
        present = np.zeros((rows, len(t.vocabulary)), bool)
        present[w.row[hits], place[hits]] = True
        for number, order in enumerate(rarest):
            there = present[:, places[number][order]]
            spare = int((1 - least) * len(order) + 1e-9) - (~there).sum(1)
            asked = there & (there.cumsum(1) <= spare[:, None] + agreement) & (spare >= 0)[:, None]
            votes = []
            for k in np.flatnonzero(asked.any(0)):
                word = places[number][order[k]]
                at = hits[first_hit[word] : first_hit[word + 1]]
                votes.append(at[asked[w.row[at], k]] - order[k])
            if votes:
                start, count = np.unique(np.concatenate(votes), return_counts=True)
                yield from ((number, int(x)) for x in start[count >= agreement])

    def scan(column: pa.Array) -> pa.Array:
        size = len(column)
        n_words, n_base, first, last = (np.zeros(size, np.int64) for _ in range(4))
        base: list[set] = [set() for _ in range(size)]
        more: list[set] = [set() for _ in range(size)]
        score = np.zeros(size)
        for block in text_blocks(column):
            w = words(block, ALPHANUMERIC)
            rows = block.last - block.first
            n_words[block.first : block.last] = np.bincount(w.row, minlength=rows)
            begin = np.searchsorted(w.row, np.arange(rows))
            for (phrase, label), spelled in zip(t.phrases, t.spelled):
                for at in _places(w.hash, w.row, phrase):
                    if any(LOWER[block.data[w.start[at + k] : w.end[at + k]]].tobytes() != s for k, s in enumerate(spelled)):
                        continue
                    row = w.row[at]
                    i, place = block.first + row, at - begin[row]
                    first[i] = min(first[i], place) if n_base[i] else place
                    last[i] = max(last[i], place)
                    n_base[i] += 1
                    base[i].add(label)
                    score[i] = 1.0
            for number, start in begins(w, rows):
                notice, key = t.words[number], t.keys[number]
                if start + key.start < 0 or start + key.stop > len(w.hash):
                    continue
                row = w.row[start + key.start]
                span = np.arange(max(start, begin[row]), min(start + len(notice), len(w.hash)))
                same = (w.hash[span] == notice[span - start]) & (w.row[span] == row)
                whole = np.isin(np.arange(start + key.start, start + key.stop), span[same]).all()
                if whole and t.versions[number]:
                    after = slice(start + key.stop, start + key.stop + _VERSION_WITHIN)
                    whole = stated_version(w.hash[after][w.row[after] == row].tolist()) == t.versions[number]
                if whole and same.sum() >= least * len(notice):
                    i = block.first + row
                    more[i].add(t.labels[number])
                    score[i] = max(score[i], same.sum() / len(notice))
        start_of = lambda x: pa.array(x, mask=n_base == 0)
        joined = lambda sets: pa.array([",".join(sorted(x)) for x in sets], pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(n_words), pa.array(n_base), start_of(first), start_of(last), joined(base), joined([a | b for a, b in zip(base, more)]), pa.array(score)],
            ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
        )

    schema = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return documents.select("doc_id", F.arrow_udf(scan, schema).asNondeterministic()("text").alias("found")).select("doc_id", "found.*")
