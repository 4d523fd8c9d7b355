"""Archives by exact round trips, vector operators against comparison of all pairs. All rows are made up for the tests."""

import base64
import collections
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from duesight.llm.near_vectors import near_vectors
from duesight.llm.nearest_vectors import nearest_vectors
from duesight.llm.warc import deduplicate_archive, page_records, read_archive, resolve_revisits, write_archive


def test_archives_hold_each_payload_once(spark, scratch_dir):
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nb\r\n\r\n"
    pages = [(4, "http://a", "same"), (2, "http://b", "same"), (9, "http://c\r\nX: y", tricky), (7, None, None), (8, "http://d", ""), (1, "http://é", "é😀" * 20000), (3, "http://a", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("other"))
    path = os.path.join(scratch_dir, "archive")
    write_archive(resolve_revisits(page_records(table)), path, per_file=2)
    held = read_archive(spark, path).collect()
    first = {4: 2, 3: 2, 8: 7}
    for page, _, html in pages:
        payload = (html or "").encode()
        r = next(r for r in held if r.record_id == page)
        assert (r.payload_bytes, r.digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", first[page]) if page in first else ("response", None))
        assert r.payload == (None if page in first else payload)
    again = deduplicate_archive(spark, path, os.path.join(scratch_dir, "again"))
    assert {r[:6] for r in map(tuple, again.collect())} == {tuple(r)[:6] for r in held}
    small = resolve_revisits(page_records(table), least_bytes=5)
    assert small.where("record_type = 'revisit'").count() == 0


def _vectors(spark, odd=True):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = [(i, (base[i % 60] + 0.02 * (i // 60) * rng.normal(size=16)).tolist(), i % 60 % 3) for i in range(900)]
    rows += [(900 + i, rows[5][1], 2) for i in range(300)]
    if odd:
        rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, rows[5][1], None), (2004, [1.0, None] * 8, 1), (2005, [], 1)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("rank", F.lit(1))


def _matrix(rows):
    good = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    return np.array([r[0] for r in good]), np.array([r[1] for r in good], np.float32).astype(float), [r[2] for r in good]


def test_near_vectors_finds_every_link(spark):
    rows, table = _vectors(spark)
    ids, x, labels = _matrix(rows)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    label = np.array([-1 if v is None else v for v in labels])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(linked, False)
    low = ids.copy()
    while True:
        after = np.minimum(low, np.where(linked, low[None, :], 1 << 60).min(1))
        if (after == low).all():
            break
        low = after
    expected = {int(i): (int(n), int(c)) for i, n, c in zip(ids, linked.sum(1), low)}
    for r in near_vectors(table, block=128).collect():
        assert (r.n_links, r.component_id) == expected.get(r.vec_id, (0, r.vec_id)) and r.kept == (r.component_id == r.vec_id)
    assert near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("block", [200, 16384])
def test_nearest_vectors_reach_their_recall(spark, block):
    rows, table = _vectors(spark)
    ids, x, _ = _matrix(rows)
    found = collections.defaultdict(list)
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, block=block).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r)
    right = total = 0
    for q in np.flatnonzero(ids % 20 == 0):
        score = x @ x[q]
        score[q] = -np.inf
        best = np.sort(score)[-20:]
        got = found[ids[q]]
        assert [r.rank for r in got] == list(range(1, 21)) and ids[q] not in {r.vec_id for r in got}
        assert all(abs(r.score - score[ids == r.vec_id][0]) < 1e-9 for r in got)
        right, total = right + sum(r.score >= best[0] - 1e-9 for r in got), total + 20
    assert right / total >= 0.9


def test_a_few_long_vectors_leave_the_recall_of_others(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(100, 32))
    x = centres[np.arange(6000) % 100] + 0.7 * rng.normal(size=(6000, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[2500:5000] *= 1.5
    x[[7, 1003, 4001]] *= 30
    x = x.astype(np.float32).astype(float)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    right = 0
    for q in range(0, 6000, 20):
        score = x @ x[q]
        score[q] = -np.inf
        least = np.sort(score)[-20]
        right += sum(r.score >= least - 1e-9 for r in found if r.query_id == q)
    assert len(found) == 6000 and right / len(found) >= 0.9


def test_few_vectors_are_all_neighbours(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 5.0]), (2, [-1.0, 0.0]), (3, [0.0, 5.0])], "vec_id long, embedding array<float>")
    found = nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 0.0), (3, 0.0), (2, -1.0)]
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0
