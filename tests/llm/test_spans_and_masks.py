"""Places of matches in long texts, and masking of secrets by place. Credentials are made up for the tests."""

import re
import time

from pyspark.sql import functions as F

from duesight.llm.secret_scan import mask_secrets
from duesight.llm.spans import find_spans


def test_places_of_many_matches(spark):
    texts = ["", "none", None, "é1 22, 333", " ".join(f"ü{i} x" for i in range(700)), "7" * 10 + "a" + "8", " ".join(f"a {i}" for i in range(40_000))]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(2)
    begun = time.time()
    found = {r.i: r.s for r in df.select("i", find_spans(F.col("text"), "[0-9]+", context=2).alias("s")).collect()}
    assert time.time() - begun < 60  # took minutes when it grew with the square of the matches
    for i, text in enumerate(texts):
        matches = list(re.finditer("[0-9]+", text or ""))
        ends = [0] + [m.end() for m in matches]
        assert [(s.start, s.end, s.value, s.before) for s in found[i]] == [(m.start(), m.end(), m.group(), text[max(before, m.start() - 2) : m.start()]) for m, before in zip(matches, ends)]


def test_secrets_are_masked_where_they_stand(spark):
    rows = [
        (1, 'password = "station1" and then station12 and mystation1x'),
        (1, "the way to station1 is long"),
        (2, None), (3, ""), (None, "pwd: q7Rk29xLm and q7Rk29xLm"), (None, "pwd: q7Rk29xLm and q7Rk29xLm"),
    ]
    masked = mask_secrets(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, place string"))
    assert masked.columns == ["doc_id", "text", "place"]
    assert sorted((r.text or "") for r in masked.collect()) == sorted([
        'password = "[secret]" and then station12 and mystation1x', "the way to station1 is long", "", "",
        "pwd: [secret] and q7Rk29xLm", "pwd: [secret] and q7Rk29xLm",
    ])
