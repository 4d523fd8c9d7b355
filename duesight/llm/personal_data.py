"""Personal data in text: fixed forms first, then identifiers that stand in the same contexts.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form and serve as
seeds. The two words before a seed are a lexical pattern. Patterns and the identifier-like values
that follow them make up a graph, which is scored in rounds: a pattern is as reliable as the values
seen after it, and an unknown value as credible as its patterns. Reliable patterns then tell which
further values are identifiers, whatever their form. These are seeds in turn and lead to new patterns,
until no more are found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.llm.graph import scratch_table
from duesight.llm.spans import find_spans
from duesight.sources.sinks import Scratch

#: Matches are greedy and never retried, so possessive repeats give the same ones in linear time. A
#: match starts at the start of a run of its characters, or where the match before it ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone"]
_CONTEXT = 40

#: Values that may be identifiers: at least six characters, four of them digits.
IDENTIFIER = r"(?<![A-Za-z0-9@._+-])(?=(?:[A-Za-z@._+-]*+[0-9]){4})[A-Za-z0-9@._+-]{6,}+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others: every second digit from the right counts double."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.split(F.reverse(digits), "")
    total = F.aggregate(F.transform(each, lambda d, i: F.when(i % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int"))), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """The valid matches of each kind from left to right, as ``_instance`` puts them."""
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
    count = lambda s: F.length(_digits(s["value"]))
    found = {
        "email": find_spans(text, EMAIL, _CONTEXT + 1, maybe=F.contains(text, F.lit("@"))),
        "ip": F.filter(find_spans(text, IP, _CONTEXT + 1), lambda s: s["value"].rlike(rf"^{part}(?:\.{part}){{3}}$")),
        "card": F.filter(find_spans(text, CARD, _CONTEXT + 1), lambda s: (count(s) <= 19) & passes_luhn(_digits(s["value"]))),
        "phone": F.filter(find_spans(text, PHONE, _CONTEXT + 1, maybe=F.contains(text, F.lit("+"))), lambda s: count(s).between(9, 15)),
    }
    return {kind: F.transform(spans, _instance) for kind, spans in found.items()}


def _instance(span: Column) -> Column:
    """What the graph needs of a span: its place, the two whole words before it, and a hash of its value."""
    # One character more than the context tells that the first word may be cut.
    before = F.when(F.length(span["before"]) > _CONTEXT, F.regexp_replace(span["before"], r"^\S+", "")).otherwise(span["before"])
    pattern = F.regexp_extract(F.lower(before), r"([^\s]+\s+[^\s]+)[\s\"'(=:]*$", 1)
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.nullif(pattern, F.lit("")).alias("pattern"), F.xxhash64(F.lower(span["value"])).alias("value"))


def score_patterns(links: DataFrame, stored: Scratch, rounds: int = 3) -> DataFrame:
    """Reliability of patterns from a graph of distinct (pattern, value) rows; ``known`` is 1 for seeds and 0 for other values.

    A seed has credibility 1. A pattern's reliability is the credibility of its values, added up,
    over their number plus one. Other values get the chance that at least one of their patterns is
    right. Returns pattern, reliability and seeds, how many of the values are seeds.
    """
    credible, patterns = links.withColumn("credibility", F.col("known")), None
    for step in range(rounds):
        before = patterns
        patterns = stored.table(credible.groupBy("pattern").agg((F.sum("credibility") / (F.count("*") + 1)).alias("reliability"), F.sum("known").alias("seeds")))
        if before is not None:
            stored.drop(before)
        if step < rounds - 1:
            doubt = F.sum(F.log1p(-F.col("reliability")))
            values = links.where("known = 0").join(patterns, "pattern").groupBy("value").agg((1 - F.exp(doubt)).alias("inferred"))
            credible = links.join(values, "value", "left").withColumn("credibility", F.coalesce("inferred", "known"))
    return patterns


def learn_patterns(links: DataFrame, least_seeds: int, reliable: float) -> DataFrame:
    """Patterns after which identifiers stand, from (pattern, value, seed) rows.

    A pattern is learned if at least ``least_seeds`` different seeds followed it and it is at least
    ``reliable``. All values after learned patterns are seeds of the next search, which ends when
    it has no new ones.
    """
    with Scratch(links.sparkSession, "personal_data") as stored:
        seeds = links.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("known"))
        graph = stored.table(links.select("pattern", "value").distinct().join(seeds, "value"))
        while True:
            scored = score_patterns(graph, stored)
            learned = scored.where((F.col("seeds") >= least_seeds) & (F.col("reliability") >= reliable)).select("pattern")
            new = stored.table(graph.where("known = 0").join(learned, "pattern").select("value").distinct())
            if new.isEmpty():
                return scratch_table(learned, "personal_data")
            grown = graph.join(new.withColumn("new", F.lit(1.0)), "value", "left")
            after = stored.table(grown.select("pattern", "value", F.coalesce("new", "known").alias("known")))
            stored.drop(graph, scored, new)
            graph = after


def find_personal_data(documents: DataFrame, least_seeds: int = 3, reliable: float = 0.75) -> DataFrame:
    """Personal data in whole texts of documents (doc_id, text).

    Returns per input row: doc_id; n_email, n_ip, n_card, n_phone and n_context, the numbers of
    spans; base_sha256, the SHA-256 of the spans of the four fixed forms written as
    kind:start:end, by kind, then start, joined by commas (code points, end exclusive); and spans,
    all spans written likewise, with those found by context last. These follow a pattern that
    ``learn_patterns`` learned. A null text counts as empty, an empty table gives an empty result.
    Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    written = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), *[s.alias(k) for k, s in base_spans(text).items()], find_spans(text, IDENTIFIER, _CONTEXT + 1).alias("possible"))
    meets = lambda s: reduce(lambda a, b: a | b, [F.exists(k, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])) for k in KINDS])
    unknown = F.transform(F.filter("possible", lambda s: ~meets(s)), _instance)
    table = scratch_table(written.withColumn("possible", unknown), "personal_data")

    seeds = table.select(F.explode(F.concat(*KINDS)).alias("s")).select("s.pattern", "s.value", F.lit(True).alias("seed"))
    found = table.select("row", F.explode("possible").alias("s")).select("row", "s.*").where("pattern is not null")
    links = seeds.where("pattern is not null").union(found.select("pattern", "value", F.lit(False)))
    patterns = learn_patterns(links, least_seeds, reliable)
    further = found.join(patterns, "pattern").groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("context"))

    joined = table.drop("possible").join(further, "row", "left").withColumn("context", F.coalesce("context", F.array().cast("array<struct<start:int,end:int>>")))
    spelled = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))
    base = F.concat_ws(",", *[spelled(k) for k in KINDS])
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in [*KINDS, "context"]]
    return joined.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), F.concat_ws(",", *[spelled(k) for k in [*KINDS, "context"]]).alias("spans"))
