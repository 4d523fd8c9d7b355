"""Finding credentials in text, with a random forest that removes false positives.

Patterns propose candidates: runs of 16 or more key characters with a digit, and shorter values that
are assigned to a credential's name. A forest then judges each one by its length, how likely its
letters follow each other in the words of the texts, how much of it is such words, whether it lies in
a path, and the words around it. The forest learns from labelled findings; without any, from those
whose form or place leaves no doubt.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.llm.graph import scratch_table
from duesight.llm.spans import find_spans

#: Names of credentials, as they stand before a value.
CREDENTIAL_NAMES = "password|passwd|pwd|secret|token|api_?key|access_?key|private_?key|credentials?|authorization|bearer"
#: Words near long values that are no secrets.
HARMLESS_NAMES = "sha-?1|sha-?256|md5|checksum|digest|commit|revision|uuid|guid|etag|version|isbn|order|invoice|card|phone|example|placeholder"
#: Common parts of file names, identifiers and placeholders; a value with any of them is no certain secret.
COMMON_PARTS = "the|and|for|this|that|with|from|user|name|test|file|path|data|config|example|sample|image|index|page|version|release|build|node|module|class|value|string|number|default|system|server|client|public|static|assets|content|change|your|here"
#: Forms that some issuers give their keys.
ISSUED_FORMS = "^(AKIA[0-9A-Z]{16}|ASIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|sk_live_[A-Za-z0-9]{16,})$"

_KEY = "A-Za-z0-9+/_-"
_ASSIGNED = rf"(?<=[=:] ?[\"']?)(?<=(?i:{CREDENTIAL_NAMES})[\"']? ?[=:] ?[\"']?)[^\s\"'<>]{{6,}}+"
CANDIDATES = rf"(?<![{_KEY}])(?=[A-Za-z+/_-]*+[0-9])[{_KEY}]{{16,}}+=*+|{_ASSIGNED}"
MASK = "[secret]"

FEATURES = ["length", "digits", "capitals", "changes", "transitions", "vowels", "variety", "dictionary", "in_path", "credential_near", "assigned", "harmless_near"]


def candidates(documents: DataFrame) -> DataFrame:
    """Every candidate in whole texts: doc_id, text_key (a hash of the text), place (its number in the text), start, end, value, before and after."""
    spans = find_spans(F.col("text"), CANDIDATES, context=32)
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(spans).alias("place", "s")).select("doc_id", "text_key", "place", "s.*")


class Language(NamedTuple):
    """words: the dictionary, one row per word; transitions: log-probability of each letter after each other, 27 x 27 with 0 for any other character."""

    words: DataFrame
    transitions: list[float]


def learn_language(documents: DataFrame, least: int = 3, rarest: float = 1e-7) -> Language:
    """The dictionary of the texts of documents (text) and how letters follow each other in its words.

    Words are lower-cased runs of 3 to 20 letters between spaces or punctuation. Those that occur at
    least ``least`` times and make up a share of ``rarest`` of all count, which bounds the dictionary.
    """
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![^\s(])[a-z]{3,20}+(?![^\s,.;:!?)])"), F.lit(0))
    counted = scratch_table(documents.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("times")), "secrets")
    total = counted.agg(F.sum("times")).first()[0] or 0
    words = counted.where(F.col("times") >= max(least, total * rarest))
    letters = F.transform(F.split(F.concat(F.lit("`"), "word", F.lit("`")), ""), lambda c: F.ascii(c) - 96)
    pairs = F.zip_with(F.slice(letters, 1, F.length("word") + 1), F.slice(letters, 2, F.length("word") + 1), lambda a, b: 27 * a + b)
    times = [1] * 27**2
    for row in words.select(F.explode(pairs).alias("pair"), "times").groupBy("pair").agg(F.sum("times").alias("times")).collect():  # at most 729 rows
        times[row["pair"]] += row["times"]
    after = [sum(times[27 * a : 27 * a + 27]) for a in range(27)]
    return Language(words.select("word"), [math.log(n / after[k // 27]) for k, n in enumerate(times)])


def _share(value: Column, removed: str) -> Column:
    """Share of the characters of ``value`` that a pattern covers."""
    return 1 - F.length(F.regexp_replace(value, removed, "")) / F.length(value)


def _likelihood(value: Column, transitions: list[float]) -> Column:
    """Mean log-probability of the character transitions of ``value``."""
    codes = F.transform(F.split(F.regexp_replace(F.lower(value), "[^a-z]", "`"), ""), lambda c: F.ascii(c) - 96)
    known = F.array(*[F.lit(p) for p in transitions])
    add = lambda state, code: F.struct(code.alias("last"), (state["sum"] + F.get(known, 27 * state["last"] + code)).alias("sum"))
    return F.aggregate(codes, F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")), add, lambda state: state["sum"]) / F.length(value)


def _with_coverage(found: DataFrame, words: DataFrame) -> DataFrame:
    """Adds dictionary, the share of ``value`` that is words of the dictionary. Each different value is looked up once."""
    parts = F.regexp_extract_all("value", F.lit("[A-Z]?[a-z]{2,}+|[A-Z]{3,}+"), F.lit(0))
    each = found.select("value").distinct().select("value", F.explode(parts).alias("part")).select("value", F.lower("part").alias("word"))
    covered = each.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    return found.join(covered, "value", "left").withColumn("dictionary", F.coalesce("covered", F.lit(0)) / F.length("value")).drop("covered")


def with_features(found: DataFrame, language: Language) -> DataFrame:
    """Adds the forest's columns to candidates (value, before, after)."""
    found = _with_coverage(found, language.words)
    value, before = F.col("value"), F.col("before")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]++", "a"), "[A-Z]++", "b"), "[0-9]++", "c")
    flag = lambda c: c.cast("double")
    return found.withColumns(
        {
            "length": F.length(value).cast("double"),
            "digits": _share(value, "[0-9]"),
            "capitals": _share(value, "[A-Z]"),
            "changes": F.length(kinds) / F.length(value),
            "transitions": _likelihood(value, language.transitions),
            "vowels": _share(value, "(?i)[aeiou]"),
            "variety": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
            "in_path": flag(before.rlike(r"[/\\.@]$") | F.col("after").rlike(r"^[/\\@]|^\.[a-z]") | value.rlike("/.*/")),
            "credential_near": flag(before.rlike(f"(?i){CREDENTIAL_NAMES}")),
            "assigned": flag(before.rlike(rf"(?i)({CREDENTIAL_NAMES})[\"']? ?[=:] ?[\"']?$")),
            "harmless_near": flag(before.rlike(f"(?i){HARMLESS_NAMES}")),
        }
    )


def certain_labels(found: DataFrame) -> DataFrame:
    """Adds label: 1.0 for secrets and 0.0 for others where form or place leave no doubt, else null.

    Secrets have an issuer's form, or are random-looking and assigned to a credential's name. Plain
    numbers, values in paths, and values named as checksums or placeholders are none.
    """
    value, before = F.col("value"), F.col("before")
    named = before.rlike(rf"(?i)({CREDENTIAL_NAMES})[\"']? ?[=:] ?[\"']?$")
    random_like = (_share(value, "[0-9]") >= 0.15) & (_share(value, f"(?i){COMMON_PARTS}") == 0)
    harmless = value.rlike("^[0-9+/_-]+$") | before.rlike(rf"(?i)({HARMLESS_NAMES})[\"']? ?[=: ] ?[\"']?$") | (before.rlike(r"[/\\]$") & ~named)
    secret = value.rlike(ISSUED_FORMS) | (named & random_like)
    return found.withColumn("label", F.when(secret, 1.0).when(harmless | (named & value.rlike("(?i)^(your|example|change|x{4})")), 0.0))


def fit(findings: DataFrame, most: int = 20000, trees: int = 20, depth: int = 6) -> PipelineModel | None:
    """A forest from findings with the columns of ``FEATURES`` and label (1.0 secret, 0.0 not, null unknown).

    Learns from about ``most`` findings of each label at most, drawn by a hash of their value. None
    if one of the labels is missing: then there is nothing to tell apart.
    """
    known = findings.where("label is not null")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    share = F.when(F.col("label") == 1, min(1.0, most / counts[1.0])).otherwise(min(1.0, most / counts[0.0]))
    drawn = known.where(F.pmod(F.xxhash64("value", "before"), F.lit(1_000_000)) < share * 1_000_000)
    weight = F.when(F.col("label") == 1, counts[0.0] / counts[1.0]).otherwise(1.0)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(drawn.withColumn("weight", weight))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=1, weightCol="weight", seed=17)
    return forest.fit(rows.select("features", "label", "weight").orderBy("features", "label"))


def judge(found: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """Adds score, the share of the forest that takes a candidate for a secret; without a forest, its certain label, else 1 if it is assigned to a credential's name."""
    if model is None:
        return found.withColumn("score", F.coalesce("label", "assigned"))
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
    return scored.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def find_secrets(documents: DataFrame, threshold: float = 0.5, labelled: DataFrame | None = None) -> DataFrame:
    """Secrets in whole texts of documents (doc_id, text).

    ``labelled`` has findings that someone has judged: value, before and after (up to 32 characters
    on either side) and label (1.0 for secrets, else 0.0); rows without value or label don't count. Without it, or if it lacks one of the two
    labels, ``certain_labels`` of the documents' own findings take its place.

    Returns doc_id, start, end (code points, end exclusive), value and score, one row per secret;
    documents without any, with null or empty texts have no rows, repeated rows have theirs each.
    Other columns are ignored.
    """
    return _secrets(documents, threshold, labelled).select("doc_id", "start", "end", "value", "score")


def _secrets(documents: DataFrame, threshold: float, labelled: DataFrame | None) -> DataFrame:
    """The candidates that are judged to be secrets."""
    language = learn_language(documents)
    found = scratch_table(certain_labels(with_features(scratch_table(candidates(documents), "secrets"), language)), "secrets")
    model = None
    if labelled is not None:
        beside = [F.coalesce(c, F.lit("")).alias(c) for c in ("before", "after")]
        judged = labelled.where("value != '' and label is not null").select("value", *beside, F.col("label").cast("double").alias("label"))
        model = fit(scratch_table(with_features(judged, language), "secrets"))
    return judge(found, model or fit(found)).where(F.col("score") >= threshold)


def mask_secrets(documents: DataFrame, threshold: float = 0.5, labelled: DataFrame | None = None) -> DataFrame:
    """The documents with every secret in their text replaced by ``[secret]`` where it stands; all rows and columns stay.

    The same word elsewhere in a text stays, and rows that share a doc_id are masked by their own texts.
    ``labelled`` is as in ``find_secrets``.
    """
    secrets = _secrets(documents, threshold, labelled).groupBy(F.col("doc_id").alias("_secret_doc"), F.col("text_key").alias("_secret_text"))
    secrets = scratch_table(secrets.agg(F.collect_set("place").alias("_secrets")), "secrets")
    found = F.regexp_extract_all("text", F.lit(CANDIDATES), F.lit(0))
    shown = F.transform(found, lambda value, place: F.when(F.array_contains("_secrets", place), MASK).otherwise(value))
    # The text between the candidates, each piece followed by its candidate.
    pieces = F.zip_with(F.split("text", CANDIDATES, -1), shown, lambda between, value: F.concat(F.coalesce(between, F.lit("")), F.coalesce(value, F.lit(""))))
    own = documents["doc_id"].eqNullSafe(F.col("_secret_doc")) & (F.xxhash64(documents["text"]) == F.col("_secret_text"))
    masked = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    return documents.join(secrets, own, "left").withColumn("text", masked).select(*documents.columns)
