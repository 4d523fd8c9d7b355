"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. One binary classifier per bit tells the languages whose
codeword has a 1 there from the others by the letter sequences of a text. A text's language is
the one whose codeword the classifiers' answers fit best, each answer weighted by its margin.
If two codewords fit almost equally well, the answer is ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.llm.word_blocks import text_blocks

UNDETERMINED = "und"
#: Scores below this are ambiguous: the two best languages fit the text almost equally well.
AMBIGUOUS = 0.55
_SYMBOLS = 64
_FEATURES = _SYMBOLS**3
#: Texts are read in blocks of so many bytes, each of which needs about twenty bytes of memory.
_BLOCK_BYTES = 1 << 18

#: Symbols of letter sequences: 0 for all that is no letter, 1-26 for a-z, the rest for bytes beyond ASCII.
_SYMBOL = np.zeros(256, dtype=np.uint8)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = 27 + np.arange(128) % (_SYMBOLS - 27)


@dataclass(frozen=True)
class LanguageModel:
    """languages; codewords (language x bit, of -1 and 1); weights (bit x letter sequence)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray


def codewords(count: int) -> np.ndarray:
    """Codewords of -1 and 1 for ``count`` languages, as rows.

    Up to six languages get every way to part them in two; more get four times as many columns as
    a plain binary number needs, the best spread of a fixed series of random draws.
    """
    if count <= 6:
        parts = np.arange(1, 1 << max(count - 1, 0))
        return np.where((parts[None, :] >> np.arange(count)[:, None]) & 1, 1, -1).astype(np.float32)
    rng, best, spread = np.random.default_rng(count), None, -1
    for _ in range(200):
        drawn = rng.choice(np.array([-1, 1], np.float32), (count, 4 * int(np.ceil(np.log2(count))) + 4))
        apart = drawn.shape[1] - drawn @ drawn.T
        np.fill_diagonal(apart, np.inf)
        if (np.abs(drawn.sum(0)) < count).all() and apart.min() > spread:
            best, spread = drawn, apart.min()
    return best


def _sequences(column: pa.Array):
    """Blocks of a text column with the number of each three-letter sequence and where each row's begin."""
    for block in text_blocks(pc.utf8_lower(column), _BLOCK_BYTES):
        symbols = _SYMBOL[block.data]
        before, after = np.zeros((2, len(symbols)), np.uint8)
        before[1:], after[:-1] = symbols[:-1], symbols[1:]
        starts = block.offsets[1:-1]
        before[starts[starts < len(symbols)]] = after[starts[starts > 0] - 1] = 0
        numbers = before.astype(np.int32)
        for following in (symbols, after):
            numbers *= _SYMBOLS
            numbers += following
        yield block, numbers, symbols > 0


def _count(batches):
    """Counts of letter sequences per language over a partition."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist())
        for block, numbers, letter in _sequences(batch.column(1)):
            own = languages[block.first : block.last]
            of_letter = np.repeat(own, np.diff(block.offsets))
            for language in set(own):
                found = np.bincount(numbers[letter & (of_letter == language)], minlength=_FEATURES)
                counts[language] = counts.get(language, 0) + found
    for language, total in counts.items():
        yield pa.RecordBatch.from_pydict({"lang": [str(language)], "counts": pa.array([total.tobytes()], pa.binary())})


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", row_key: str = "doc_id", per_language: int = 4000, tasks: int = 8) -> LanguageModel:
    """Learn from at most about ``per_language`` documents of each language, drawn by a hash of ``row_key``.

    That bound keeps training as small for a large corpus as for a sample. Rows without text or
    language teach nothing.
    """
    rows = labelled.select(F.col(row_key).alias("k"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").count().collect()
    languages = sorted(r["lang"] for r in sizes)
    code = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((len(languages), 0), np.float32), np.zeros((0, _FEATURES), np.float32))
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, per_language / r["count"]))])
    drawn = rows.where(F.pmod(F.xxhash64("k", F.lit("language")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = {x: np.zeros(_FEATURES) for x in languages}
    for r in drawn.select("lang", "text").repartition(tasks).mapInArrow(_count, "lang string, counts binary").toLocalIterator():
        counts[r["lang"]] += np.frombuffer(r["counts"], np.int64)
    rates = np.stack([(counts[x] + 0.05) / (counts[x].sum() + 0.05 * _FEATURES) for x in languages])
    weights = np.empty((code.shape[1], _FEATURES), np.float32)
    for bit in range(code.shape[1]):
        one = code[:, bit] > 0
        weights[bit] = np.log(rates[one].mean(0)) - np.log(rates[~one].mean(0))
    return LanguageModel(languages, code, weights)


def decode(margins: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best language of each row of ``margins`` and its score.

    The loss of a codeword is the sum over its bits of log(1 + exp(-bit * margin)). The score
    compares the two smallest losses: 0.5 if they are equal, near 1 if the second is far off.
    """
    losses = np.logaddexp(0, -margins[:, None, :] * code[None, :, :]).sum(2)
    order = np.sort(losses, axis=1)
    return losses.argmin(1), 1 / (1 + np.exp(-np.minimum(order[:, 1] - order[:, 0], 50)))


def predict_language(text: Column, model: LanguageModel, spark) -> Column:
    """A struct of lang and score for a text column.

    A text that is null or has no letter gets ``und`` and 0; with a single known language every
    other text gets that one and 1, and with none ``und``.
    """
    known = spark.sparkContext.broadcast(model)

    def predict(column: pa.Array) -> pa.Array:
        m = known.value
        best, score = np.zeros(len(column), np.int64), np.ones(len(column))
        if len(m.weights):
            for block, numbers, letter in _sequences(column):
                # Only the letters count, so each row's begin among them is needed.
                numbers, begin = numbers[letter], np.concatenate([[0], np.cumsum(letter)])[block.offsets]
                seen = np.diff(begin)
                margins = np.zeros((len(seen), len(m.weights)))
                for bit, weights in enumerate(m.weights):
                    margins[seen > 0, bit] = np.add.reduceat(weights[numbers], begin[:-1][seen > 0], dtype=np.float64) if len(numbers) else 0
                margins /= np.sqrt(np.maximum(seen, 1))[:, None]
                best[block.first : block.last], score[block.first : block.last] = decode(margins, m.codewords)
        names = pa.array([*m.languages, UNDETERMINED]).take(pa.array(best if m.languages else np.zeros(len(column), np.int64)))
        return pa.StructArray.from_arrays([names, pa.array(score if m.languages else score * 0)], ["lang", "score"])

    answer = F.arrow_udf(predict, "lang string, score double").asNondeterministic()(text)
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), answer).otherwise(nothing)


def held_out(row_key: Column) -> Column:
    """True for the fifth of the rows, by a checksum of the key, that training never sees; false without a key."""
    return F.coalesce(F.crc32(row_key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Predicted language of every document from its text alone.

    Training uses rows with a language, a key and ``held_out`` false. Returns doc_id, held_out,
    lang_pred, score and ambiguous, one row per input row (repeated rows stay repeated); other
    input columns are ignored. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    model = fit(documents.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    told = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict_language(F.col("text"), model, spark).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), F.col("told.score").alias("score"), (F.col("told.score") < AMBIGUOUS).alias("ambiguous"))


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents, unchanged, whose language is neither undetermined nor ambiguous."""
    spark = documents.sparkSession
    model = fit(documents.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    told = documents.withColumn("_told_language", predict_language(F.col("text"), model, spark))
    return told.where(F.col("_told_language.score") >= AMBIGUOUS).drop("_told_language")
