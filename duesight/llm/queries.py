"""The operators applied to whole tables with production settings, one function per result.

Each takes (spark, folder), reads ``<folder>/<table>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.llm import warc
from duesight.llm.language_id import identify_languages
from duesight.llm.license_scan import scan_licenses
from duesight.llm.line_quality import judge_documents
from duesight.llm.near_text import near_text_components
from duesight.llm.near_vectors import near_vectors
from duesight.llm.nearest_vectors import nearest_vectors
from duesight.llm.personal_data import find_personal_data
from duesight.llm.piece_sampling import sample_segmentations
from duesight.llm.secret_scan import find_secrets
from duesight.llm.source_mixing import mix_documents
from duesight.llm.whitening import whiten
from duesight.sources.sinks import run_dir

#: Sources weigh so much in turn, and the mix has half as many words again as the documents.
MIX_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives that store equal payloads once, and list what the archives hold."""
    path = run_dir(spark, "page_archive")
    warc.write_archive(warc.resolve_revisits(warc.page_records(_table(spark, folder, "pages"))), path)
    held = warc.read_archive(spark, path, payloads=False)
    return held.select(F.col("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def near_text_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word runs."""
    return near_text_components(_table(spark, folder, "documents"), width=3, percent=90)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of a label with a cosine of 0.93 or more."""
    return near_vectors(_table(spark, folder, "embeddings"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by place and with their hash instead of their value."""
    found = find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(_table(spark, folder, "documents"))


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two different segmentations of every document."""
    return sample_segmentations(_table(spark, folder, "documents"), tokenizer_file())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of all documents takes each one."""
    return mix_documents(_table(spark, folder, "documents"), MIX_WEIGHTS, MIX_SHARE)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its first four whitened components."""
    return whiten(_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether it stays once lines that are frequent in its source are gone."""
    judged = judge_documents(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_left")
