"""From raw documents to training sequences, in five stages.

Each stage takes (spark, documents, folder) and returns a DataFrame that is written as Parquet and
read again as the next one's documents. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesight.llm.graph import scratch_table
from duesight.llm.language_id import keep_identified
from duesight.llm.near_text import drop_near_copies
from duesight.llm.piece_sampling import segment_copies
from duesight.llm.queries import MIX_SHARE, MIX_WEIGHTS, tokenizer_file
from duesight.llm.secret_scan import mask_secrets
from duesight.llm.source_mixing import take_mix


def identify(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose language is undetermined or ambiguous."""
    return keep_identified(documents)


def deduplicate(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(documents)


def mask(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return mask_secrets(documents)


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the source weights ask for."""
    return take_mix(documents, MIX_WEIGHTS, MIX_SHARE)


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Segment each document into the pieces of the vocabulary, one sampled way per document and another for its copy."""
    return segment_copies(documents, tokenizer_file())


STAGES = [("identify", identify), ("deduplicate", deduplicate), ("mask", mask), ("mix", mix), ("encode", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = scratch_table(stage(spark, documents, folder), f"pipeline_{name}")
    return documents
