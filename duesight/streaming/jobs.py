"""Streaming jobs over append-only source folders.

Sources are read with their declared schemas as file streams (a folder, a
file or a glob); static inputs (cohort, rules, voice calls) are joined as
stream-static joins. No watermark is set: a late or out-of-order row still
updates its key, and state is bounded by the keys of one report period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from duesight.config import ReportRequest
from duesight.operators import attempts as at
from duesight.operators.responses import valid_responses, voice_call_durations
from duesight.operators.common import in_days, join_by_id
from duesight.sources.schemas import SCHEMAS
from duesight.sources.keyed_table import KeyedTable
from duesight.streaming.upsert import start_upsert


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _attempt_stream(spark, paths: dict[str, str], request: ReportRequest, max_files) -> DataFrame:
    voice = at.voice_attempts(read_stream(spark, paths["voice_calls"], "voice_calls", max_files), request)
    wa = at.whatsapp_attempts(read_stream(spark, paths["whatsapp_sends"], "whatsapp_sends", max_files), request)
    bl = at.blaster_attempts(read_stream(spark, paths["blaster_calls"], "blaster_calls", max_files), request)
    return voice.unionByName(wa).unionByName(bl)


ATTEMPT_COUNT_KEYS = ["loan_mst_id", "channel", "attempt_date"]


def attempt_stream_counts(spark, paths, request, cohort, table_path, checkpoint, max_files_per_trigger=None):
    """Keep per-loan, per-channel, per-day attempt, connection and try counts current.

    Returns the running query; the table at ``table_path`` holds the counts.
    """
    rows = _attempt_stream(spark, paths, request, max_files_per_trigger)
    agg = rows.groupBy(*ATTEMPT_COUNT_KEYS).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("connected"), F.lit(1))).alias("connected_attempts"),
        F.sum(F.coalesce(F.col("tries"), F.lit(0)).cast("long")).alias("tries_total"),
    )
    # Rows are combined first, so that a loan with very many calls is small when it meets the cohort.
    return start_upsert(at.keep_cohort_keys(agg, cohort), KeyedTable(spark, table_path, ATTEMPT_COUNT_KEYS), checkpoint)


def payment_upsert(spark, path, request, cohort, table_path, checkpoint, max_files_per_trigger=None):
    """Keep each account's period collection total and latest payment current."""
    pays = read_stream(spark, path, "loan_payments", max_files_per_trigger)
    rows = pays.where(
        (F.col("bank_mst_id") == request.tenant) & in_days(F.col("collected_date"), request.start_date, request.end_date)
    ).join(cohort.select("loan_mst_id"), "loan_mst_id", "left_semi")
    # The newest payment: latest time, then the larger amount, a missing amount losing.
    agg = rows.groupBy("disbursement_id").agg(
        F.sum("collected_amt").alias("sum_amt"),
        F.max(F.struct(F.col("collected_date"), F.col("collected_amt"))).alias("latest"),
    )
    out = agg.select(
        "disbursement_id",
        F.coalesce(F.col("sum_amt"), F.lit(0)).cast("decimal(18,2)").alias("total_collected"),
        F.to_date("latest.collected_date").alias("last_collection_date"),
        F.col("latest.collected_amt").alias("last_collected_amount"),
    )
    return start_upsert(out, KeyedTable(spark, table_path, ["disbursement_id"]), checkpoint)


def response_stream_latest(spark, path, request, cohort, voice_attempts, table_path, checkpoint, max_files_per_trigger=None):
    """Keep each loan's newest valid period reply current; an older late reply never wins."""
    replies = read_stream(spark, path, "attempt_responses", max_files_per_trigger)
    short = voice_call_durations(voice_attempts).where(F.col("max_duration") <= request.response_min_call_seconds)
    rows = (
        valid_responses(replies, request)
        .where(in_days(F.col("response_date_time"), request.start_date, request.end_date))
    )
    rows = join_by_id(rows, short.select("voicebot_queue_id"), "voicebot_queue_id", "response_id", "left_anti")
    agg = rows.groupBy("loan_mst_id").agg(
        F.max(F.struct("response_date_time", "response_id", "status", "promise_date_time")).alias("w")
    )
    out = agg.select("loan_mst_id", "w.response_id", "w.status", "w.promise_date_time", "w.response_date_time")
    return start_upsert(at.keep_cohort_keys(out, cohort), KeyedTable(spark, table_path, ["loan_mst_id"]), checkpoint)


ATTEMPT_COUNTS_SCHEMA = StructType(
    [
        StructField("loan_mst_id", LongType()),
        StructField("channel", StringType()),
        StructField("attempt_date", DateType()),
        StructField("attempts", LongType()),
        StructField("connected_attempts", LongType()),
        StructField("tries_total", LongType()),
    ]
)


def run_to_completion(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current(spark, table_path, schema) -> DataFrame:
    """The rows of a stream's table; an empty table if it has written none yet."""
    rows = KeyedTable(spark, table_path, []).read()
    return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.names)
