"""Replies to attempts: validity, per-attempt reply flags, period replies and promises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from duesight.config import ReportRequest
from duesight.functions.ordering import desc, first_by
from duesight.operators.attempts import VOICE, WHATSAPP
from duesight.operators.common import in_days, join_by_id

RESPONSE_COLUMNS = [
    "response_id",
    "loan_mst_id",
    "voicebot_queue_id",
    "whatsapp_queue_id",
    "status",
    "promise_date_time",
    "response_date_time",
]


def valid_responses(responses: DataFrame, request: ReportRequest) -> DataFrame:
    """Tenant replies with a status that is neither null, empty nor Terminated (any date)."""
    return responses.where(
        (F.col("bank_mst_id") == request.tenant)
        & F.col("status").isNotNull()
        & ~F.col("status").isin(*request.ignored_statuses)
    )


def _any(pred: Column) -> Column:
    return F.coalesce(F.max(F.coalesce(pred, F.lit(False)).cast("int")), F.lit(0))


def _status_flags(request: ReportRequest) -> dict[str, Column]:
    st = F.col("status")
    promise = st.isin(*request.promise_statuses)
    return {
        "has_paid": _any(st.isin(*request.paid_statuses)),
        "has_denied": _any(st.isin(*request.denied_statuses)),
        "has_ptp": _any(promise),
        "promise_datetime": F.max(F.when(promise, F.col("promise_date_time"))),
    }


def voice_call_durations(voice_attempts: DataFrame) -> DataFrame:
    """Longest duration (unknown as 0) per voice queue id."""
    return voice_attempts.groupBy(F.col("queue_id").alias("voicebot_queue_id")).agg(
        F.max(F.coalesce("duration", F.lit(0))).alias("max_duration")
    )


def voice_response_flags(responses: DataFrame, voice_attempts: DataFrame, request: ReportRequest) -> DataFrame:
    """Per voice queue id that lasted over the threshold and has a valid reply: paid/denied/promise flags."""
    flags = (
        valid_responses(responses, request)
        .where(F.col("voicebot_queue_id").isNotNull())
        .groupBy("voicebot_queue_id")
        .agg(*[c.alias(n) for n, c in _status_flags(request).items()])
    )
    long_calls = voice_call_durations(voice_attempts).where(F.col("max_duration") > request.response_min_call_seconds)
    return flags.join(long_calls.select("voicebot_queue_id"), "voicebot_queue_id", "inner").select(
        "voicebot_queue_id", "has_paid", "has_denied", "has_ptp", "promise_datetime"
    )


def whatsapp_response_flags(responses: DataFrame, wa_attempts: DataFrame, request: ReportRequest) -> DataFrame:
    """Per sent WhatsApp message with a valid reply: flags, latest promise and latest reply time."""
    flags = (
        valid_responses(responses, request)
        .where(F.col("whatsapp_queue_id").isNotNull())
        .groupBy("whatsapp_queue_id")
        .agg(
            F.lit(1).alias("has_any_response"),
            *[c.alias(n) for n, c in _status_flags(request).items()],
            F.max("response_date_time").alias("latest_response_datetime"),
        )
    )
    sent = wa_attempts.select(F.col("queue_id").alias("whatsapp_queue_id"))
    return flags.join(sent, "whatsapp_queue_id", "left_semi").select(
        "whatsapp_queue_id", "has_any_response", "has_paid", "has_denied", "has_ptp", "promise_datetime", "latest_response_datetime"
    )


def period_responses(responses: DataFrame, cohort: DataFrame, voice_attempts: DataFrame, request: ReportRequest) -> DataFrame:
    """Valid cohort replies dated in the period, minus those on voice calls too short to count.

    A reply is dropped only when its voice queue id belongs to a period call
    whose longest duration is at or under the threshold; unknown calls pass.
    """
    rows = valid_responses(responses, request).where(
        in_days(F.col("response_date_time"), request.start_date, request.end_date)
    ).join(cohort.select("loan_mst_id"), "loan_mst_id", "left_semi")
    short = voice_call_durations(voice_attempts).where(F.col("max_duration") <= request.response_min_call_seconds)
    kept = join_by_id(rows, short.select("voicebot_queue_id"), "voicebot_queue_id", "response_id", "left_anti")
    return kept.select(*RESPONSE_COLUMNS)


def promise_counts(period_rows: DataFrame, request: ReportRequest) -> DataFrame:
    """Promises per loan by voice and by WhatsApp; a reply naming both ids counts twice."""
    rows = period_rows.where(F.col("status").isin(*request.promise_statuses))
    return rows.groupBy("loan_mst_id").agg(
        F.count("voicebot_queue_id").alias("voice_ptp_count"),
        F.count("whatsapp_queue_id").alias("wa_ptp_count"),
    ).withColumn("total_ptp", F.col("voice_ptp_count") + F.col("wa_ptp_count"))


def latest_response(period_rows: DataFrame, queue_ids: bool = False) -> DataFrame:
    """Newest reply per loan overall ('all'), on voice calls and on WhatsApp messages, with the ids of its attempts if asked for.

    Each reply is tagged with the scopes it belongs to and one aggregation by
    (loan, scope) picks the newest, so the three scopes share one shuffle.
    """
    scopes = F.array_compact(
        F.array(
            F.lit("all"),
            F.when(F.col("voicebot_queue_id").isNotNull(), F.lit(VOICE)),
            F.when(F.col("whatsapp_queue_id").isNotNull(), F.lit(WHATSAPP)),
        )
    )
    tagged = period_rows.withColumn("scope", F.explode(scopes))
    best = tagged.groupBy("loan_mst_id", "scope").agg(
        first_by(
            [desc("response_date_time", TimestampNTZType()), desc("response_id", LongType())],
            response_id=F.col("response_id"),
            status=F.col("status"),
            promise_date_time=F.col("promise_date_time"),
            response_date_time=F.col("response_date_time"),
            voicebot_queue_id=F.col("voicebot_queue_id"),
            whatsapp_queue_id=F.col("whatsapp_queue_id"),
        ).alias("w")
    )
    fields = ["response_id", "status", "promise_date_time", "response_date_time"] + ["voicebot_queue_id", "whatsapp_queue_id"] * queue_ids
    return best.select("loan_mst_id", "scope", *[F.col(f"w.{c}").alias(c) for c in fields])
