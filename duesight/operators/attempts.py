"""One table of contact attempts across the three channels.

Every channel conforms to the same columns, so best/latest/connection
features are plain groupings of one table instead of per-channel copies.
Eligibility and the period bound are row filters that reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.config import ReportRequest
from duesight.functions.text import has_recording, strip_edges, true_
from duesight.operators.common import in_days

VOICE, WHATSAPP, BLASTER = "VoiceBot", "WhatsApp", "Blaster"
CHANNEL_ORDER = {VOICE: 1, WHATSAPP: 2, BLASTER: 3}
# Priority of a channel when two attempts rank equally: calls before messages.
CHANNEL_PRIORITY = {VOICE: 1, WHATSAPP: 2, BLASTER: 1}

ATTEMPT_LOG_COLUMNS = [
    "channel",
    "queue_id",
    "loan_mst_id",
    "created_date",
    "attempt_date",
    "tries",
    "duration",
    "connected",
    "text",
]

# The wide attempt table keeps what later features read.
WIDE_COLUMNS = ATTEMPT_LOG_COLUMNS + [
    "campaign_mst_id",
    "deposition",
    "reason",
    "recording",
    "conclusion",
    "is_delivered",
    "is_read",
    "received_after_send",
    "disbursement_id",
]


def _period(df: DataFrame, request: ReportRequest) -> DataFrame:
    return df.where((F.col("bank_mst_id") == request.tenant) & in_days(F.col("created_date"), request.start_date, request.end_date))


def whatsapp_eligible(sends: DataFrame) -> DataFrame:
    return sends.where(true_("is_sent"))


def blaster_eligible(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("call_tried") > 0)


def voice_attempts(calls: DataFrame, request: ReportRequest, with_unlogged: bool = False) -> DataFrame:
    """Period voice calls with tries; ``logged`` marks those that also carry a call id.

    The voice summary counts calls without testing the call id, every other
    feature reads only logged calls; ``with_unlogged`` keeps both in one scan.
    """
    rows = _period(calls, request).where(F.col("call_tried") > 0)
    logged = F.coalesce(F.col("call_id") != "", F.lit(False))
    if not with_unlogged:
        rows = rows.where(logged)
    return rows.select(
        F.lit(VOICE).alias("channel"),
        F.col("voicebot_queue_id").alias("queue_id"),
        "loan_mst_id",
        "created_date",
        F.to_date("created_date").alias("attempt_date"),
        F.col("call_tried").alias("tries"),
        F.col("call_duration").alias("duration"),
        has_recording("recording").alias("connected"),
        F.col("extra_column1").alias("text"),
        "campaign_mst_id",
        "deposition",
        F.col("extra_column2").alias("reason"),
        "recording",
        "conclusion",
        F.lit(None).cast("boolean").alias("is_delivered"),
        F.lit(None).cast("boolean").alias("is_read"),
        F.lit(None).cast("boolean").alias("received_after_send"),
        "disbursement_id",
        logged.alias("logged"),
    )


def whatsapp_attempts(sends: DataFrame, request: ReportRequest) -> DataFrame:
    rows = whatsapp_eligible(_period(sends, request))
    text = F.col("extra_column2")
    return rows.select(
        F.lit(WHATSAPP).alias("channel"),
        F.col("whatsapp_queue_id").alias("queue_id"),
        "loan_mst_id",
        "created_date",
        F.to_date("created_date").alias("attempt_date"),
        F.lit(None).cast("int").alias("tries"),
        F.lit(None).cast("int").alias("duration"),
        F.coalesce(strip_edges(text) != "", F.lit(False)).alias("connected"),
        text.alias("text"),
        "campaign_mst_id",
        F.lit(None).cast("string").alias("deposition"),
        F.col("extra_column3").alias("reason"),
        F.lit(None).cast("string").alias("recording"),
        F.lit(None).cast("string").alias("conclusion"),
        "is_delivered",
        "is_read",
        "received_after_send",
        "disbursement_id",
        F.lit(True).alias("logged"),
    )


def blaster_attempts(calls: DataFrame, request: ReportRequest) -> DataFrame:
    rows = blaster_eligible(_period(calls, request))
    return rows.select(
        F.lit(BLASTER).alias("channel"),
        F.col("blaster_queue_id").alias("queue_id"),
        "loan_mst_id",
        "created_date",
        F.to_date("created_date").alias("attempt_date"),
        F.col("call_tried").alias("tries"),
        F.col("call_duration").alias("duration"),
        true_("call_connected").alias("connected"),
        F.col("extra_column1").alias("text"),
        F.lit(None).cast("long").alias("campaign_mst_id"),
        F.lit(None).cast("string").alias("deposition"),
        F.lit(None).cast("string").alias("reason"),
        "recording",
        "conclusion",
        F.lit(None).cast("boolean").alias("is_delivered"),
        F.lit(None).cast("boolean").alias("is_read"),
        F.lit(None).cast("boolean").alias("received_after_send"),
        "disbursement_id",
        F.lit(True).alias("logged"),
    )


def period_attempts(sources, request: ReportRequest, with_unlogged: bool = False) -> DataFrame:
    """Eligible period attempts of the tenant on all three channels, any loan (wide form)."""
    return (
        voice_attempts(sources["voice_calls"], request, with_unlogged)
        .unionByName(whatsapp_attempts(sources["whatsapp_sends"], request))
        .unionByName(blaster_attempts(sources["blaster_calls"], request))
    )


def with_stand_in_labels(attempts: DataFrame, rules) -> DataFrame:
    """Attach the lookup-only label (``label``, ``rank_val``, ``category``) of each attempt's text."""
    return rules.resolve(attempts, F.col("text"), F.col("connected"))


def restrict_to_cohort(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Row-level restriction to cohort loans (semi join; AQE splits a skewed loan)."""
    return df.join(cohort.select("loan_mst_id"), "loan_mst_id", "left_semi")


def keep_cohort_keys(per_loan: DataFrame, cohort: DataFrame) -> DataFrame:
    """Restrict an already aggregated per-loan table to cohort loans.

    An inner join with the (unique) cohort loan ids: unlike a semi join, the
    optimizer does not push it beneath the aggregate, so the aggregate keeps
    its map-side combine and a hot loan is reduced before any shuffle.
    """
    return per_loan.join(cohort.select("loan_mst_id"), "loan_mst_id", "inner")


def attempt_log(sources, request: ReportRequest, cohort: DataFrame) -> DataFrame:
    """Eligible period attempts on cohort loans, one row per source row, in the log's columns."""
    return restrict_to_cohort(period_attempts(sources, request), cohort).select(*ATTEMPT_LOG_COLUMNS)


def lookback_attempts(sources, request: ReportRequest) -> DataFrame:
    """Last month's voice and WhatsApp attempts in the look-back campaigns (no cohort filter).

    Voice calls need tries and a non-null call id (an empty id is allowed);
    WhatsApp messages must be sent.
    """
    lo, hi = request.lookback_start, request.lookback_end
    voice = sources["voice_calls"].where(
        (F.col("bank_mst_id") == request.tenant)
        & in_days(F.col("created_date"), lo, hi)
        & (F.col("call_tried") > 0)
        & F.col("call_id").isNotNull()
        & F.col("campaign_mst_id").isin(*request.voice_lookback_campaigns)
    )
    wa = sources["whatsapp_sends"].where(
        (F.col("bank_mst_id") == request.tenant)
        & in_days(F.col("created_date"), lo, hi)
        & true_("is_sent")
        & F.col("campaign_mst_id").isin(*request.whatsapp_lookback_campaigns)
    )
    cols = ["loan_mst_id", "campaign_mst_id", "created_date"]
    return voice.select(F.lit(VOICE).alias("channel"), F.col("voicebot_queue_id").alias("queue_id"), *cols).unionByName(
        wa.select(F.lit(WHATSAPP).alias("channel"), F.col("whatsapp_queue_id").alias("queue_id"), *cols)
    )
