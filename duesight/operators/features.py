"""Per-loan features of the period: summaries, best and latest outcomes, connections, durations.

Each feature is one aggregation keyed by loan (or loan and channel) over the
attempt table. Top-1 choices use ``first_by`` so they combine map-side with
the counts of the same grouping; the result then keeps cohort loans by an
inner join on the unique loan key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, TimestampNTZType

from duesight.functions.ordering import asc, desc, first_by
from duesight.functions.text import is_blank, true_
from duesight.operators.attempts import BLASTER, CHANNEL_ORDER, CHANNEL_PRIORITY, VOICE, WHATSAPP
from duesight.operators.context import ReportContext


def channel_case(mapping: dict[str, int]) -> Column:
    expr = None
    for name, value in mapping.items():
        expr = F.when(F.col("channel") == name, F.lit(value)) if expr is None else expr.when(F.col("channel") == name, F.lit(value))
    return expr


def _count_if(pred: Column) -> Column:
    return F.count(F.when(pred, F.lit(1)))


def _any_int(pred: Column) -> Column:
    return F.max(F.coalesce(pred, F.lit(False)).cast("int"))


def _status(n: Column) -> tuple[Column, Column]:
    connected = n > 0
    return (
        F.when(connected, F.lit("Connected")).otherwise(F.lit("Not Connected")),
        F.when(connected, F.lit(1)).otherwise(F.lit(0)),
    )


def _label_order() -> list:
    return [desc("attempt_date", DateType()), desc("queue_id", LongType()), asc("label", StringType())]


def attempt_totals(ctx: ReportContext) -> DataFrame:
    """Sum of dial tries per loan for voice and Blaster (a row with 3 tries adds 3)."""
    calls = ctx.plain_attempts.where(F.col("channel").isin(VOICE, BLASTER))
    agg = calls.groupBy("loan_mst_id").agg(
        F.coalesce(F.sum(F.when(F.col("channel") == VOICE, F.col("tries"))), F.lit(0)).cast("long").alias("voice_tries"),
        F.coalesce(F.sum(F.when(F.col("channel") == BLASTER, F.col("tries"))), F.lit(0)).cast("long").alias("blaster_tries"),
    )
    return ctx.per_loan(agg)


def voice_summary(ctx: ReportContext) -> DataFrame:
    """Per loan: last call date, call rows (call id not required), connects, status, latest label."""
    calls = ctx.all_attempts.where(F.col("channel") == VOICE)
    cn_nc, cn_flag = _status(F.col("connected_count"))
    agg = calls.groupBy("loan_mst_id").agg(
        F.to_date(F.max("created_date")).alias("calling_date"),
        F.count(F.lit(1)).alias("call_attempts"),
        _count_if(F.col("connected")).alias("connected_count"),
        first_by(_label_order(), where=F.col("logged"), label=F.col("label")).alias("w"),
    )
    out = agg.select(
        "loan_mst_id", "calling_date", "call_attempts", "connected_count",
        cn_nc.alias("cn_nc"), cn_flag.alias("cn_flag"), F.col("w.label").alias("latest_label"),
    )
    return ctx.per_loan(out)


def whatsapp_summary(ctx: ReportContext) -> DataFrame:
    """Per loan: last send date, messages, read-or-replied messages, status, latest label."""
    msgs = ctx.period_attempts.where(F.col("channel") == WHATSAPP)
    cn_nc, cn_flag = _status(F.col("connected_count"))
    agg = msgs.groupBy("loan_mst_id").agg(
        F.to_date(F.max("created_date")).alias("sent_date"),
        F.count(F.lit(1)).alias("attempts"),
        _count_if(true_("is_read") | true_("received_after_send")).alias("connected_count"),
        first_by(_label_order(), label=F.col("label")).alias("w"),
    )
    out = agg.select(
        "loan_mst_id", "sent_date", "attempts", "connected_count",
        cn_nc.alias("cn_nc"), cn_flag.alias("cn_flag"), F.col("w.label").alias("latest_label"),
    )
    return ctx.per_loan(out)


def blaster_summary(ctx: ReportContext) -> DataFrame:
    """Per loan: last Blaster call date, calls, connects, status, latest label."""
    calls = ctx.period_attempts.where(F.col("channel") == BLASTER)
    cn_nc, cn_flag = _status(F.col("connected_count"))
    agg = calls.groupBy("loan_mst_id").agg(
        F.to_date(F.max("created_date")).alias("calling_date"),
        F.count(F.lit(1)).alias("attempts"),
        _count_if(F.col("connected")).alias("connected_count"),
        first_by(_label_order(), label=F.col("label")).alias("w"),
    )
    out = agg.select(
        "loan_mst_id", "calling_date", "attempts", "connected_count",
        cn_nc.alias("cn_nc"), cn_flag.alias("cn_flag"), F.col("w.label").alias("latest_label"),
    )
    return ctx.per_loan(out)


def best_disposition(ctx: ReportContext, label: str = "label", rank: str = "rank_val", category: str = "category") -> DataFrame:
    """Best attempt per loan: lowest rank, connected first, calls before messages,
    latest day, greatest queue id (messages count as having none), then label and text."""
    att = ctx.period_attempts
    is_wa = F.col("channel") == WHATSAPP
    queue_key = F.when(~is_wa, F.col("queue_id"))
    source_text = F.when(~is_wa, F.col("text"))
    agg = att.groupBy("loan_mst_id").agg(
        first_by(
            [
                asc(rank, DoubleType()),
                desc("connected", BooleanType()),
                asc(channel_case(CHANNEL_PRIORITY), IntegerType()),
                desc("attempt_date", DateType()),
                desc(queue_key, LongType(), nulls_last=True),
                asc(label, StringType()),
                asc(source_text, StringType(), nulls_last=True),
            ],
            best_disposition=F.col(label),
            best_category=F.col(category),
            best_rank=F.col(rank),
            best_channel=F.col("channel"),
            best_date=F.col("attempt_date"),
            best_source_text=source_text,
        ).alias("w")
    )
    cols = ["best_disposition", "best_category", "best_rank", "best_channel", "best_date", "best_source_text"]
    return ctx.per_loan(agg.select("loan_mst_id", *[F.col(f"w.{c}").alias(c) for c in cols]))


def latest_disposition(ctx: ReportContext, label: str = "label", category: str = "category") -> DataFrame:
    """Most recent attempt with a non-blank label: latest day, then channel order
    (voice, WhatsApp, Blaster), latest time, greatest queue id, smallest label."""
    att = ctx.period_attempts.where(~is_blank(F.col(label)))
    agg = att.groupBy("loan_mst_id").agg(
        first_by(
            [
                desc("attempt_date", DateType()),
                asc(channel_case(CHANNEL_ORDER), IntegerType()),
                desc("created_date", TimestampNTZType()),
                desc("queue_id", LongType(), nulls_last=True),
                asc(label, StringType()),
            ],
            latest_disposition=F.col(label),
            latest_category=F.col(category),
            latest_channel=F.col("channel"),
            latest_date=F.col("attempt_date"),
        ).alias("w")
    )
    cols = ["latest_disposition", "latest_category", "latest_channel", "latest_date"]
    return ctx.per_loan(agg.select("loan_mst_id", *[F.col(f"w.{c}").alias(c) for c in cols]))


def latest_channel_disposition(ctx: ReportContext, label: str = "label", rank: str = "rank_val", category: str = "category") -> DataFrame:
    """Per loan and channel: the latest day's attempt, connected and better-ranked first."""
    agg = ctx.period_attempts.groupBy("loan_mst_id", "channel").agg(
        first_by(
            [
                desc("attempt_date", DateType()),
                desc("connected", BooleanType()),
                asc(rank, DoubleType()),
                asc(label, StringType()),
                asc(category, StringType()),
            ],
            label=F.col(label),
            category=F.col(category),
            rank_val=F.col(rank),
            connected=F.col("connected"),
            attempt_date=F.col("attempt_date"),
        ).alias("w")
    )
    cols = ["label", "category", "rank_val", "connected", "attempt_date"]
    return ctx.per_loan(agg.select("loan_mst_id", "channel", *[F.col(f"w.{c}").alias(c) for c in cols]))


def _wa_with_flags(ctx: ReportContext, base: DataFrame) -> DataFrame:
    """WhatsApp attempts with ``responded`` (a valid reply names the message) and its latest reply time."""
    flags = ctx.whatsapp_flags.select(
        F.col("whatsapp_queue_id").alias("queue_id"), F.lit(True).alias("responded"), "latest_response_datetime"
    )
    return base.join(flags, "queue_id", "left").withColumn("responded", true_("responded"))


def connection_flags(ctx: ReportContext) -> DataFrame:
    """Per attempted loan: attempted (1), connected anywhere, by voice, by Blaster."""
    wa = _wa_with_flags(ctx, ctx.plain_attempts.where(F.col("channel") == WHATSAPP))
    wa_conn = wa.select("loan_mst_id", F.lit(WHATSAPP).alias("channel"),
                        (true_("is_read") | true_("received_after_send") | F.col("responded")).alias("conn"))
    calls = ctx.plain_attempts.where(F.col("channel") != WHATSAPP).select("loan_mst_id", "channel", F.col("connected").alias("conn"))
    both = calls.unionByName(wa_conn)
    agg = both.groupBy("loan_mst_id").agg(
        F.lit(1).alias("unique_total_attempt"),
        _any_int(F.col("conn")).alias("unique_total_connect"),
        _any_int((F.col("channel") == VOICE) & F.col("conn")).alias("voice_connected"),
        _any_int((F.col("channel") == BLASTER) & F.col("conn")).alias("blaster_connected"),
    )
    return ctx.per_loan(agg)


def whatsapp_connected(ctx: ReportContext) -> DataFrame:
    """Per loan sent a message: any message read, replied to or answered."""
    wa = _wa_with_flags(ctx, ctx.plain_attempts.where(F.col("channel") == WHATSAPP))
    agg = wa.groupBy("loan_mst_id").agg(
        _any_int(true_("is_read") | true_("received_after_send") | F.col("responded")).alias("wa_connected")
    )
    return ctx.per_loan(agg)


def whatsapp_funnel(ctx: ReportContext) -> DataFrame:
    """Per loan: messages sent, delivered, read and connected (read equals connected)."""
    wa = _wa_with_flags(ctx, ctx.plain_attempts.where(F.col("channel") == WHATSAPP))
    read = true_("is_read") | true_("received_after_send") | F.col("responded")
    delivered = read | true_("is_delivered")
    agg = wa.groupBy("loan_mst_id").agg(
        F.count(F.lit(1)).alias("sent_count"),
        _count_if(delivered).alias("delivered_count"),
        _count_if(read).alias("read_count"),
        _count_if(read).alias("connected_count"),
    )
    return ctx.per_loan(agg)


def last_connected(ctx: ReportContext) -> DataFrame:
    """Latest connection date per loan and its channel (voice, WhatsApp, Blaster on ties).

    WhatsApp connects on the send date when read or replied to, and on the
    latest reply date (which may fall after the period) when answered.
    """
    calls = ctx.plain_attempts.where((F.col("channel") != WHATSAPP) & F.col("connected")).select(
        "loan_mst_id", "channel", F.col("attempt_date").alias("event_date")
    )
    wa = _wa_with_flags(ctx, ctx.plain_attempts.where(F.col("channel") == WHATSAPP))
    read = wa.where(true_("is_read") | true_("received_after_send")).select(
        "loan_mst_id", "channel", F.col("attempt_date").alias("event_date")
    )
    answered = wa.where(F.col("responded")).select(
        "loan_mst_id", "channel", F.to_date("latest_response_datetime").alias("event_date")
    )
    events = calls.unionByName(read).unionByName(answered)
    agg = events.groupBy("loan_mst_id").agg(
        first_by(
            [desc("event_date", DateType()), asc(channel_case(CHANNEL_ORDER), IntegerType())],
            last_connected_date=F.col("event_date"),
            last_connected_channel=F.col("channel"),
        ).alias("w")
    )
    return ctx.per_loan(agg.select("loan_mst_id", "w.last_connected_date", "w.last_connected_channel"))


def last_call_duration(ctx: ReportContext) -> DataFrame:
    """Raw duration of the newest connected call (voice before Blaster on equal times)."""
    calls = ctx.plain_attempts.where((F.col("channel") != WHATSAPP) & F.col("connected"))
    agg = calls.groupBy("loan_mst_id").agg(
        first_by(
            [
                desc("created_date", TimestampNTZType()),
                asc(channel_case(CHANNEL_ORDER), IntegerType()),
                desc("queue_id", LongType()),
                desc("duration", IntegerType(), nulls_last=True),
            ],
            d=F.col("duration"),
        ).alias("w")
    )
    return ctx.per_loan(agg.select("loan_mst_id", F.col("w.d").alias("last_connected_call_duration")))


def max_call_duration(ctx: ReportContext) -> DataFrame:
    """Longest connected call (unknown as 0) over voice and Blaster, and over voice alone."""
    calls = ctx.plain_attempts.where((F.col("channel") != WHATSAPP) & F.col("connected"))
    d = F.coalesce(F.col("duration"), F.lit(0))
    agg = calls.groupBy("loan_mst_id").agg(
        F.max(d).alias("max_connected_duration"),
        F.max(F.when(F.col("channel") == VOICE, d)).alias("max_voice_duration"),
    )
    return ctx.per_loan(agg)


def latest_connected_call(ctx: ReportContext) -> DataFrame:
    """Conclusion and recording of the newest connected voice call."""
    calls = ctx.plain_attempts.where((F.col("channel") == VOICE) & F.col("connected"))
    agg = calls.groupBy("loan_mst_id").agg(
        first_by(
            [
                desc("created_date", TimestampNTZType()),
                desc("queue_id", LongType()),
                asc("conclusion", StringType(), nulls_last=True),
                asc("recording", StringType()),
            ],
            voicebot_queue_id=F.col("queue_id"),
            created_date=F.col("created_date"),
            conclusion=F.col("conclusion"),
            recording=F.col("recording"),
        ).alias("w")
    )
    cols = ["voicebot_queue_id", "created_date", "conclusion", "recording"]
    return ctx.per_loan(agg.select("loan_mst_id", *[F.col(f"w.{c}").alias(c) for c in cols]))


def daily_dispositions(ctx: ReportContext, label: str = "label") -> DataFrame:
    """Per loan and call day, the label of that day's last call, matched by queue id alone.

    The match fans out: every call carrying the last call's queue id (any loan
    or day) contributes a row with its own label, as the report does.
    """
    # The last call per (loan, day) is chosen before cohort loans are kept, so a hot loan is
    # combined map-side; the labels of all cohort calls then join on queue id.
    last = ctx.plain_attempts.where(F.col("channel") == VOICE).groupBy("loan_mst_id", "attempt_date").agg(
        first_by([desc("created_date", TimestampNTZType()), desc("queue_id", LongType())], q=F.col("queue_id")).alias("w")
    ).select("loan_mst_id", "attempt_date", F.col("w.q").alias("voicebot_queue_id"))
    last = ctx.per_loan(last)
    labels = ctx.attempts.where(F.col("channel") == VOICE).select(F.col("queue_id").alias("voicebot_queue_id"), F.col(label).alias("label"))
    return last.join(labels, "voicebot_queue_id", "inner").select("loan_mst_id", "attempt_date", "voicebot_queue_id", "label")
