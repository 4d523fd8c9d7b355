"""Operational views for collection teams: dashboards, quarantines and follow-up lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.operators.attempts import BLASTER, VOICE, WHATSAPP
from duesight.operators.context import ReportContext


def daily_channel_activity(ctx: ReportContext) -> DataFrame:
    """Per day and channel: attempts, connected attempts, loans reached and loans connected."""
    # One row per loan first, so that loans are counted without copying every attempt.
    per_loan = ctx.per_loan(
        ctx.plain_attempts.groupBy("attempt_date", "channel", "loan_mst_id").agg(
            F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("connected"), F.lit(1))).alias("connected")
        )
    )
    return per_loan.groupBy("attempt_date", "channel").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("connected").alias("connected_attempts"),
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(F.col("connected") > 0, F.lit(1))).alias("connected_loans"),
    )


def campaign_performance(ctx: ReportContext) -> DataFrame:
    """Per voice and WhatsApp campaign: attempts, connects, loans and promises obtained.

    A promise counts once per campaign when its reply names the queue id of
    any of the campaign's attempts.
    """
    att = ctx.plain_cohort_attempts.where(F.col("channel").isin(VOICE, WHATSAPP))
    base = att.groupBy("channel", "campaign_mst_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("connected"), F.lit(1))).alias("connected_attempts"),
        F.countDistinct("loan_mst_id").alias("loans"),
    )
    promises = ctx.period_responses.where(F.col("status").isin(*ctx.request.promise_statuses))
    named = promises.select(
        "response_id",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("voicebot_queue_id").isNotNull(), F.struct(F.lit(VOICE).alias("channel"), F.col("voicebot_queue_id").alias("queue_id"))),
                    F.when(F.col("whatsapp_queue_id").isNotNull(), F.struct(F.lit(WHATSAPP).alias("channel"), F.col("whatsapp_queue_id").alias("queue_id"))),
                )
            )
        ).alias("n"),
    ).select("response_id", "n.channel", "n.queue_id")
    campaign_ids = att.select("channel", "queue_id", "campaign_mst_id").distinct()
    ptp = (
        named.join(campaign_ids, ["channel", "queue_id"], "inner")
        .groupBy("channel", "campaign_mst_id")
        .agg(F.countDistinct("response_id").alias("ptp_responses"))
    )
    ptp = ptp.withColumnsRenamed({"channel": "p_channel", "campaign_mst_id": "p_campaign"})
    cond = (F.col("channel") == F.col("p_channel")) & F.col("campaign_mst_id").eqNullSafe(F.col("p_campaign"))
    return base.join(ptp, cond, "left").select(
        "channel", "campaign_mst_id", "attempts", "connected_attempts", "loans",
        F.coalesce("ptp_responses", F.lit(0)).cast("long").alias("ptp_responses"),
    )


def dnd_contact_violations(ctx: ReportContext) -> DataFrame:
    """Do-not-disturb cohort accounts contacted in the period, with attempts per channel."""
    per_loan = ctx.plain_attempts.groupBy("loan_mst_id").agg(
        F.count(F.when(F.col("channel") == VOICE, F.lit(1))).alias("voice_attempts"),
        F.count(F.when(F.col("channel") == WHATSAPP, F.lit(1))).alias("whatsapp_attempts"),
        F.count(F.when(F.col("channel") == BLASTER, F.lit(1))).alias("blaster_attempts"),
        F.min("created_date").alias("first_attempt_at"),
    )
    dnd = ctx.cohort.where(F.col("dnd") == 1).select("disbursement_id", "loan_mst_id")
    return dnd.join(per_loan, "loan_mst_id", "inner").select(
        "disbursement_id", "loan_mst_id", "voice_attempts", "whatsapp_attempts", "blaster_attempts", "first_attempt_at"
    )


def uncontacted_accounts(ctx: ReportContext) -> DataFrame:
    """Cohort accounts with no eligible attempt on any channel in the period."""
    attempted = ctx.plain_attempts.groupBy("loan_mst_id").agg(F.count(F.lit(1)).alias("n")).select("loan_mst_id")
    return ctx.cohort.join(attempted, "loan_mst_id", "left_anti").select(
        "disbursement_id", "loan_mst_id", "branch_code", "loan_status", "emi_amount"
    )


def branch_collection_summary(ctx: ReportContext, connections: DataFrame, promises: DataFrame, totals: DataFrame) -> DataFrame:
    """Per branch code: accounts, attempted, connected, promising, EMI due and collected."""
    acc = (
        ctx.cohort.select("disbursement_id", "loan_mst_id", "branch_code", "emi_amount")
        .join(connections.select("loan_mst_id", F.lit(1).alias("att"), F.col("unique_total_connect").alias("conn")), "loan_mst_id", "left")
        .join(promises.where(F.col("total_ptp") > 0).select("loan_mst_id", F.lit(1).alias("ptp")), "loan_mst_id", "left")
        .join(totals.select("disbursement_id", "total_collected_amt"), "disbursement_id", "left")
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return acc.groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count("att").alias("attempted_accounts"),
        F.count(F.when(F.col("conn") == 1, F.lit(1))).alias("connected_accounts"),
        F.count("ptp").alias("ptp_accounts"),
        F.coalesce(F.sum("emi_amount"), zero).cast("decimal(28,2)").alias("emi_due"),
        F.coalesce(F.sum("total_collected_amt"), zero).cast("decimal(28,2)").alias("collected"),
    )
