"""The period report: latest-state features, the account master, the daily timeline and the final layout.

Everything joins on the loan key first (all per-loan features are already
hash-partitioned by loan, so the chain of left joins adds no shuffle of the
features), then payments join on the account key; the display projection and
the sort by account come last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, TimestampNTZType

from duesight.config import ReportRequest
from duesight.functions.ordering import asc, desc, first_by
from duesight.functions.text import effective_duration, has_recording, quote_code, strip_edges, true_
from duesight.operators import classify as cl
from duesight.operators import features as ft
from duesight.operators import payments as pay
from duesight.operators.attempts import BLASTER, CHANNEL_ORDER, VOICE, WHATSAPP
from duesight.operators.cohort import reportable_accounts
from duesight.operators.common import in_days, join_by_id
from duesight.operators.context import ReportContext
from duesight.operators.messages import customer_messages, message_transcript, reply_days
from duesight.operators.responses import latest_response

DISPO = dict(label="dispo_label", rank="dispo_rank_val", category="dispo_category")


def report_context(sources, request: ReportRequest, persist: bool = False, materialize: bool = False, stand_in: bool = False) -> ReportContext:
    return ReportContext(sources, request, persist=persist, cascade=True, materialize=materialize, stand_in=stand_in)


def channel_dispositions(ctx: ReportContext, channel: str) -> DataFrame:
    """Eligible period attempts of one channel on cohort loans with their cascade labels."""
    rows = ctx.attempts.where(F.col("channel") == channel)
    return rows.select(
        "loan_mst_id",
        F.col("queue_id").alias("queue_id"),
        "created_date",
        "attempt_date",
        "connected",
        F.col("text").alias("source_text"),
        F.col("dispo_label").alias("disposition"),
        F.col("dispo_rank_val").alias("rank_val"),
        F.col("dispo_category").alias("category"),
        F.col("dispo_is_ptp_source").alias("is_ptp_source"),
        F.lit(2 if channel == WHATSAPP else 1).alias("source_priority"),
    )


def latest_call(ctx: ReportContext) -> DataFrame:
    """Each loan's newest voice call: code, category, reason, reply flags, connected and
    not-connected counts and the sum of tries."""
    calls = ctx.plain_attempts.where(F.col("channel") == VOICE)
    agg = calls.groupBy("loan_mst_id").agg(
        first_by(
            [desc("created_date", TimestampNTZType()), desc("queue_id", LongType())],
            queue_id=F.col("queue_id"),
            attempt_date=F.col("attempt_date"),
            recording=F.col("recording"),
            text=cl.call_text(F.col("connected")),
            reason=F.col("reason"),
            duration=F.col("duration"),
            connected=F.col("connected"),
        ).alias("w"),
        F.count(F.when(F.col("connected"), F.lit(1))).alias("calls_connected"),
        F.count(F.when(~F.col("connected"), F.lit(1))).alias("calls_not_connected"),
        F.coalesce(F.sum("tries"), F.lit(0)).cast("long").alias("call_attempts"),
    )
    flat = agg.select("loan_mst_id", "w.*", "calls_connected", "calls_not_connected", "call_attempts")
    flags = ctx.voice_flags.withColumnRenamed("voicebot_queue_id", "queue_id")
    flat = flat.join(flags, "queue_id", "left")
    flat, v = cl.prepare_view(flat, "lc", F.col("text"), effective_duration(F.col("duration")))
    rec = F.col("recording")
    out = flat.select(
        "loan_mst_id",
        F.col("queue_id").alias("voicebot_queue_id"),
        F.col("attempt_date").alias("calling_date"),
        "recording",
        cl.latest_call_code(v, "text", "duration", "connected", "promise_datetime IS NOT NULL",
                            ctx.request.brief_settlement_seconds, category=False).alias("dp_code"),
        cl.latest_call_code(v, "text", "duration", "connected", "promise_datetime IS NOT NULL",
                            ctx.request.brief_settlement_seconds, category=True).alias("dp_category"),
        F.col("reason").alias("dp_reason"),
        F.col("connected").alias("connected_latest"),
        (rec.isNull() | (rec == "")).alias("not_connected_latest"),
        F.coalesce("has_paid", F.lit(0)).alias("call_has_paid"),
        F.coalesce("has_denied", F.lit(0)).alias("call_has_denied"),
        F.coalesce("has_ptp", F.lit(0)).alias("call_has_ptp"),
        F.col("promise_datetime").alias("call_promise_datetime"),
        "call_attempts",
        "calls_connected",
        "calls_not_connected",
    )
    return ctx.per_loan(out)


def latest_blaster(ctx: ReportContext) -> DataFrame:
    """Each loan's newest Blaster call: code, category, conclusion, raw duration and counts."""
    calls = ctx.plain_attempts.where(F.col("channel") == BLASTER)
    agg = calls.groupBy("loan_mst_id").agg(
        first_by(
            [desc("created_date", TimestampNTZType()), desc("queue_id", LongType())],
            queue_id=F.col("queue_id"),
            attempt_date=F.col("attempt_date"),
            text=F.col("text"),
            duration=F.col("duration"),
            conclusion=F.col("conclusion"),
            connected=F.col("connected"),
        ).alias("w"),
        F.count(F.when(F.col("connected"), F.lit(1))).alias("blaster_connected_count"),
        F.count(F.when(~F.col("connected"), F.lit(1))).alias("blaster_not_connected_count"),
        F.coalesce(F.sum("tries"), F.lit(0)).cast("long").alias("blaster_attempts"),
    )
    flat = agg.select("loan_mst_id", "w.*", "blaster_connected_count", "blaster_not_connected_count", "blaster_attempts")
    flat, v = cl.prepare_view(flat, "lb", F.col("text"), F.lit(0))
    code = cl.latest_blaster_code(v, "text", "duration", "connected")
    out = flat.select(
        "loan_mst_id",
        F.col("queue_id").alias("blaster_queue_id"),
        F.col("attempt_date").alias("blaster_calling_date"),
        code.alias("blaster_dp_code"),
        code.alias("blaster_dp_category"),
        F.col("conclusion").alias("blaster_conclusion"),
        F.col("duration").alias("blaster_call_duration"),
        F.col("connected").alias("blaster_connected_latest"),
        (~F.col("connected")).alias("blaster_not_connected_latest"),
        "blaster_attempts",
        "blaster_connected_count",
        "blaster_not_connected_count",
    )
    return ctx.per_loan(out)


def latest_whatsapp(ctx: ReportContext) -> DataFrame:
    """Each loan's most engaged message: answered first, then with text or read, replied
    to or delivered; newest within each, labelled with its real reply flags."""
    flags = ctx.whatsapp_flags.withColumnRenamed("whatsapp_queue_id", "queue_id")
    msgs = ctx.plain_cohort_attempts.where(F.col("channel") == WHATSAPP)
    msgs = msgs.join(flags, "queue_id", "left")
    responded = F.coalesce(F.col("has_any_response") == 1, F.lit(False))
    has_text = ~(F.col("text").isNull() | (strip_edges(F.col("text")) == ""))
    engaged = true_("is_read") | true_("received_after_send") | true_("is_delivered")
    tier = F.when(responded, 0).when(has_text | engaged, 1).otherwise(2)
    ts = F.col("created_date")
    chosen = msgs.groupBy("loan_mst_id").agg(
        first_by(
            [
                asc(tier, IntegerType()),
                desc(F.when(responded, ts), TimestampNTZType(), nulls_last=False),
                desc(F.when(has_text, ts), TimestampNTZType(), nulls_last=False),
                desc(F.when(engaged, ts), TimestampNTZType(), nulls_last=False),
                desc(ts, TimestampNTZType(), nulls_last=False),
                desc("queue_id", LongType()),
            ],
            queue_id=F.col("queue_id"),
            created_date=ts,
            attempt_date=F.col("attempt_date"),
            text=F.col("text"),
            reason=F.col("reason"),
            connected=F.col("connected"),
            is_delivered=F.col("is_delivered"),
            is_read=F.col("is_read"),
            received_after_send=F.col("received_after_send"),
            has_paid=F.col("has_paid"),
            has_denied=F.col("has_denied"),
            has_ptp=F.col("has_ptp"),
            responded=responded,
            promise_datetime=F.col("promise_datetime"),
        ).alias("w")
    ).select("loan_mst_id", "w.*")
    labelled = cl.whatsapp_engaged_label(
        chosen,
        ctx.rules,
        F.coalesce(F.col("has_paid") == 1, F.lit(False)),
        F.coalesce(F.col("has_denied") == 1, F.lit(False)),
        F.coalesce(F.col("has_ptp") == 1, F.lit(False)),
        F.col("responded") | true_("received_after_send"),
    )
    out = labelled.select(
        "loan_mst_id",
        F.col("queue_id").alias("whatsapp_queue_id"),
        F.col("attempt_date").alias("whatsapp_sent_date"),
        F.col("engaged_label").alias("whatsapp_latest_disposition"),
        F.when(F.col("engaged_label") == "PTP - WhatsApp", F.to_date("promise_datetime")).alias("whatsapp_latest_ptp_date"),
        F.col("reason").alias("whatsapp_reason"),
        F.lit(True).alias("last_wa_sent"),
        true_("is_delivered").alias("last_wa_delivered"),
        true_("is_read").alias("last_wa_read"),
    )
    return ctx.per_loan(out)


def _lookback_rows(ctx: ReportContext) -> DataFrame:
    req = ctx.request
    lo, hi = req.lookback_start, req.lookback_end
    voice = ctx.sources["voice_calls"].where(
        (F.col("bank_mst_id") == req.tenant) & in_days(F.col("created_date"), lo, hi) & (F.col("call_tried") > 0)
        & F.col("call_id").isNotNull() & F.col("campaign_mst_id").isin(*req.voice_lookback_campaigns)
    ).select(
        F.lit(VOICE).alias("channel"), F.col("voicebot_queue_id").alias("queue_id"), "loan_mst_id", "created_date",
        F.coalesce(strip_edges(F.col("extra_column1")), strip_edges(F.col("deposition"))).alias("text"),
        has_recording("recording").alias("connected"), F.col("call_duration").alias("duration"),
    )
    wa = ctx.sources["whatsapp_sends"].where(
        (F.col("bank_mst_id") == req.tenant) & in_days(F.col("created_date"), lo, hi) & true_("is_sent")
        & F.col("campaign_mst_id").isin(*req.whatsapp_lookback_campaigns)
    ).select(
        F.lit(WHATSAPP).alias("channel"), F.col("whatsapp_queue_id").alias("queue_id"), "loan_mst_id", "created_date",
        F.col("extra_column2").alias("text"), F.lit(False).alias("connected"), F.lit(None).cast("int").alias("duration"),
    )
    return voice.unionByName(wa).join(ctx.cohort_loans, "loan_mst_id", "left_semi")


def lookback_best_disposition(ctx: ReportContext) -> DataFrame:
    """Previous month's best disposition per cohort loan from look-back attempts and their replies.

    Replies of any date flag each attempt by queue id; voice replies count only
    on calls longer than the reply threshold. The lowest rank wins.
    """
    from duesight.functions.text import clean_label, label_key
    from duesight.operators.responses import valid_responses

    req = ctx.request
    valid = valid_responses(ctx.sources["attempt_responses"], req)

    def flags(col: str, channel: str) -> DataFrame:
        st = F.col("status")
        return valid.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("queue_id")).agg(
            F.max(st.isin(*req.paid_statuses).cast("int")).alias("f_paid"),
            F.max(st.isin(*req.denied_statuses).cast("int")).alias("f_denied"),
            F.max(st.isin(*req.promise_statuses).cast("int")).alias("f_ptp"),
        ).withColumn("channel", F.lit(channel))

    rows = _lookback_rows(ctx)
    fl = flags("voicebot_queue_id", VOICE).unionByName(flags("whatsapp_queue_id", WHATSAPP))
    rows = rows.join(fl, ["channel", "queue_id"], "left")
    rows, v = cl.prepare_view(rows, "lv", F.col("text"), effective_duration(F.col("duration")))
    flags_sql = ("coalesce(f_paid = 1, false)", "coalesce(f_denied = 1, false)", "coalesce(f_ptp = 1, false)")
    long_sql = f"(coalesce(duration, 0) > {int(req.response_min_call_seconds)})"
    raw = F.expr(
        f"CASE WHEN channel = '{VOICE}' THEN "
        f"{cl.lookback_voice_label(v, 'connected', long_sql, *flags_sql, req.brief_settlement_seconds)} "
        f"ELSE {cl.lookback_whatsapp_label(*flags_sql)} END"
    )
    p = "_lb_"
    df = cl.drop_views(rows.withColumn(f"{p}raw", raw), "lv").withColumn(f"{p}cleaned", clean_label(F.col(f"{p}raw")))
    df = ctx.rules.with_alias(df, label_key(F.col(f"{p}cleaned")), p)
    ranking = F.coalesce(F.col(f"{p}alias_rank"), F.col(f"{p}cleaned"))
    df = ctx.rules.with_rank(df.withColumn(f"{p}ranking", ranking), label_key(F.col(f"{p}ranking")), p)
    denied = F.coalesce(F.col(f"{p}ranking") == "Denied", F.lit(False))
    label = F.when(denied, F.lit("Refused to Pay")).otherwise(F.coalesce(F.col(f"{p}alias_norm"), F.col(f"{p}raw")))
    df = df.withColumns({
        "lm_label": label,
        "lm_rank": F.coalesce(F.col(f"{p}rank_val"), F.lit(999.0)),
        "lm_category": F.coalesce(F.col(f"{p}rank_category"), F.lit("Not Categorized")),
    })
    best = df.groupBy("loan_mst_id").agg(
        first_by(
            [
                asc("lm_rank", DoubleType()),
                asc(ft.channel_case(CHANNEL_ORDER), IntegerType()),
                desc("created_date", TimestampNTZType()),
                desc("queue_id", LongType()),
                asc("lm_label", StringType()),
            ],
            last_month_best_disposition=F.col("lm_label"),
            last_month_rank=F.col("lm_rank"),
            last_month_category=F.col("lm_category"),
            last_month_channel=F.col("channel"),
            last_month_date=F.to_date("created_date"),
        ).alias("w")
    )
    named = ["best_disposition", "rank", "category", "channel", "date"]
    return best.select("loan_mst_id", *[f"w.last_month_{c}" for c in named])


def daily_call_timeline(ctx: ReportContext, accounts: DataFrame) -> DataFrame:
    """One row per reported account, one column per period day holding that day's
    last-call label ('' on days without a call).

    The sparse (loan, day, label) rows are pivoted with the period's days given
    explicitly (no extra job to find them), then left-joined to the accounts;
    no account-by-day grid is ever built.
    """
    daily = ft.daily_dispositions(ctx, label="dispo_label")
    days = ctx.request.days
    names = [d.strftime("%d-%b-%y") for d in days]
    # One conditional maximum per period day in a single aggregation by loan (a repeated queue id
    # can match several labels on one day; the greatest is shown).
    wide = daily.groupBy("loan_mst_id").agg(
        *[F.max(F.when(F.col("attempt_date") == F.lit(d), F.col("label"))).alias(n) for d, n in zip(days, names)]
    )
    out = accounts.select("disbursement_id", "loan_mst_id").join(wide, "loan_mst_id", "left")
    return out.select("disbursement_id", "loan_mst_id", *[F.coalesce(F.col(f"`{n}`"), F.lit("")).alias(n) for n in names])


def account_master_from_features(ctx: ReportContext) -> DataFrame:
    """The account master composed feature by feature (one aggregation and join per feature).

    ``account_master`` computes the same table with the attempt features in
    one pass; this composition of the standalone feature jobs cross-checks it.
    """
    req = ctx.request
    accounts = reportable_accounts(ctx.cohort, req)
    best = ft.best_disposition(ctx, **DISPO)
    latest = ft.latest_disposition(ctx, label=DISPO["label"], category=DISPO["category"])
    per_channel = ft.latest_channel_disposition(ctx, **DISPO)
    voice_dp = per_channel.where(F.col("channel") == VOICE).select("loan_mst_id", F.col("label").alias("voicebot_latest_disposition"))
    wa_dp = per_channel.where(F.col("channel") == WHATSAPP).select("loan_mst_id", F.col("label").alias("whatsapp_channel_disposition"))
    funnel = ft.whatsapp_funnel(ctx).select(
        "loan_mst_id",
        F.col("sent_count").alias("whatsapp_attempts"),
        F.col("delivered_count").alias("whatsapp_delivered_count"),
        F.col("read_count").alias("whatsapp_read_count"),
        F.col("connected_count").alias("whatsapp_connected_count"),
    )
    conn = ft.connection_flags(ctx).select(
        "loan_mst_id", "unique_total_attempt", "unique_total_connect",
        F.col("voice_connected").alias("ai_connected_mtd"), F.col("blaster_connected").alias("blaster_connected_mtd"),
    )
    wa_conn = ft.whatsapp_connected(ctx).withColumnRenamed("wa_connected", "wa_connected_mtd")
    last_conn = ft.last_connected(ctx)
    last_dur = ft.last_call_duration(ctx)
    max_dur = ft.max_call_duration(ctx).select("loan_mst_id", F.col("max_connected_duration").alias("max_connected_call_duration"))
    promises = ctx.promise_counts.select("loan_mst_id", F.col("voice_ptp_count").alias("ai_ptp_count"), "wa_ptp_count")
    latest_wa_resp = ctx.latest_response.where(F.col("scope") == WHATSAPP).select(
        "loan_mst_id", F.col("response_id").alias("latest_resp_whatsapp_id")
    )
    msgs = customer_messages(ctx.sources["chat_messages"], ctx.cohort, req)
    transcript = message_transcript(msgs)
    replied = reply_days(msgs).groupBy("loan_mst_id").agg(F.lit(1).alias("has_wa_received"))
    lm = lookback_best_disposition(ctx).select("loan_mst_id", "last_month_best_disposition")
    connected_call = ft.latest_connected_call(ctx).select(
        "loan_mst_id", F.col("conclusion").alias("latest_connected_conclusion"), F.col("recording").alias("latest_connected_recording")
    )
    totals = pay.collection_totals(pay.cohort_payments(ctx.sources["loan_payments"], ctx.cohort, req))

    m = accounts
    for feature in (
        best, latest, voice_dp, wa_dp, latest_call(ctx), latest_blaster(ctx), latest_whatsapp(ctx), funnel, conn,
        wa_conn, last_conn, last_dur, max_dur, promises, latest_wa_resp, transcript, replied, lm, connected_call,
    ):
        m = m.join(feature, "loan_mst_id", "left")
    m = m.join(totals, "disbursement_id", "left")

    calls_last = F.col("last_connected_channel").isin(VOICE, BLASTER)
    code_up = F.upper(F.coalesce(F.col("dp_code"), F.lit("")))
    return m.withColumns(
        {
            "calling_date": F.greatest("calling_date", "blaster_calling_date"),
            "voice_calling_date": F.col("calling_date"),
            "dp_code": F.when(code_up.contains("FAILED") | code_up.contains("CONGESTION"), F.lit("NO ANSWER")).otherwise(F.col("dp_code")),
            "last_connected_call_duration": F.when(calls_last, F.col("last_connected_call_duration")),
        }
    )


def _n(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _s(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def channel_status_columns(m: DataFrame) -> dict[str, Column]:
    """Display state per channel: CN/NC, flags, latest labels and the WhatsApp markers."""
    voice_has = (_n("call_attempts") > 0) & F.col("voice_calling_date").isNotNull()
    vconn = true_("connected_latest")
    bconn = true_("blaster_connected_latest")
    bhas = F.col("blaster_calling_date").isNotNull()
    wa_sent = true_("last_wa_sent")
    wa_replied = F.coalesce(F.col("has_wa_received") == 1, F.lit(False)) | F.col("latest_resp_whatsapp_id").isNotNull()
    wa_read = true_("last_wa_read")
    return {
        "VoiceBot CN/NC": F.when(~voice_has, F.lit("")).when(vconn, F.lit("CN")).when(true_("not_connected_latest"), F.lit("NC")).otherwise(F.lit("")),
        "VoiceBot CN_Flag": F.when(vconn, F.lit(1)).otherwise(F.lit(0)),
        "VoiceBot Latest DP": F.when(~voice_has, F.lit("")).otherwise(
            F.coalesce(F.col("voicebot_latest_disposition"), F.when(vconn, F.lit("No Response")).otherwise(F.lit("No Answer")))
        ),
        "LM Dispo.": _s("last_month_best_disposition"),
        "Blaster CN/NC": F.when(~bhas, F.lit("")).when(bconn, F.lit("CN")).when(true_("blaster_not_connected_latest"), F.lit("NC")).otherwise(F.lit("")),
        "Blaster CN_Flag": F.when(bconn, F.lit(1)).otherwise(F.lit(0)),
        "Blaster Latest DP": cl.blaster_display(F.col("blaster_dp_code"), bhas, bconn),
        "WA Sent": F.when(wa_read | true_("last_wa_delivered") | wa_sent, F.lit(1)).otherwise(F.lit(0)),
        "WA Delivered": F.when(wa_sent & (wa_read | true_("last_wa_delivered") | wa_replied), F.lit(1)).otherwise(F.lit(0)),
        "WA Read": F.when(wa_sent & (wa_read | wa_replied), F.lit(1)).otherwise(F.lit(0)),
        "DP Code (WhatsApp)": F.when(_n("whatsapp_attempts") == 0, F.lit("")).otherwise(_s("whatsapp_channel_disposition")),
    }


def final_report(ctx: ReportContext, master: DataFrame | None = None) -> DataFrame:
    """The report: one row per reported account in account order, with display names."""
    m = account_master(ctx) if master is None else master
    timeline = daily_call_timeline(ctx, reportable_accounts(ctx.cohort, ctx.request))
    day_cols = [c for c in timeline.columns if c not in ("disbursement_id", "loan_mst_id")]
    m = m.join(timeline.drop("disbursement_id"), "loan_mst_id", "left")
    status = channel_status_columns(m)
    zero = F.lit(0).cast("decimal(18,2)")
    total = F.coalesce(F.col("total_collected_amt"), zero)
    emi = F.coalesce(F.col("emi_amount"), zero)
    reached = total >= emi
    ptp_date = F.lit(None).cast("date")
    cols: list[Column] = [
        F.col("disbursement_id").alias("Account Number"),
        F.col("customer_name").alias("Customer Name"),
        F.col("customer_id").alias("Customer Number"),
        F.col("mobile_no").alias("Primary Mobile Number"),
        F.col("branch_name").alias("Branch Name"),
        quote_code("branch_code").alias("Branch Code"),
        F.col("loan_classification").alias("Pool Type"),
        F.col("loan_status").alias("Loan Status"),
        F.when(F.col("dnd") == 1, F.lit("Yes")).otherwise(F.lit("No")).alias("DND"),
        F.col("overdue_amount").alias("Default Amt"),
        F.col("emi_amount").alias("EMI Amount"),
        F.col("total_outstanding").alias("Total Outstanding"),
        (_n("call_attempts") + _n("blaster_attempts") + _n("whatsapp_attempts")).alias("Total VoiceBot+WhatsApp+Blaster"),
        (_n("calls_connected") + _n("blaster_connected_count") + _n("whatsapp_connected_count")).alias("Total Connected VoiceBot+WhatsApp+Blaster"),
        (_n("call_attempts") + _n("blaster_attempts")).alias("Total Calls"),
        (_n("calls_connected") + _n("blaster_connected_count")).alias("Total Calls Connected"),
        F.col("unique_total_attempt").alias("Unique Total Attempt"),
        F.col("unique_total_connect").alias("Unique Total Connect"),
        F.col("ai_connected_mtd").alias("VoiceBot Connected in this month"),
        F.col("blaster_connected_mtd").alias("Connected in Blaster in this month"),
        F.col("wa_connected_mtd").alias("Connected in WhatsApp in this month"),
        (_n("ai_ptp_count") + _n("wa_ptp_count")).alias("Total PTP"),
        F.col("last_connected_date").alias("Last Connected Date (MTD)"),
        F.col("last_connected_channel").alias("Last Connected Channel (MTD)"),
        F.col("last_connected_call_duration").alias("Last Connected Voice Call Duration (Seconds)"),
        F.col("max_connected_call_duration").alias("Max Connected Voice Call Duration (Seconds)"),
        _s("best_disposition").alias("Best Disposition (MTD)"),
        # Period replies are not tied to the best attempt, so it never carries a promise date.
        F.when(ptp_date.isNotNull(), F.lit("PTP (Promise To Pay)")).otherwise(F.lit("")).alias("PTP Type"),
        _s("best_category").alias("Best Disposition Category (MTD)"),
        _s("best_channel").alias("Best Disposition Channel (MTD)"),
        F.col("best_date").alias("Best Disposition Date (MTD)"),
        ptp_date.alias("Best Disposition MTD PTP Date"),
        _s("best_source_text").alias("Best VoiceBot Source ExtraColumn1"),
        _s("latest_disposition").alias("Latest Disposition (MTD)"),
        _s("latest_category").alias("Latest Disposition Category (MTD)"),
        _s("latest_channel").alias("Latest Disposition Channel (MTD)"),
        F.col("latest_date").alias("Latest Disposition Date (MTD)"),
        F.col("calling_date").alias("Calling Date"),
        F.col("voice_calling_date").alias("VoiceBot Calling Date"),
        _n("call_attempts").alias("VoiceBot Call Attempts (MTD)"),
        _n("calls_connected").alias("VoiceBot Call Connected Count (MTD)"),
        status["VoiceBot CN/NC"].alias("VoiceBot CN/NC"),
        status["VoiceBot CN_Flag"].alias("VoiceBot CN_Flag"),
        status["VoiceBot Latest DP"].alias("VoiceBot Latest DP"),
        status["LM Dispo."].alias("LM Dispo."),
        F.when(_n("call_has_ptp") == 1, F.to_date("call_promise_datetime")).alias("PTP Date (From VoiceBot)"),
        F.col("blaster_calling_date").alias("Blaster Calling Date"),
        _n("blaster_attempts").alias("Blaster Call Attempts (MTD)"),
        _n("blaster_connected_count").alias("Blaster Call Connected Count (MTD)"),
        status["Blaster CN/NC"].alias("Blaster CN/NC"),
        status["Blaster CN_Flag"].alias("Blaster CN_Flag"),
        status["Blaster Latest DP"].alias("Blaster Latest DP"),
        F.col("whatsapp_sent_date").alias("WhatsApp SMS sent date"),
        _n("whatsapp_attempts").alias("WhatsApp Attempts (MTD)"),
        _n("whatsapp_delivered_count").alias("WhatsApp Delivered Count (MTD)"),
        _n("whatsapp_read_count").alias("WhatsApp Read Count (MTD)"),
        _n("whatsapp_connected_count").alias("WhatsApp Connected Count (MTD)"),
        status["WA Sent"].alias("WA Sent"),
        status["WA Delivered"].alias("WA Delivered"),
        status["WA Read"].alias("WA Read"),
        status["DP Code (WhatsApp)"].alias("DP Code (WhatsApp)"),
        # The period classification carries no reply dates, so a WhatsApp promise date is never known here.
        F.lit(None).cast("date").alias("PTP Date (From WhatsApp)"),
        F.col("all_messages").alias("All WhatsApp Messages"),
        F.coalesce(F.col("last_collected_amount"), zero).alias("Last Collected Amount"),
        F.col("last_collection_date").alias("Last Collection Date"),
        F.col("total_collected_amt").alias("Total Collection Amt"),
        *[F.col(f"`{d}`").alias(d) for d in day_cols],
        F.when(reached, total).otherwise(zero).alias("Collection >=1 EMI"),
        F.when(reached, emi).otherwise(zero).alias("Resolve POS"),
    ]
    return m.select(*cols)


def collections_report(sources, request: ReportRequest, ctx: ReportContext | None = None) -> DataFrame:
    """The whole job: one report row per reported account for the period, sorted by account."""
    ctx = ctx or report_context(sources, request, materialize=True)
    return final_report(ctx).orderBy("Account Number")


def channel_status(ctx: ReportContext) -> DataFrame:
    """Per reported account, the report's display state for each channel."""
    m = account_master(ctx)
    status = channel_status_columns(m)
    return m.select(
        "disbursement_id",
        "loan_mst_id",
        *[c.alias(name.lower().replace(" ", "_").replace("/", "_").replace(".", "").replace("(", "").replace(")", "")) for name, c in status.items()],
    )


def _with_whatsapp_replies(ctx: ReportContext, attempts: DataFrame) -> DataFrame:
    """Attempts with ``responded`` and ``latest_response_datetime`` for WhatsApp messages with a valid reply.

    Only WhatsApp rows take part in the join on queue id; call rows pass through untouched.
    """
    flags = ctx.whatsapp_flags.select(
        F.col("whatsapp_queue_id").alias("queue_id"),
        F.lit(True).alias("responded"),
        "latest_response_datetime",
        F.col("has_paid").alias("wa_has_paid"),
        F.col("has_denied").alias("wa_has_denied"),
        F.col("has_ptp").alias("wa_has_ptp"),
        F.col("promise_datetime").alias("wa_promise_datetime"),
    )
    wa = attempts.where(F.col("channel") == WHATSAPP).join(flags, "queue_id", "left")
    calls = attempts.where(F.col("channel") != WHATSAPP)
    return calls.unionByName(wa, allowMissingColumns=True).withColumn("responded", true_("responded"))


def loan_state(ctx: ReportContext) -> DataFrame:
    """Every per-loan feature of the attempt table in one aggregation by loan.

    Best and latest outcomes, the newest call, Blaster call and most engaged
    message, the WhatsApp funnel, connection flags, the last connection and
    call durations share one shuffle of the attempt table; each top-1 choice
    is a ``first_by`` restricted to its channel, combined map-side.
    """
    att = _with_whatsapp_replies(ctx, ctx.period_attempts)
    ch = F.col("channel")
    is_v, is_w, is_b = ch == VOICE, ch == WHATSAPP, ch == BLASTER
    conn = F.col("connected")
    wa_read = true_("is_read") | true_("received_after_send") | F.col("responded")
    wa_seen = true_("is_read") | true_("received_after_send")
    channel_rank = ft.channel_case(CHANNEL_ORDER)
    channel_priority = ft.channel_case({VOICE: 1, WHATSAPP: 2, BLASTER: 1})
    queue_key = F.when(~is_w, F.col("queue_id"))
    source_text = F.when(~is_w, F.col("text"))
    ts = F.col("created_date")
    is_call = ~is_w
    # A connection event's date: connected calls on their day; messages read or replied to on
    # their send day, answered ones on the latest reply's day (which may follow the period).
    event_date = F.when(is_call & conn, F.col("attempt_date")).when(
        is_w, F.greatest(F.when(wa_seen, F.col("attempt_date")), F.when(F.col("responded"), F.to_date("latest_response_datetime")))
    )
    responded = F.col("responded")
    has_text = ~(F.col("text").isNull() | (strip_edges(F.col("text")) == ""))
    engaged = true_("is_read") | true_("received_after_send") | true_("is_delivered")
    tier = F.when(responded, 0).when(has_text | engaged, 1).otherwise(2)
    L, R, C = DISPO["label"], DISPO["rank"], DISPO["category"]

    def channel_latest(flag):
        return first_by(
            [desc("attempt_date", DateType()), desc("connected", BooleanType()),
             asc(R, DoubleType()), asc(L, StringType()), asc(C, StringType())],
            where=flag,
            label=F.col(L), category=F.col(C), date=F.col("attempt_date"),
        )

    aggs = [
        first_by(
            [asc(R, DoubleType()), desc("connected", BooleanType()),
             asc(channel_priority, IntegerType()), desc("attempt_date", DateType()), desc(queue_key, LongType(), nulls_last=True),
             asc(L, StringType()), asc(source_text, StringType(), nulls_last=True)],
            best_disposition=F.col(L), best_category=F.col(C), best_channel=ch, best_date=F.col("attempt_date"),
            best_source_text=source_text, best_source_queue_id=queue_key, best_is_ptp_source=F.col("dispo_is_ptp_source"),
        ).alias("best"),
        first_by(
            [desc("attempt_date", DateType()), asc(channel_rank, IntegerType()), desc("created_date", TimestampNTZType()),
             desc("queue_id", LongType(), nulls_last=True), asc(L, StringType())],
            where=~(F.col(L).isNull() | (strip_edges(F.col(L)) == "")),
            latest_disposition=F.col(L), latest_category=F.col(C), latest_channel=ch, latest_date=F.col("attempt_date"),
        ).alias("latest"),
        channel_latest(is_v).alias("voice_dp"),
        channel_latest(is_w).alias("wa_dp"),
        channel_latest(is_b).alias("blaster_dp"),
        first_by([desc("created_date", TimestampNTZType()), desc("queue_id", LongType())], where=is_v,
                 queue_id=F.col("queue_id"), attempt_date=F.col("attempt_date"), recording=F.col("recording"),
                 text=cl.call_text(conn), reason=F.col("reason"), duration=F.col("duration"), connected=conn).alias("vcall"),
        F.count(F.when(is_v & conn, F.lit(1))).alias("calls_connected"),
        F.count(F.when(is_v & ~conn, F.lit(1))).alias("calls_not_connected"),
        F.sum(F.when(is_v, F.col("tries"))).cast("long").alias("call_attempts"),
        first_by([desc("created_date", TimestampNTZType()), desc("queue_id", LongType())], where=is_b,
                 attempt_date=F.col("attempt_date"), text=F.col("text"), duration=F.col("duration"), connected=conn, queue_id=F.col("queue_id")).alias("bcall"),
        F.count(F.when(is_b & conn, F.lit(1))).alias("blaster_connected_count"),
        F.count(F.when(is_b & ~conn, F.lit(1))).alias("blaster_not_connected_count"),
        F.sum(F.when(is_b, F.col("tries"))).cast("long").alias("blaster_attempts"),
        first_by(
            [asc(tier, IntegerType()), desc(F.when(responded, ts), TimestampNTZType(), nulls_last=False),
             desc(F.when(has_text, ts), TimestampNTZType(), nulls_last=False),
             desc(F.when(engaged, ts), TimestampNTZType(), nulls_last=False), desc(ts, TimestampNTZType(), nulls_last=False),
             desc("queue_id", LongType())],
            where=is_w,
            attempt_date=F.col("attempt_date"), text=F.col("text"), connected=conn,
            is_delivered=F.col("is_delivered"), is_read=F.col("is_read"), received_after_send=F.col("received_after_send"),
            has_paid=F.col("wa_has_paid"), has_denied=F.col("wa_has_denied"), has_ptp=F.col("wa_has_ptp"),
            responded=responded, promise_datetime=F.col("wa_promise_datetime"), queue_id=F.col("queue_id"), reason=F.col("reason"),
        ).alias("wmsg"),
        F.count(F.when(is_w, F.lit(1))).alias("whatsapp_attempts"),
        F.count(F.when(is_w & (wa_read | true_("is_delivered")), F.lit(1))).alias("whatsapp_delivered_count"),
        F.count(F.when(is_w & wa_read, F.lit(1))).alias("whatsapp_read_count"),
        F.max(F.when(is_v & conn, 1).when(is_b & conn, 1).when(is_w & wa_read, 1).otherwise(0)).alias("unique_total_connect"),
        F.max(F.when(is_v & conn, 1).otherwise(0)).alias("ai_connected_mtd"),
        F.max(F.when(is_b & conn, 1).otherwise(0)).alias("blaster_connected_mtd"),
        F.max(F.when(is_w, F.when(wa_read, 1).otherwise(0))).alias("wa_connected_mtd"),
        first_by([desc(event_date, DateType()), asc(channel_rank, IntegerType())], where=event_date.isNotNull(),
                 d=event_date, c=ch).alias("lastconn"),
        first_by([desc("created_date", TimestampNTZType()), asc(channel_rank, IntegerType()), desc("queue_id", LongType()),
                  desc("duration", IntegerType(), nulls_last=True)], where=is_call & conn, d=F.col("duration")).alias("lastdur"),
        F.max(F.when(is_call & conn, F.coalesce(F.col("duration"), F.lit(0)))).alias("max_connected_call_duration"),
        F.max(F.when(is_v & conn, F.coalesce(F.col("duration"), F.lit(0)))).alias("voicebot_max_connected_call_duration"),
        first_by([desc("created_date", TimestampNTZType()), desc("queue_id", LongType()),
                  asc("conclusion", StringType(), nulls_last=True), asc("recording", StringType())],
                 where=is_v & conn, conclusion=F.col("conclusion"), recording=F.col("recording")).alias("vconn"),
    ]
    agg = att.groupBy("loan_mst_id").agg(*aggs)
    flat = agg.select(
        "loan_mst_id",
        "best.best_disposition", "best.best_category", "best.best_channel", "best.best_date", "best.best_source_text",
        "best.best_source_queue_id", "best.best_is_ptp_source",
        "latest.latest_disposition", "latest.latest_category", "latest.latest_channel", "latest.latest_date",
        F.col("voice_dp.label").alias("voicebot_latest_disposition"),
        F.col("wa_dp.label").alias("whatsapp_channel_disposition"),
        F.col("blaster_dp.label").alias("blaster_latest_disposition"),
        *[F.col(f"{ch}_dp.{c}").alias(f"{name}_latest_disposition_{c}") for ch, name in (("voice", "voicebot"), ("blaster", "blaster"), ("wa", "whatsapp")) for c in ("category", "date")],
        F.col("vcall.queue_id").alias("voicebot_queue_id"), F.col("vcall.attempt_date").alias("calling_date"),
        F.col("vcall.recording").alias("recording"), F.col("vcall.text").alias("v_text"), F.col("vcall.reason").alias("dp_reason"),
        F.col("vcall.duration").alias("v_duration"), F.col("vcall.connected").alias("connected_latest"),
        "calls_connected", "calls_not_connected", "call_attempts",
        F.col("bcall.attempt_date").alias("blaster_calling_date"), F.col("bcall.text").alias("b_text"),
        F.col("bcall.duration").alias("blaster_call_duration"), F.col("bcall.connected").alias("blaster_connected_latest"),
        F.col("bcall.queue_id").alias("blaster_queue_id"), "blaster_connected_count", "blaster_not_connected_count", "blaster_attempts",
        F.col("wmsg.queue_id").alias("whatsapp_queue_id"), F.col("wmsg.reason").alias("whatsapp_reason"),
        F.col("wmsg.attempt_date").alias("whatsapp_sent_date"), F.col("wmsg.text").alias("text"),
        F.col("wmsg.connected").alias("connected"), F.col("wmsg.is_delivered").alias("last_wa_delivered_raw"),
        F.col("wmsg.is_read").alias("last_wa_read_raw"), F.col("wmsg.has_paid").alias("has_paid"),
        F.col("wmsg.has_denied").alias("has_denied"), F.col("wmsg.has_ptp").alias("has_ptp"),
        F.col("wmsg.responded").alias("responded"), F.col("wmsg.received_after_send").alias("received_after_send"),
        F.col("wmsg.promise_datetime").alias("promise_datetime"),
        "whatsapp_attempts", "whatsapp_delivered_count", "whatsapp_read_count",
        F.col("whatsapp_read_count").alias("whatsapp_connected_count"),
        F.lit(1).alias("unique_total_attempt"), "unique_total_connect", "ai_connected_mtd", "blaster_connected_mtd",
        "wa_connected_mtd",
        F.col("lastconn.d").alias("last_connected_date"), F.col("lastconn.c").alias("last_connected_channel"),
        F.col("lastdur.d").alias("last_connected_call_duration"),
        "max_connected_call_duration", "voicebot_max_connected_call_duration",
        F.col("vconn.conclusion").alias("latest_connected_conclusion"), F.col("vconn.recording").alias("latest_connected_recording"),
    )
    flat = ctx.per_loan(flat)
    # Newest-call codes and the engaged message's label need only one row per loan.
    vflags = ctx.voice_flags.select(
        F.col("voicebot_queue_id"), F.col("has_paid").alias("call_has_paid"), F.col("has_denied").alias("call_has_denied"),
        F.col("has_ptp").alias("call_has_ptp"), F.col("promise_datetime").alias("call_promise_datetime"),
    )
    flat = join_by_id(flat, vflags, "voicebot_queue_id", "loan_mst_id", "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)) for c in ("call_has_paid", "call_has_denied", "call_has_ptp")}
    )
    flat, v = cl.prepare_view(flat, "lc", F.col("v_text"), effective_duration(F.col("v_duration")))
    promise_time = "call_promise_datetime IS NOT NULL"
    brief = ctx.request.brief_settlement_seconds
    has_vcall = F.col("calling_date").isNotNull()
    flat = flat.withColumns(
        {
            "dp_code": F.when(has_vcall, cl.latest_call_code(v, "v_text", "v_duration", "connected_latest", promise_time, brief, False)),
            "dp_category": F.when(has_vcall, cl.latest_call_code(v, "v_text", "v_duration", "connected_latest", promise_time, brief, True)),
            "not_connected_latest": F.col("recording").isNull() | (F.col("recording") == ""),
        }
    )
    flat = cl.drop_views(flat, "lc")
    flat, bv = cl.prepare_view(flat, "lb", F.col("b_text"), F.lit(0))
    bcode = cl.latest_blaster_code(bv, "b_text", "blaster_call_duration", "blaster_connected_latest")
    has_bcall = F.col("blaster_calling_date").isNotNull()
    flat = cl.drop_views(
        flat.withColumns({"blaster_dp_code": F.when(has_bcall, bcode), "blaster_not_connected_latest": ~F.col("blaster_connected_latest")}),
        "lb",
    )
    labelled = cl.whatsapp_engaged_label(
        flat,
        ctx.rules,
        F.coalesce(F.col("has_paid") == 1, F.lit(False)),
        F.coalesce(F.col("has_denied") == 1, F.lit(False)),
        F.coalesce(F.col("has_ptp") == 1, F.lit(False)),
        true_("responded") | true_("received_after_send"),
    )
    has_msg = F.col("whatsapp_sent_date").isNotNull()
    return labelled.withColumns(
        {
            "whatsapp_latest_disposition": F.when(has_msg, F.col("engaged_label")),
            "whatsapp_latest_ptp_date": F.when(has_msg & (F.col("engaged_label") == "PTP - WhatsApp"), F.to_date("promise_datetime")),
            "last_wa_sent": has_msg,
            "last_wa_delivered": true_("last_wa_delivered_raw"),
            "last_wa_read": true_("last_wa_read_raw"),
        }
    ).drop("engaged_label", "v_text", "v_duration", "b_text", "text",
           "connected", "has_paid", "has_denied", "has_ptp", "responded", "received_after_send", "promise_datetime",
           "last_wa_delivered_raw", "last_wa_read_raw")


def _newest_replies(ctx: ReportContext) -> DataFrame:
    """Each loan's newest replies overall, on voice calls and on WhatsApp messages, in one row."""
    newest = latest_response(ctx.period_responses, queue_ids=True)
    pick = lambda scope, column: F.max(F.when(F.col("scope") == scope, F.col(column)))
    columns = {"reply_whatsapp_queue_id": pick("all", "whatsapp_queue_id"), "latest_resp_whatsapp_id": pick(WHATSAPP, "response_id")}
    for scope, name, queue_id in ((VOICE, "voice_reply", "voicebot_queue_id"), (WHATSAPP, "whatsapp_reply", "whatsapp_queue_id")):
        columns |= {f"{name}_status": pick(scope, "status"), f"{name}_promise_datetime": pick(scope, "promise_date_time"), f"{name}_queue_id": pick(scope, queue_id)}
    return newest.groupBy("loan_mst_id").agg(*[c.alias(name) for name, c in columns.items()])


def account_master(ctx: ReportContext) -> DataFrame:
    """Reportable accounts (valid mobiles) with every per-loan and per-account feature.

    All attempt features come from ``loan_state`` (one pass over the attempt
    table); replies, chat, look-back and payments join after it.
    """
    req = ctx.request
    accounts = reportable_accounts(ctx.cohort, req)
    promises = ctx.promise_counts.select("loan_mst_id", F.col("voice_ptp_count").alias("ai_ptp_count"), "wa_ptp_count")
    msgs = customer_messages(ctx.sources["chat_messages"], ctx.cohort, req)
    transcript = message_transcript(msgs)
    replied = reply_days(msgs).groupBy("loan_mst_id").agg(F.lit(1).alias("has_wa_received"))
    lm = lookback_best_disposition(ctx).select("loan_mst_id", "last_month_best_disposition", "last_month_category")
    totals = pay.collection_totals(pay.cohort_payments(ctx.sources["loan_payments"], ctx.cohort, req))
    m = accounts
    for feature in (loan_state(ctx), promises, _newest_replies(ctx), transcript, replied, lm):
        m = m.join(feature, "loan_mst_id", "left")
    m = m.join(totals, "disbursement_id", "left")
    calls_last = F.col("last_connected_channel").isin(VOICE, BLASTER)
    code_up = F.upper(F.coalesce(F.col("dp_code"), F.lit("")))
    return m.withColumns(
        {
            "calling_date": F.greatest("calling_date", "blaster_calling_date"),
            "voice_calling_date": F.col("calling_date"),
            "dp_code": F.when(code_up.contains("FAILED") | code_up.contains("CONGESTION"), F.lit("NO ANSWER")).otherwise(F.col("dp_code")),
            "last_connected_call_duration": F.when(calls_last, F.col("last_connected_call_duration")),
        }
    )


#: The account master's columns in order; a second name is the one under which ``account_master`` has it.
MASTER_COLUMNS = """
loan_mst_id disbursement_id customer_name customer_id mobile_no branch_name branch_code loan_classification loan_status dnd
overdue_amount emi_amount total_outstanding
voice_calling_date blaster_calling_date calling_date whatsapp_sent_date
call_attempts calls_connected calls_not_connected
blaster_attempts blaster_connected_count blaster_not_connected_count
whatsapp_attempts whatsapp_delivered_count whatsapp_read_count whatsapp_connected_count
dp_code blaster_dp_code blaster_dp_category=blaster_dp_code whatsapp_dp_category=whatsapp_latest_disposition whatsapp_reason dp_category dp_reason
voice_reply_status voice_reply_promise_datetime voice_reply_queue_id reply_whatsapp_queue_id
whatsapp_reply_status whatsapp_reply_promise_datetime whatsapp_reply_queue_id
voicebot_queue_id blaster_queue_id whatsapp_queue_id
last_collected_amount last_collection_date total_collected_amt
all_messages latest_connected_conclusion latest_connected_recording
connected_latest not_connected_latest call_has_paid call_has_denied call_has_ptp call_promise_datetime
blaster_connected_latest blaster_not_connected_latest last_wa_sent last_wa_delivered last_wa_read
unique_total_attempt unique_total_connect ai_connected_mtd blaster_connected_mtd wa_connected_mtd
best_disposition best_category best_channel best_date best_ptp_date best_is_ptp_source best_source_queue_id best_source_text
voicebot_latest_disposition voicebot_latest_disposition_category voicebot_latest_disposition_date
blaster_latest_disposition blaster_latest_disposition_category blaster_latest_disposition_date
whatsapp_latest_disposition=whatsapp_channel_disposition whatsapp_latest_disposition_category whatsapp_latest_disposition_date whatsapp_latest_disposition_ptp_date
last_month_best_disposition last_month_best_category=last_month_category
latest_disposition latest_category latest_channel latest_date
last_connected_date last_connected_channel ai_ptp_count wa_ptp_count
last_connected_call_duration max_connected_call_duration voicebot_max_connected_call_duration
""".split()


def master_table(ctx: ReportContext) -> DataFrame:
    """The account master as a table of its own: one row per account with a usable mobile.

    Replies are not tied to single attempts of the period, so the promise dates of the best and of the
    latest WhatsApp disposition are always null.
    """
    unknown = F.lit(None).cast("date")
    m = account_master(ctx).withColumns({"best_ptp_date": unknown, "whatsapp_latest_disposition_ptp_date": unknown})
    return m.select(*[F.col(c.split("=")[-1]).alias(c.split("=")[0]) for c in MASTER_COLUMNS])
