"""Jobs of the collections report, one function per output.

Every job has the signature ``job(spark, root, request=None)``: ``root`` is a
folder holding the source tables as ``<name>.parquet``; ``request`` defaults
to the standard monthly run (June 2026, tenant 53). Jobs return lazy
DataFrames; those whose output is a table of record also write it under the
cluster's shared folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.config import JUNE_2026, ReportRequest
from duesight.operators import features as ft
from duesight.operators import operations as ops
from duesight.operators import outcomes as oc
from duesight.operators import payments as pay
from duesight.operators import propensity as pr
from duesight.operators import quality as qa
from duesight.operators.attempts import ATTEMPT_LOG_COLUMNS, VOICE, WHATSAPP
from duesight.operators.attempts import lookback_attempts as _lookback_attempts
from duesight.operators.cohort import COHORT_COLUMNS, allocation_merge as _allocation_merge
from duesight.operators.cohort import invalid_mobile_accounts as _invalid_mobiles, newest_snapshots, reportable_accounts
from duesight.operators.context import ReportContext
from duesight.operators.messages import customer_messages
from duesight.operators.messages import message_transcript as _transcript
from duesight.operators.messages import reply_days as _reply_days
from duesight.operators.rules import RuleBook
from duesight.operators.rules import rule_lookup_tables as _rule_lookup_tables
from duesight.functions.text import carrier_key, carrier_label, has_recording
from duesight.sources.keyed_table import KeyedTable
from duesight.sources.paged_table import PagedTable
from duesight.sources.sinks import run_dir, state_path, write_table
from duesight.sources.tables import Sources


def _ctx(spark: SparkSession, root: str, request: ReportRequest | None, persist: bool = False) -> ReportContext:
    return ReportContext(Sources.from_parquet(spark, root), request or JUNE_2026, persist=persist)


# Cohort and allocations -----------------------------------------------------


def account_cohort(spark, root, request=None) -> DataFrame:
    """The cohort of allocated accounts with their chosen loan, written as a table."""
    ctx = _ctx(spark, root, request)
    return write_table(ctx.cohort.select(*COHORT_COLUMNS), run_dir(spark, "account_cohort"))


def allocation_merge(spark, root, request=None, table_dir=None) -> DataFrame:
    """Merge primary and backup loads into the current-allocation table, upserting by account.

    The table stays between runs over the same folder and period, at ``table_dir`` if given.
    """
    ctx = _ctx(spark, root, request)
    merged = _allocation_merge(ctx.sources["allocations"], ctx.sources["allocation_backup"], ctx.request)
    table = KeyedTable(spark, table_dir or state_path(spark, "current_allocation", root, ctx.request), ["disbursement_id"])
    return table.upsert(merged, merge=lambda current, new: newest_snapshots(current.unionByName(new)))


def allocation_history(spark, root, request=None, table_dir=None) -> DataFrame:
    """Which allocation values each account had from when to when.

    Every snapshot seen is kept in a table between runs, at ``table_dir`` if given. Later runs add
    theirs, in any order of load times, and loading snapshots again changes nothing.
    """
    ctx = _ctx(spark, root, request)
    table = KeyedTable(spark, table_dir or state_path(spark, "allocation_history", root, ctx.request), ["disbursement_id", "inserted_date"])
    new = oc.tenant_snapshots(ctx.sources["allocations"], ctx.sources["allocation_backup"], ctx.request.tenant)
    return oc.allocation_history(table.upsert(new, merge=lambda seen, rows: oc.one_per_load(seen.unionByName(rows))))


def invalid_mobile_accounts(spark, root, request=None) -> DataFrame:
    """Cohort accounts with an unusable mobile, written as a quarantine table."""
    ctx = _ctx(spark, root, request)
    return write_table(_invalid_mobiles(ctx.cohort, ctx.request), run_dir(spark, "invalid_mobile_accounts"))


def report_page(spark, root, request=None) -> DataFrame:
    """Page 3 of 100 cohort rows in account order (page and size come from the request).

    To serve many pages, store the cohort once with ``PagedTable.store`` and read each page from there.
    """
    req = request or ReportRequest(JUNE_2026.start_date, JUNE_2026.end_date, page=3, page_size=100)
    pages = PagedTable(spark, run_dir(spark, "account_pages"), "disbursement_id")
    pages.store(_ctx(spark, root, req).cohort.select(*COHORT_COLUMNS))
    return pages.read(req.page, req.page_size)


# Rules and classification ---------------------------------------------------


def rule_lookup_tables(spark, root, request=None) -> DataFrame:
    src = Sources.from_parquet(spark, root)
    return _rule_lookup_tables(src["disposition_ranks"], src["disposition_aliases"])


def resolve_disposition(spark, root, request=None) -> DataFrame:
    """Every distinct (voice outcome text, connected) resolved through aliases and ranks."""
    src = Sources.from_parquet(spark, root)
    pairs = src["voice_calls"].select(F.col("extra_column1").alias("text"), has_recording("recording").alias("connected")).distinct()
    return RuleBook.from_sources(src).resolve(pairs, F.col("text"), F.col("connected")).select(
        "text", "connected", "label", "rank_val", "category", "is_ptp_source"
    )


def carrier_code_map(spark, root, request=None) -> DataFrame:
    """Distinct voice outcome texts with their compacted carrier key and standard label."""
    src = Sources.from_parquet(spark, root)
    texts = src["voice_calls"].select(F.col("extra_column1").alias("text")).where(F.col("text").isNotNull()).distinct()
    return texts.select("text", carrier_key("text").alias("carrier_key")).withColumn("carrier_label", carrier_label("carrier_key"))


# Attempts ---------------------------------------------------------------------


def attempt_log(spark, root, request=None) -> DataFrame:
    """Eligible period attempts on cohort loans, written partitioned by attempt day."""
    ctx = _ctx(spark, root, request)
    log = ctx.plain_cohort_attempts.select(*ATTEMPT_LOG_COLUMNS)
    return write_table(log, run_dir(spark, "attempt_log"), partition_by=["attempt_date"])


def lookback_attempts(spark, root, request=None) -> DataFrame:
    ctx = _ctx(spark, root, request)
    return _lookback_attempts(ctx.sources, ctx.request)


def attempt_totals(spark, root, request=None) -> DataFrame:
    return ft.attempt_totals(_ctx(spark, root, request))


# Replies -------------------------------------------------------------------------


def voice_response_flags(spark, root, request=None) -> DataFrame:
    return _ctx(spark, root, request).voice_flags


def whatsapp_response_flags(spark, root, request=None) -> DataFrame:
    return _ctx(spark, root, request).whatsapp_flags


def period_responses(spark, root, request=None) -> DataFrame:
    return _ctx(spark, root, request).period_responses


def promise_counts(spark, root, request=None) -> DataFrame:
    return _ctx(spark, root, request).promise_counts


def latest_response(spark, root, request=None) -> DataFrame:
    return _ctx(spark, root, request).latest_response


# Summaries, best and latest ------------------------------------------------------


def voice_summary(spark, root, request=None) -> DataFrame:
    return ft.voice_summary(_ctx(spark, root, request))


def whatsapp_summary(spark, root, request=None) -> DataFrame:
    return ft.whatsapp_summary(_ctx(spark, root, request))


def blaster_summary(spark, root, request=None) -> DataFrame:
    return ft.blaster_summary(_ctx(spark, root, request))


def best_disposition(spark, root, request=None) -> DataFrame:
    return ft.best_disposition(_ctx(spark, root, request))


def latest_disposition(spark, root, request=None) -> DataFrame:
    return ft.latest_disposition(_ctx(spark, root, request))


def latest_channel_disposition(spark, root, request=None) -> DataFrame:
    return ft.latest_channel_disposition(_ctx(spark, root, request))


def communication_summary(spark, root, request=None) -> DataFrame:
    """Cohort with best disposition and the three channel summaries, written as a table."""
    ctx = _ctx(spark, root, request)
    return write_table(build_communication_summary(ctx), run_dir(spark, "communication_summary"))


def build_communication_summary(ctx: ReportContext) -> DataFrame:
    """Cohort rows with best disposition and the three channel summaries, from one pass by loan.

    A channel's columns are all null for a loan without rows on that channel, counts included.
    """
    from duesight.functions.ordering import asc, desc, first_by
    from duesight.functions.text import true_
    from duesight.operators.attempts import BLASTER
    from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, LongType, StringType

    att = ctx.all_attempts
    ch, logged, conn = F.col("channel"), F.col("logged"), F.col("connected")
    is_v, is_w, is_b = ch == VOICE, (ch == WHATSAPP) & logged, (ch == BLASTER) & logged
    latest_label_order = [desc("attempt_date", DateType()), desc("queue_id", LongType()), asc("label", StringType())]
    queue_key = F.when(ch != WHATSAPP, F.col("queue_id"))
    best_order = [
        asc("rank_val", DoubleType()), desc("connected", BooleanType()),
        asc(ft.channel_case({VOICE: 1, WHATSAPP: 2, BLASTER: 1}), IntegerType()), desc("attempt_date", DateType()),
        desc(queue_key, LongType(), nulls_last=True), asc("label", StringType()),
        asc(F.when(ch != WHATSAPP, F.col("text")), StringType(), nulls_last=True),
    ]
    agg = att.groupBy("loan_mst_id").agg(
        first_by(best_order, where=logged, d=F.col("label"), c=F.col("category"), ch=ch, dt=F.col("attempt_date")).alias("best"),
        F.to_date(F.max(F.when(is_v, F.col("created_date")))).alias("voice_last_date"),
        F.count(F.when(is_v, F.lit(1))).alias("voice_n"),
        F.count(F.when(is_v & conn, F.lit(1))).alias("voice_cn"),
        first_by(latest_label_order, where=is_v & logged, label=F.col("label")).alias("voice_l"),
        F.to_date(F.max(F.when(is_w, F.col("created_date")))).alias("wa_last_date"),
        F.count(F.when(is_w, F.lit(1))).alias("wa_n"),
        F.count(F.when(is_w & (true_("is_read") | true_("received_after_send")), F.lit(1))).alias("wa_cn"),
        first_by(latest_label_order, where=is_w, label=F.col("label")).alias("wa_l"),
        F.to_date(F.max(F.when(is_b, F.col("created_date")))).alias("blaster_last_date"),
        F.count(F.when(is_b, F.lit(1))).alias("blaster_n"),
        F.count(F.when(is_b & conn, F.lit(1))).alias("blaster_cn"),
        first_by(latest_label_order, where=is_b, label=F.col("label")).alias("blaster_l"),
    )

    def channel_cols(prefix):
        present = F.col(f"{prefix}_n") > 0
        return [
            F.when(present, F.col(f"{prefix}_last_date")).alias(f"{prefix}_last_date"),
            F.when(present, F.col(f"{prefix}_n")).alias(f"{prefix}_attempts"),
            F.when(present, F.col(f"{prefix}_cn")).alias(f"{prefix}_connected_count"),
            F.when(present, F.when(F.col(f"{prefix}_cn") > 0, F.lit("Connected")).otherwise(F.lit("Not Connected"))).alias(f"{prefix}_cn_nc"),
            F.when(present, F.when(F.col(f"{prefix}_cn") > 0, F.lit(1)).otherwise(F.lit(0))).alias(f"{prefix}_cn_flag"),
            F.when(present, F.col(f"{prefix}_l.label")).alias(f"{prefix}_latest_label"),
            F.when(present, F.col(f"{prefix}_l.label")).alias(f"{prefix}_lm_dispo"),
        ]

    per_loan = agg.select(
        "loan_mst_id",
        F.col("best.d").alias("best_disposition"), F.col("best.c").alias("best_category"),
        F.col("best.ch").alias("best_channel"), F.col("best.dt").alias("best_date"),
        *channel_cols("voice"), *channel_cols("wa"), *channel_cols("blaster"),
    )
    base = ctx.cohort.select(
        "disbursement_id", "loan_mst_id", "customer_name", "mobile_no", "branch_code", "loan_status", "dnd", "emi_amount"
    )
    return base.join(per_loan, "loan_mst_id", "left").select(*base.columns, *per_loan.columns[1:])


# Connections and durations -------------------------------------------------------


def connection_flags(spark, root, request=None) -> DataFrame:
    return ft.connection_flags(_ctx(spark, root, request))


def whatsapp_connected(spark, root, request=None) -> DataFrame:
    return ft.whatsapp_connected(_ctx(spark, root, request))


def whatsapp_funnel(spark, root, request=None) -> DataFrame:
    return ft.whatsapp_funnel(_ctx(spark, root, request))


def last_connected(spark, root, request=None) -> DataFrame:
    return ft.last_connected(_ctx(spark, root, request))


def last_call_duration(spark, root, request=None) -> DataFrame:
    return ft.last_call_duration(_ctx(spark, root, request))


def max_call_duration(spark, root, request=None) -> DataFrame:
    return ft.max_call_duration(_ctx(spark, root, request))


def latest_connected_call(spark, root, request=None) -> DataFrame:
    return ft.latest_connected_call(_ctx(spark, root, request))


def daily_dispositions(spark, root, request=None) -> DataFrame:
    return ft.daily_dispositions(_ctx(spark, root, request))


# Chat messages -------------------------------------------------------------------


def message_transcript(spark, root, request=None) -> DataFrame:
    ctx = _ctx(spark, root, request)
    return _transcript(customer_messages(ctx.sources["chat_messages"], ctx.cohort, ctx.request))


def reply_days(spark, root, request=None) -> DataFrame:
    ctx = _ctx(spark, root, request)
    return _reply_days(customer_messages(ctx.sources["chat_messages"], ctx.cohort, ctx.request))


# Payments ------------------------------------------------------------------------


def _cohort_payments(ctx: ReportContext) -> DataFrame:
    return pay.cohort_payments(ctx.sources["loan_payments"], ctx.cohort, ctx.request)


def total_collection(spark, root, request=None) -> DataFrame:
    return pay.total_collection(_cohort_payments(_ctx(spark, root, request)))


def latest_collection(spark, root, request=None) -> DataFrame:
    return pay.latest_collection(_cohort_payments(_ctx(spark, root, request)))


def collection_status(spark, root, request=None) -> DataFrame:
    ctx = _ctx(spark, root, request)
    return pay.collection_status(reportable_accounts(ctx.cohort, ctx.request), pay.total_collection(_cohort_payments(ctx)))


def payment_account_mismatch(spark, root, request=None) -> DataFrame:
    """Period payments booked with a missing or foreign account id, written as a quarantine table."""
    ctx = _ctx(spark, root, request)
    out = pay.payment_account_mismatch(ctx.sources["loan_payments"], ctx.sources["loan_accounts"], ctx.request)
    return write_table(out, run_dir(spark, "payment_account_mismatch"))


# Outcomes ------------------------------------------------------------------------


def pool_migration(spark, root, request=None) -> DataFrame:
    """How many accounts and how much outstanding moved from each loan pool to each other one in the period."""
    ctx = _ctx(spark, root, request)
    return oc.pool_migration(ctx.sources["allocations"], ctx.sources["allocation_backup"], ctx.request)


def payment_propensity(spark, root, request=None) -> DataFrame:
    """Each cohort account's chance of paying in the period, from what was known before it, to order the next dialling round."""
    ctx = _ctx(spark, root, request)
    return pr.payment_propensity(ctx.cohort, ctx.sources, ctx.request)


def promise_fulfilment(spark, root, request=None) -> DataFrame:
    ctx = _ctx(spark, root, request)
    return oc.promise_fulfilment(ctx, _cohort_payments(ctx))


def collection_attribution(spark, root, request=None) -> DataFrame:
    ctx = _ctx(spark, root, request)
    return oc.collection_attribution(ctx, _cohort_payments(ctx))


def mtd_progress(spark, root, request=None) -> DataFrame:
    ctx = _ctx(spark, root, request)
    return oc.mtd_progress(ctx, _cohort_payments(ctx))


# Operations ----------------------------------------------------------------------


def daily_channel_activity(spark, root, request=None) -> DataFrame:
    return ops.daily_channel_activity(_ctx(spark, root, request))


def campaign_performance(spark, root, request=None) -> DataFrame:
    """Per campaign: attempts, connections, loans and promises; cohort and attempts are stored once for all figures."""
    return ops.campaign_performance(ReportContext(Sources.from_parquet(spark, root), request or JUNE_2026, materialize=True, stand_in=False))


def dnd_contact_violations(spark, root, request=None) -> DataFrame:
    return ops.dnd_contact_violations(_ctx(spark, root, request))


def uncontacted_accounts(spark, root, request=None) -> DataFrame:
    return ops.uncontacted_accounts(_ctx(spark, root, request))


def branch_collection_summary(spark, root, request=None) -> DataFrame:
    ctx = _ctx(spark, root, request)
    return ops.branch_collection_summary(
        ctx, ft.connection_flags(ctx), ctx.promise_counts, pay.total_collection(_cohort_payments(ctx))
    )


# Data checks ---------------------------------------------------------------------

PROFILED_TABLES = (
    "allocations",
    "allocation_backup",
    "loan_accounts",
    "voice_calls",
    "whatsapp_sends",
    "blaster_calls",
    "attempt_responses",
    "chat_messages",
    "loan_payments",
    "disposition_ranks",
    "disposition_aliases",
)


def data_profile(spark, root, request=None) -> DataFrame:
    """Rows, nulls, distinct and repeated values of every column of every source table (as stored)."""
    root = root.rstrip("/")
    return qa.data_profile({name: spark.read.parquet(f"{root}/{name}.parquet") for name in PROFILED_TABLES})


def duplicate_queue_ids(spark, root, request=None) -> DataFrame:
    root = root.rstrip("/")
    def read(n):
        return spark.read.parquet(f"{root}/{n}.parquet")

    return qa.duplicate_queue_ids(read("voice_calls"), read("whatsapp_sends"), read("blaster_calls"))


def report_column_widths(spark, root, request=None) -> DataFrame:
    """Export column widths, sized over the allocation table."""
    return qa.column_widths(spark.read.parquet(f"{root.rstrip('/')}/allocations.parquet"))


# The report ----------------------------------------------------------------------


def _report_ctx(spark, root, request, materialize: bool = False, stand_in: bool = False) -> ReportContext:
    from duesight.operators.report import report_context

    return report_context(Sources.from_parquet(spark, root), request or JUNE_2026, materialize=materialize, stand_in=stand_in)


def voice_dispositions(spark, root, request=None) -> DataFrame:
    """Every eligible period voice call on a cohort loan with its cascade label, rank and category."""
    from duesight.operators.report import channel_dispositions

    return channel_dispositions(_report_ctx(spark, root, request), VOICE)


def whatsapp_dispositions(spark, root, request=None) -> DataFrame:
    from duesight.operators.report import channel_dispositions

    return channel_dispositions(_report_ctx(spark, root, request), WHATSAPP)


def blaster_dispositions(spark, root, request=None) -> DataFrame:
    from duesight.operators.attempts import BLASTER
    from duesight.operators.report import channel_dispositions

    return channel_dispositions(_report_ctx(spark, root, request), BLASTER)


def latest_call(spark, root, request=None) -> DataFrame:
    from duesight.operators.report import latest_call as _latest_call

    return _latest_call(_report_ctx(spark, root, request))


def latest_blaster(spark, root, request=None) -> DataFrame:
    from duesight.operators.report import latest_blaster as _latest_blaster

    return _latest_blaster(_report_ctx(spark, root, request))


def latest_whatsapp(spark, root, request=None) -> DataFrame:
    from duesight.operators.report import latest_whatsapp as _latest_whatsapp

    return _latest_whatsapp(_report_ctx(spark, root, request))


def lookback_best_disposition(spark, root, request=None) -> DataFrame:
    from duesight.operators.report import lookback_best_disposition as _lookback_best

    return _lookback_best(_report_ctx(spark, root, request))


def channel_status(spark, root, request=None) -> DataFrame:
    from duesight.operators.report import channel_status as _channel_status

    return _channel_status(_report_ctx(spark, root, request, materialize=True))


def account_master(spark, root, request=None) -> DataFrame:
    """Every reported account with all of its contact, reply, promise and payment features."""
    from duesight.operators.report import master_table

    return master_table(_report_ctx(spark, root, request, materialize=True))


def collections_report(spark, root, request=None) -> DataFrame:
    """The full period report, one row per reported account, sorted by account number.

    The classified attempt table and the cohort are persisted for the run, so
    the sources are scanned once for all report features.
    """
    from duesight.operators.report import final_report

    ctx = _report_ctx(spark, root, request, materialize=True)
    return final_report(ctx).orderBy("Account Number")


def report_export(spark, root, request=None, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the finished report to a folder, keeping column order and types; an empty report is refused."""
    from duesight.sources.sinks import write_report

    req = request or JUNE_2026
    report = collections_report(spark, root, req)
    return write_report(report, path or run_dir(spark, f"collections_report_{req.start_date:%Y%m%d}_{req.end_date:%Y%m%d}"), fmt)


def invariant_checks(spark, root, request=None) -> DataFrame:
    """Row-count and key-uniqueness checks over the report stages; fails when any check fails."""
    from duesight.operators.report import daily_call_timeline

    ctx = _report_ctx(spark, root, request, materialize=True, stand_in=True)
    stages = {
        "cohort": (ctx.cohort, "disbursement_id"),
        "invalid": (_invalid_mobiles(ctx.cohort, ctx.request), "disbursement_id"),
        "summary": (build_communication_summary(ctx), "disbursement_id"),
        "timeline": (daily_call_timeline(ctx, reportable_accounts(ctx.cohort, ctx.request)), "disbursement_id"),
    }
    per_loan = (ft.best_disposition, ft.voice_summary, ft.whatsapp_summary, ft.blaster_summary, ft.connection_flags, ft.latest_connected_call)
    stages |= {feature.__name__: (feature(ctx), "loan_mst_id") for feature in per_loan}
    # Each stage is computed once, for all of its checks.
    counts = write_table(qa.stage_counts(stages), run_dir(spark, "stage_counts"))
    rows, keys = (lambda stage: qa.count_of(stage, "rows")), (lambda stage: qa.count_of(stage, "keys"))
    checks = {
        "cohort_unique": (rows("cohort"), keys("cohort")),
        "summary_rows": (rows("cohort"), rows("summary")),
        "timeline_rows": (rows("cohort") - rows("invalid"), rows("timeline")),
        "timeline_unique": (rows("timeline"), keys("timeline")),
    }
    checks |= {f"{feature.__name__}_unique": (rows(feature.__name__), keys(feature.__name__)) for feature in per_loan}
    return qa.enforce(qa.compare_counts(counts, checks))


# Streaming ------------------------------------------------------------------------


def stream_path(root: str, name: str) -> str:
    """A glob naming exactly ``<name>.parquet`` under ``root``, so a single file or a folder of
    files (new files appended over time) both stream."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def _stream_dirs(spark, name: str, root: str, request, state_dir: str | None) -> tuple[str, str]:
    """Table and checkpoint of a stream: the same at every start, so that it goes on where it stopped."""
    base = state_dir or state_path(spark, name, root, request)
    return f"{base}/table", f"{base}/checkpoint"


def attempt_stream_counts(spark, root, request=None, state_dir=None) -> DataFrame:
    """Stream the three channel tables into per-loan daily attempt counts and return the final table."""
    from duesight.streaming import jobs as sj

    ctx = _ctx(spark, root, request)
    table, ckpt = _stream_dirs(spark, "attempt_stream_counts", root, ctx.request, state_dir)
    paths = {n: stream_path(root, n) for n in ("voice_calls", "whatsapp_sends", "blaster_calls")}
    sj.run_to_completion(sj.attempt_stream_counts(spark, paths, ctx.request, ctx.cohort, table, ckpt))
    return sj.current(spark, table, sj.ATTEMPT_COUNTS_SCHEMA)


def payment_upsert(spark, root, request=None, state_dir=None) -> DataFrame:
    """Stream payments into the per-account collection table and return its final state."""
    from duesight.streaming import jobs as sj
    from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

    ctx = _ctx(spark, root, request)
    table, ckpt = _stream_dirs(spark, "payment_upsert", root, ctx.request, state_dir)
    sj.run_to_completion(sj.payment_upsert(spark, stream_path(root, "loan_payments"), ctx.request, ctx.cohort, table, ckpt))
    schema = StructType(
        [
            StructField("disbursement_id", StringType()),
            StructField("total_collected", DecimalType(18, 2)),
            StructField("last_collection_date", DateType()),
            StructField("last_collected_amount", DecimalType(18, 2)),
        ]
    )
    return sj.current(spark, table, schema)


def response_stream_latest(spark, root, request=None, state_dir=None) -> DataFrame:
    """Stream replies into the per-loan latest-reply table and return its final state."""
    from duesight.streaming import jobs as sj
    from duesight.sources.schemas import ATTEMPT_RESPONSES
    from pyspark.sql.types import StructType

    ctx = _ctx(spark, root, request)
    table, ckpt = _stream_dirs(spark, "response_stream_latest", root, ctx.request, state_dir)
    q = sj.response_stream_latest(
        spark, stream_path(root, "attempt_responses"), ctx.request, ctx.cohort, ctx.voice, table, ckpt
    )
    sj.run_to_completion(q)
    fields = {f.name: f for f in ATTEMPT_RESPONSES.fields}
    schema = StructType([fields[c] for c in ("loan_mst_id", "response_id", "status", "promise_date_time", "response_date_time")])
    return sj.current(spark, table, schema)
