"""Streaming upserts: restart over new files without losing or double-counting rows."""

import os
import tempfile

from pyspark.sql import functions as F

import sql_compare
from duesight.config import JUNE_2026
from duesight.operators.cohort import account_cohort
from duesight.plans import jobs, sql_checks
from duesight.sources.schemas import SCHEMAS
from duesight.sources.keyed_table import KeyedTable
from duesight.sources.tables import Sources
from duesight.streaming import jobs as sj


def _split_into_files(spark, src_path, out_dir, parts):
    """Write the table as ``parts`` files, newest rows first, to mimic late, out-of-order arrival."""
    df = spark.read.parquet(src_path).withColumn("_part", F.abs(F.xxhash64(*spark.read.parquet(src_path).columns)) % parts)
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, f"batch{p}"))
    return [os.path.join(out_dir, f"batch{p}") for p in range(parts)]


def test_payment_stream_restarts_without_loss_or_double_count(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    parts = _split_into_files(spark, os.path.join(root, "loan_payments.parquet"), os.path.join(work, "staged"), 3)
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    cohort = account_cohort(Sources.from_parquet(spark, root), JUNE_2026)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "checkpoint")

    def run():
        sj.run_to_completion(sj.payment_upsert(spark, incoming, JUNE_2026, cohort, table, ckpt, max_files_per_trigger=1))

    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(incoming, f"p{i}-{name}"))
        run()
    run()  # a restart with nothing new changes nothing
    result = KeyedTable(spark, table, ["disbursement_id"]).read()
    con = sql_compare.duck(root)
    assert sql_compare.diff(result.select("disbursement_id", "total_collected", "last_collection_date", "last_collected_amount"),
                       con, sql_checks.PAYMENT_UPSERT_SQL) is None


def test_replayed_batch_is_idempotent(spark):
    work = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    table = KeyedTable(spark, os.path.join(work, "t"), ["k"])
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    table.upsert(first, version=1)
    update = spark.createDataFrame([("b", 5), (None, 7)], "k string, v int")
    table.upsert(update, version=2)
    table.upsert(update, version=2)  # replay of the same micro-batch
    assert sorted(table.read().collect(), key=lambda r: (r.k is None, r.k)) == [("a", 1), ("b", 5), (None, 7)]
    assert table.versions() == [1, 2]


def test_attempt_counts_stream_matches_batch(spark, data_dir):
    from duesight.plans import jobs

    root = os.path.join(data_dir, "sf0.001")
    con = sql_compare.duck(root)
    assert sql_compare.diff(jobs.attempt_stream_counts(spark, root), con, sql_checks.ATTEMPT_STREAM_COUNTS_SQL) is None


def test_reply_stream_keeps_the_newest_reply_across_restarts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="replies-", dir="/tmp")
    parts = _split_into_files(spark, os.path.join(root, "attempt_responses.parquet"), os.path.join(work, "staged"), 3)
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    from duesight.operators.context import ReportContext

    ctx = ReportContext(Sources.from_parquet(spark, root), JUNE_2026)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(incoming, f"p{i}-{name}"))
        q = sj.response_stream_latest(spark, incoming, JUNE_2026, ctx.cohort, ctx.voice, table, ckpt, max_files_per_trigger=1)
        sj.run_to_completion(q)
    result = KeyedTable(spark, table, ["loan_mst_id"]).read()
    assert sql_compare.diff(result.select("loan_mst_id", "response_id", "status", "promise_date_time", "response_date_time"),
                       sql_compare.duck(root), sql_checks.RESPONSE_STREAM_LATEST_SQL) is None


def test_named_streams_go_on_where_they_stopped(spark, scratch_dir, data_dir):
    """A job that is started again over a grown folder updates the same table."""
    root = os.path.join(scratch_dir, "growing")
    for name in SCHEMAS:
        table = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        part = table.where(F.pmod(F.xxhash64(*table.columns), F.lit(2)) == 0) if name == "loan_payments" else table
        part.write.parquet(f"{root}/{name}.parquet")
    jobs.payment_upsert(spark, root).count()
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "loan_payments.parquet"))
    table.where(F.pmod(F.xxhash64(*table.columns), F.lit(2)) == 1).write.mode("append").parquet(f"{root}/loan_payments.parquet")
    again = sorted(map(tuple, jobs.payment_upsert(spark, root).collect()), key=repr)
    assert again == sorted(map(tuple, jobs.payment_upsert(spark, os.path.join(data_dir, "sf0.001")).collect()), key=repr)
    first = sorted(map(tuple, jobs.allocation_merge(spark, root).collect()), key=repr)
    assert first == sorted(map(tuple, jobs.allocation_merge(spark, root).collect()), key=repr)
