"""Results stay exact when one loan holds about a third of all voice calls."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import sql_compare
from duesight.plans import jobs, sql_checks

TABLES = (
    "allocations", "allocation_backup", "loan_accounts", "voice_calls", "whatsapp_sends", "blaster_calls",
    "attempt_responses", "chat_messages", "loan_payments", "disposition_ranks", "disposition_aliases",
)


@pytest.fixture(scope="module")
def skewed_root(spark, data_dir):
    """The sample tables, with a third of the voice calls moved onto one cohort loan."""
    src = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="skewed-", dir="/tmp")
    hot = jobs.account_cohort(spark, src).orderBy("loan_mst_id").first().loan_mst_id
    for name in TABLES:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if name == "voice_calls":
            moved = F.pmod(F.xxhash64("voicebot_queue_id", "created_date"), F.lit(3)) == 0
            df = df.withColumn("loan_mst_id", F.when(moved, F.lit(hot)).otherwise(F.col("loan_mst_id")))
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize(
    "name",
    ["voice_summary", "best_disposition", "latest_disposition", "daily_dispositions", "attempt_totals",
     "last_call_duration", "latest_connected_call", "connection_flags", "voice_response_flags", "period_responses"],
)
def test_hot_loan_results_match_sql(spark, skewed_root, name):
    df = getattr(jobs, name)(spark, skewed_root)
    problem = sql_compare.diff(df, sql_compare.duck(skewed_root), getattr(sql_checks, name.upper() + "_SQL"))
    assert problem is None, problem
