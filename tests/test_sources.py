"""Conforming database spellings to the declared schemas, and typed empty inputs."""

import datetime as dt

import pytest

from duesight.config import ReportRequest
from duesight.sources.intake import MissingColumnError, load_delivery, stored_source
from duesight.sources.schemas import LOAN_ACCOUNTS, VOICE_CALLS
from duesight.sources.tables import Sources, conform


def test_database_spellings_conform(spark):
    df = spark.createDataFrame(
        [(7, "LN1", 53, True, None, "extra")],
        "LoanMstID long, DisbursementID string, BankMstID int, IsActive boolean, DND boolean, Unrelated string",
    )
    out = conform(df, LOAN_ACCOUNTS)
    assert out.schema == LOAN_ACCOUNTS
    assert tuple(out.first()) == (7, "LN1", 53, True, None)


def test_voice_spelling_variants_and_missing_optional_columns(spark):
    df = spark.createDataFrame(
        [(1, 7, 53, "2026-06-01 10:00:00", 1, "c1", 30, "rec", "Pay Later", "PTP")],
        "VoiceBotQueueID long, LoanMstID long, BankMstID long, CreatedDate string, CallTried int, CallID string, "
        "CallDuration int, Recording string, Extracolumn1 string, Disposition string",
    )
    out = conform(df, VOICE_CALLS)
    row = out.first()
    assert out.schema == VOICE_CALLS
    assert row.extra_column1 == "Pay Later" and row.deposition == "PTP"
    assert row.created_date == dt.datetime(2026, 6, 1, 10, 0) and row.disbursement_id is None


def test_empty_sources_are_typed(spark):

    src = Sources(spark, {})
    assert src.empty("voice_calls").schema == VOICE_CALLS
    # A run over supplied empty frames still plans and returns typed, empty results.
    frames = {name: src.empty(name) for name in ("allocations", "allocation_backup", "loan_accounts")}
    from duesight.operators.cohort import account_cohort

    cohort = account_cohort(Sources(spark, frames), ReportRequest("2026-06-01", "2026-06-30"))
    assert cohort.count() == 0 and "loan_status" in cohort.columns


def test_parquet_files_keep_their_own_spellings(spark, scratch_dir):
    rows = spark.createDataFrame([(53, "LN1", 7)], "BankMstID int, DISBURSEMENTID string, LoanMstID long")
    rows.write.parquet(f"{scratch_dir}/spelled/loan_accounts.parquet")
    found = Sources.from_parquet(spark, f"{scratch_dir}/spelled")["loan_accounts"]
    assert found.schema == LOAN_ACCOUNTS and found.where("loan_mst_id = 7").first().disbursement_id == "LN1"


def test_deliveries_are_stored_once_and_refused_without_a_required_column(spark, scratch_dir):
    store, first, second = f"{scratch_dir}/store", f"{scratch_dir}/first", f"{scratch_dir}/second"
    names = [c for c in VOICE_CALLS.names if c != "disbursement_id"]
    calls = spark.createDataFrame([tuple([i] + [None] * (len(VOICE_CALLS) - 1)) for i in (1, 1, 2)], VOICE_CALLS)
    calls.select(*reversed(names)).toDF(*[c.replace("_", "").upper() for c in reversed(names)]).write.parquet(first)
    calls.withColumnRenamed("deposition", "Disposition").write.parquet(second)
    for location in (first, second, first):
        load_delivery(spark, location, "voice_calls", store)
    stored = stored_source(spark, "voice_calls", store)
    assert stored.schema == VOICE_CALLS and sorted(r.voicebot_queue_id for r in stored.collect()) == [1, 1, 1, 1, 2, 2]
    calls.drop("call_id", "recording").write.parquet(f"{scratch_dir}/short")
    with pytest.raises(MissingColumnError, match="voice_calls .* lacks call_id, recording"):
        load_delivery(spark, f"{scratch_dir}/short", "voice_calls", store)
