"""Writers refuse empty reports and round-trip; plans push filters to the scan and stay JVM-side."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from duesight.config import JUNE_2026
from duesight.operators.context import ReportContext
from duesight.operators.report import report_context
from duesight.plans import jobs
from duesight.sources.sinks import EmptyReportError, write_report
from duesight.sources.tables import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_empty_report_is_refused(spark):
    empty = spark.createDataFrame([], "a string")
    with pytest.raises(EmptyReportError):
        write_report(empty, tempfile.mkdtemp(prefix="rep-", dir="/tmp") + "/out")


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_report_round_trip_keeps_columns(spark, data_dir, fmt):
    report = jobs.collections_report(spark, os.path.join(data_dir, "sf0.001"))
    back = write_report(report, tempfile.mkdtemp(prefix="rep-", dir="/tmp") + "/out", fmt)
    assert back.columns == report.columns
    assert back.count() == report.count()


def test_period_filter_reaches_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        ctx = ReportContext(Sources.from_parquet(spark, os.path.join(data_dir, "sf0.001")), JUNE_2026)
        plan = _plan(ctx.period_attempts)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "created_date" in line]
    assert len(scans) == 3
    for line in scans:
        assert "GreaterThanOrEqual(created_date,2026-06-01T00:00)" in line and "LessThan(created_date,2026-07-01T00:00)" in line



def test_report_has_no_python_udf_and_broadcasts_rules(spark, data_dir):
    ctx = report_context(Sources.from_parquet(spark, os.path.join(data_dir, "sf0.001")), JUNE_2026)
    plan = _plan(ctx.all_attempts)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_report_rows_match_reportable_accounts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    report = jobs.collections_report(spark, root)
    cohort = jobs.account_cohort(spark, root)
    invalid = jobs.invalid_mobile_accounts(spark, root)
    assert report.count() == cohort.count() - invalid.count()
    assert report.select("Account Number").distinct().count() == report.count()
    assert jobs.invariant_checks(spark, root).where(~F.col("passed")).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_single_pass_master_equals_feature_composition(spark, data_dir, tables):
    import sql_compare
    from collections import Counter

    from duesight.operators import report as rp

    ctx = rp.report_context(Sources.from_parquet(spark, os.path.join(data_dir, tables)), JUNE_2026, materialize=True)
    composed = rp.final_report(ctx, rp.account_master_from_features(ctx))
    single = rp.final_report(ctx, rp.account_master(ctx))
    assert Counter(sql_compare.spark_rows(composed)) == Counter(sql_compare.spark_rows(single))


def test_a_period_without_data_gives_typed_empty_tables(spark, data_dir):
    import datetime as dt

    from duesight.config import ReportRequest

    root = os.path.join(data_dir, "sf0.001")
    empty_period = ReportRequest(dt.date(2031, 1, 1), dt.date(2031, 1, 31))
    log = jobs.attempt_log(spark, root, empty_period)
    assert log.count() == 0 and "attempt_date" in log.columns
    assert jobs.account_cohort(spark, root, empty_period).count() == 0
    assert jobs.best_disposition(spark, root, empty_period).count() == 0


def test_per_loan_features_combine_before_the_shuffle(spark, data_dir):
    """A hot loan is reduced in each map task: the top-1 aggregate runs partially before the
    exchange by loan, and the cohort restriction is joined after it, not pushed below it."""
    plan = _plan(jobs.best_disposition(spark, os.path.join(data_dir, "sf0.001")))
    lines = plan.split("\n")
    partial = [i for i, line in enumerate(lines) if "partial_min(struct(_k0_0" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(loan_mst_id" in line]
    assert partial and exchange and min(exchange) < max(partial)
    assert "LeftSemi" not in "".join(line for line in lines[: min(exchange)] if "loan_mst_id" in line)


def test_command_line_writes_the_report(spark, data_dir, capsys):
    from duesight.__main__ import main

    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/report"
    main(["--tables", os.path.join(data_dir, "sf0.001"), "--start", "2026-06-01", "--end", "2026-06-30", "--out", out, "--format", "csv"])
    assert "report rows" in capsys.readouterr().out
    back = spark.read.option("header", "true").csv(out)
    assert back.columns[0] == "Account Number" and back.count() > 0


def test_csv_keeps_text_as_it_is(spark, scratch_dir):
    rows = [(1, " edge "), (2, ""), (3, None), (4, 'a "b", c'), (5, "back\\slash"), (6, "line\nbreak"), (7, "\r\n")]
    df = spark.createDataFrame(rows, "n int, text string")
    back = write_report(df, os.path.join(scratch_dir, "texts"), "csv")
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_summary_columns_are_in_order(spark, data_dir):
    summary = jobs.communication_summary(spark, os.path.join(data_dir, "sf0.001"))
    assert summary.columns[:3] == ["disbursement_id", "loan_mst_id", "customer_name"]
    assert [c for c in summary.columns if c.startswith("voice_")] == [
        f"voice_{c}" for c in ("last_date", "attempts", "connected_count", "cn_nc", "cn_flag", "latest_label", "lm_dispo")
    ]
