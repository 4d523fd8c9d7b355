"""Command line: build the period report from a folder of source tables.

    python -m duesight --tables /data/collections --start 2026-06-01 --end 2026-06-30 \
        --out /data/reports/2026-06 [--format parquet|csv|json] [--tenant 53]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from duesight.config import ReportRequest
from duesight.operators.report import collections_report
from duesight.sources.sinks import write_report
from duesight.sources.tables import Sources


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="duesight", description="Build the collections report for a period.")
    parser.add_argument("--tables", required=True, help="folder holding <name>.parquet for each source table")
    parser.add_argument("--start", required=True, help="first day of the period (YYYY-MM-DD)")
    parser.add_argument("--end", required=True, help="last day of the period (YYYY-MM-DD)")
    parser.add_argument("--out", required=True, help="folder to write the report to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--tenant", type=int, default=53)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("duesight-report").getOrCreate()
    request = ReportRequest(args.start, args.end, tenant=args.tenant)
    report = collections_report(Sources.from_parquet(spark, args.tables), request)
    written = write_report(report, args.out, args.format)
    print(f"wrote {written.count()} report rows to {args.out}")


if __name__ == "__main__":
    main()
