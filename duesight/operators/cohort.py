"""The account cohort: merged allocation snapshots with one chosen loan per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, TimestampNTZType

from duesight.config import ReportRequest
from duesight.functions.ordering import asc, desc, first_by
from duesight.operators.common import in_days

SNAPSHOT_COLUMNS = [
    "disbursement_id",
    "customer_name",
    "customer_id",
    "mobile_no",
    "branch_name",
    "branch_code",
    "bank_mst_id",
    "loan_classification",
    "overdue_amount",
    "emi_amount",
    "total_outstanding",
    "inserted_date",
]

COHORT_COLUMNS = [
    "disbursement_id",
    "loan_mst_id",
    "customer_name",
    "customer_id",
    "mobile_no",
    "branch_name",
    "branch_code",
    "bank_mst_id",
    "loan_classification",
    "loan_status",
    "dnd",
    "overdue_amount",
    "emi_amount",
    "total_outstanding",
]


def period_snapshots(allocations: DataFrame, request: ReportRequest) -> DataFrame:
    """Allocation rows of the tenant loaded during the period."""
    return allocations.where(
        (F.col("bank_mst_id") == request.tenant)
        & in_days(F.col("inserted_date"), request.start_date, request.end_date)
    )


def allocation_merge(primary: DataFrame, backup: DataFrame, request: ReportRequest) -> DataFrame:
    """One current snapshot per account from the primary and backup loads of the period.

    The newest ``inserted_date`` wins; when both loads hold that time the
    primary row wins (``source_priority`` 1, backup 2). Rows equal in account
    and load time within one load are copies, so the winner is unique. A single
    aggregation by account does the merge, partially aggregated before the
    shuffle.
    """
    p = period_snapshots(primary, request).select(*SNAPSHOT_COLUMNS, F.lit(1).alias("source_priority"))
    b = period_snapshots(backup, request).select(
        *[F.col(c) if c in backup.columns else F.lit(None).cast("string").alias(c) for c in SNAPSHOT_COLUMNS],
        F.lit(2).alias("source_priority"),
    )
    return newest_snapshots(p.unionByName(b))


def newest_snapshots(both: DataFrame) -> DataFrame:
    """Each account's newest snapshot, the primary load's on equal times."""
    payload = {c: F.col(c) for c in SNAPSHOT_COLUMNS[1:] + ["source_priority"]}
    best = both.groupBy("disbursement_id").agg(
        first_by([desc("inserted_date", TimestampNTZType()), asc("source_priority", IntegerType())], **payload).alias("w")
    )
    return best.select("disbursement_id", *[F.col(f"w.{c}").alias(c) for c in payload])


def chosen_loans(loans: DataFrame, primary: DataFrame, request: ReportRequest) -> DataFrame:
    """One loan per account among tenant loans whose account is in the period's primary load.

    Preference: ``is_active`` null, then true, then false; then the highest loan id.
    """
    accounts = period_snapshots(primary, request).select("disbursement_id").distinct()
    tenant_loans = loans.where(F.col("bank_mst_id") == request.tenant).join(accounts, "disbursement_id", "left_semi")
    activity = F.when(F.col("is_active").isNull(), 0).when(F.col("is_active"), 1).otherwise(2)
    best = tenant_loans.groupBy("disbursement_id").agg(
        first_by(
            [asc(activity, IntegerType()), desc("loan_mst_id", LongType())],
            loan_mst_id=F.col("loan_mst_id"),
            is_active=F.col("is_active"),
            dnd=F.col("dnd"),
        ).alias("w")
    )
    return best.select(
        "disbursement_id",
        F.col("w.loan_mst_id").alias("loan_mst_id"),
        F.col("w.is_active").alias("is_active"),
        F.col("w.dnd").alias("dnd"),
    )


def account_cohort(sources, request: ReportRequest) -> DataFrame:
    """The cohort: one row per allocated account with its chosen loan and latest snapshot.

    Accounts found only in the backup load, or without a tenant loan, drop
    out. Missing amounts become 0; ``loan_status`` is Active/Inactive and
    ``dnd`` is 0/1.
    """
    snaps = allocation_merge(sources["allocations"], sources["allocation_backup"], request)
    loans = chosen_loans(sources["loan_accounts"], sources["allocations"], request)
    zero = F.lit(0).cast("decimal(18,2)")
    return snaps.join(loans, "disbursement_id", "inner").select(
        "disbursement_id",
        "loan_mst_id",
        "customer_name",
        "customer_id",
        "mobile_no",
        "branch_name",
        "branch_code",
        "bank_mst_id",
        "loan_classification",
        F.when(F.col("is_active"), F.lit("Active")).otherwise(F.lit("Inactive")).alias("loan_status"),
        F.when(F.col("dnd"), F.lit(1)).otherwise(F.lit(0)).alias("dnd"),
        F.coalesce("overdue_amount", zero).alias("overdue_amount"),
        F.coalesce("emi_amount", zero).alias("emi_amount"),
        F.coalesce("total_outstanding", zero).alias("total_outstanding"),
    )


def invalid_mobile(request: ReportRequest):
    """Predicate: the primary mobile is unusable (null, or exactly one of the invalid spellings)."""
    return F.col("mobile_no").isNull() | F.col("mobile_no").cast("string").isin(*request.invalid_mobiles)


def invalid_mobile_accounts(cohort: DataFrame, request: ReportRequest) -> DataFrame:
    """Cohort accounts left out of the master and the report because their mobile is unusable."""
    return cohort.where(invalid_mobile(request)).select("disbursement_id", "loan_mst_id", "mobile_no")


def reportable_accounts(cohort: DataFrame, request: ReportRequest) -> DataFrame:
    return cohort.where(~invalid_mobile(request))
