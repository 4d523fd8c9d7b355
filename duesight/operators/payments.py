"""Collections: period payments per account, latest payment, EMI status and account mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType

from duesight.config import ReportRequest
from duesight.functions.ordering import desc, first_by
from duesight.operators.common import in_days

def _zero():
    return F.lit(0).cast("decimal(18,2)")


def period_payments(payments: DataFrame, request: ReportRequest) -> DataFrame:
    return payments.where(
        (F.col("bank_mst_id") == request.tenant) & in_days(F.col("collected_date"), request.start_date, request.end_date)
    )


def cohort_payments(payments: DataFrame, cohort: DataFrame, request: ReportRequest) -> DataFrame:
    """Period payments booked against a cohort loan (membership tests the loan, not the account)."""
    return period_payments(payments, request).join(cohort.select("loan_mst_id"), "loan_mst_id", "left_semi")


def collection_totals(rows: DataFrame) -> DataFrame:
    """Total and latest payment per payment account (null account is one group), in one pass."""
    return rows.groupBy("disbursement_id").agg(
        F.coalesce(F.sum("collected_amt"), _zero()).cast("decimal(18,2)").alias("total_collected_amt"),
        first_by(
            [desc("collected_date", TimestampNTZType()), desc("collected_amt", DecimalType(18, 2), nulls_last=True)],
            d=F.col("collected_date"),
            a=F.col("collected_amt"),
        ).alias("w"),
    ).select(
        "disbursement_id",
        "total_collected_amt",
        F.to_date("w.d").alias("last_collection_date"),
        F.col("w.a").alias("last_collected_amount"),
    )


def total_collection(rows: DataFrame) -> DataFrame:
    return collection_totals(rows).select("disbursement_id", "total_collected_amt")


def latest_collection(rows: DataFrame) -> DataFrame:
    return collection_totals(rows).select("disbursement_id", "last_collection_date", "last_collected_amount")


def collection_status(accounts: DataFrame, totals: DataFrame) -> DataFrame:
    """Whether each account collected at least one EMI: if the total (null as 0) reaches
    the EMI, the collected amount is the total and the resolved amount the EMI, else both 0."""
    joined = accounts.select("disbursement_id", "emi_amount").join(
        totals.select("disbursement_id", "total_collected_amt"), "disbursement_id", "left"
    )
    total = F.coalesce(F.col("total_collected_amt"), _zero())
    emi = F.coalesce(F.col("emi_amount"), _zero())
    reached = total >= emi
    return joined.select(
        "disbursement_id",
        "total_collected_amt",
        F.when(reached, total).otherwise(_zero()).cast("decimal(18,2)").alias("collection_ge_1_emi"),
        F.when(reached, emi).otherwise(_zero()).cast("decimal(18,2)").alias("resolve_pos"),
    )


def payment_account_mismatch(payments: DataFrame, loans: DataFrame, request: ReportRequest) -> DataFrame:
    """Period payments whose account id is missing or differs from the account of their loan."""
    pays = period_payments(payments, request).select(
        "loan_mst_id", F.col("disbursement_id").alias("payment_disbursement_id"), "collected_amt"
    )
    loan_acc = loans.select("loan_mst_id", F.col("disbursement_id").alias("loan_disbursement_id"))
    joined = pays.join(loan_acc, "loan_mst_id", "inner").where(
        ~F.col("payment_disbursement_id").eqNullSafe(F.col("loan_disbursement_id"))
        | F.col("loan_disbursement_id").isNull()
    )
    return joined.groupBy("loan_mst_id", "payment_disbursement_id").agg(
        F.first("loan_disbursement_id").alias("loan_disbursement_id"),
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("collected_amt"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
    )
