"""What contacts and promises lead to: kept promises, credited payments, progress by day, allocation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, TimestampNTZType

from duesight.config import ReportRequest
from duesight.functions.ordering import asc, desc, first_by
from duesight.functions.text import label_key
from duesight.operators.attempts import CHANNEL_ORDER
from duesight.operators.common import in_days, ts_lit
from duesight.operators.context import ReportContext
from duesight.operators.features import channel_case

#: The values of an allocation whose changes its history records.
HISTORY_VALUES = [
    "customer_name", "mobile_no", "branch_code", "loan_classification", "overdue_amount", "emi_amount", "total_outstanding",
]


def _paid_by_day(payments: DataFrame, *keys: str) -> DataFrame:
    """Payments and money per key and day, so that later joins see at most one row per day of the period."""
    return payments.groupBy(*keys, F.to_date("collected_date").alias("day")).agg(
        F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("collected_amt"), F.lit(0)).cast("decimal(28,2)").alias("paid")
    )


def promise_fulfilment(ctx: ReportContext, payments: DataFrame) -> DataFrame:
    """Each promise of the period with what the account paid from the reply's day to the promised day."""
    promised = ctx.period_responses.where(F.col("status").isin(*ctx.request.promise_statuses) & F.col("promise_date_time").isNotNull())
    accounts = ctx.cohort.select("loan_mst_id", "disbursement_id", "emi_amount")
    promises = promised.join(accounts, "loan_mst_id").select(
        "response_id", "loan_mst_id", "disbursement_id", F.to_date("response_date_time").alias("made"),
        F.to_date("promise_date_time").alias("promised_date"), "emi_amount", F.col("status").alias("recorded_status"),
    )
    days = _paid_by_day(payments, "disbursement_id").withColumnRenamed("disbursement_id", "payer")
    within = (F.col("disbursement_id") == F.col("payer")) & F.col("day").between(F.col("made"), F.col("promised_date"))
    paid = promises.join(days, within).groupBy("response_id").agg(F.sum("paid").alias("paid"))
    amount = F.coalesce("paid", F.lit(0)).cast("decimal(18,2)")
    outcome = (
        F.when((F.col("paid_amount") > 0) & (F.col("paid_amount") >= F.col("emi_amount")), "Fulfilled")
        .when(F.col("promised_date") > F.lit(ctx.request.end_date), "Pending")
        .when(F.col("paid_amount") > 0, "Partially Paid")
        .otherwise("Broken")
    )
    return promises.join(paid, "response_id", "left").withColumn("paid_amount", amount).select(
        "response_id", "loan_mst_id", "disbursement_id", "promised_date", "emi_amount", "paid_amount", "recorded_status", outcome.alias("outcome")
    )


def collection_attribution(ctx: ReportContext, payments: DataFrame) -> DataFrame:
    """Money collected per channel and campaign, each payment credited to the last contact that reached the loan by its day.

    Contacts and payments are first reduced to one row per loan and day; the last contact is then
    carried forward over a loan's days.
    """
    contacts = ctx.per_loan(
        ctx.plain_attempts.where("connected").groupBy("loan_mst_id", F.col("attempt_date").alias("day")).agg(
            first_by(
                [desc("created_date", TimestampNTZType()), asc(channel_case(CHANNEL_ORDER), IntegerType()),
                 desc("queue_id", LongType()), asc("campaign_mst_id", LongType(), nulls_last=True)],
                channel=F.col("channel"), campaign_mst_id=F.col("campaign_mst_id"),
            ).alias("contact")
        )
    )
    days = _paid_by_day(payments, "loan_mst_id").join(contacts, ["loan_mst_id", "day"], "full")
    so_far = Window.partitionBy("loan_mst_id").orderBy("day")
    credited = days.withColumn("contact", F.last("contact", ignorenulls=True).over(so_far)).where("payments is not null")
    per_loan = credited.groupBy("contact.channel", "contact.campaign_mst_id", "loan_mst_id").agg(
        F.sum("payments").alias("payments"), F.sum("paid").alias("paid")
    )
    return per_loan.groupBy("channel", "campaign_mst_id").agg(
        F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("loans"), F.sum("paid").cast("decimal(28,2)").alias("collected")
    )


def mtd_progress(ctx: ReportContext, payments: DataFrame) -> DataFrame:
    """Running totals for every day of the period.

    Each loan counts on the first day it was attempted, connected or promised, and an account
    whenever its payments rise to an EMI or fall below it again; a day's figures add up those so far.
    """
    request = ctx.request
    tried = ctx.per_loan(
        ctx.plain_attempts.groupBy("loan_mst_id", F.col("attempt_date").alias("day")).agg(
            F.count(F.lit(1)).alias("attempts"), F.max("connected").alias("connected")
        )
    )
    first = tried.groupBy("loan_mst_id").agg(F.min("day").alias("tried"), F.min(F.when(F.col("connected"), F.col("day"))).alias("reached"))
    promising = ctx.period_responses.where(F.col("status").isin(*request.promise_statuses)).groupBy("loan_mst_id").agg(
        F.min(F.to_date("response_date_time")).alias("day")
    )
    by_account = _paid_by_day(payments, "disbursement_id")
    own = Window.partitionBy("disbursement_id").orderBy("day")
    total = F.sum("paid").over(own)
    past_emi = F.coalesce((total > 0) & (total >= F.col("emi_amount")), F.lit(False)).cast("int")
    steps = by_account.join(ctx.cohort.select("disbursement_id", "emi_amount"), "disbursement_id").withColumn("past", past_emi)
    steps = steps.select("day", (F.col("past") - F.coalesce(F.lag("past").over(own), F.lit(0))).alias("n"))

    figures = ["attempts", "attempted_loans", "connected_loans", "promising_loans", "collected", "emi_accounts"]
    count = lambda df, day, name: df.groupBy(F.col(day).alias("day")).agg(F.count(F.lit(1)).alias(name))
    parts = [
        tried.groupBy("day").agg(F.sum("attempts").alias("attempts")),
        count(first, "tried", "attempted_loans"),
        count(first.where("reached is not null"), "reached", "connected_loans"),
        count(promising, "day", "promising_loans"),
        by_account.groupBy("day").agg(F.sum("paid").alias("collected")),
        steps.groupBy("day").agg(F.sum("n").alias("emi_accounts")),
    ]
    every_day = ctx.sources.spark.range(1).select(F.explode(F.array(*[F.lit(d) for d in request.days])).alias("day"))
    for part in parts:
        every_day = every_day.unionByName(part, allowMissingColumns=True)
    daily = every_day.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures])
    # One row per day of the period, so a single ordered window is small.
    so_far = Window.orderBy("day")
    kinds = {c: "decimal(28,2)" if c == "collected" else "long" for c in figures}
    return daily.select("day", *[F.sum(c).over(so_far).cast(kind).alias(c) for c, kind in kinds.items()])


def tenant_snapshots(primary: DataFrame, backup: DataFrame, tenant: int) -> DataFrame:
    """All allocation snapshots of a tenant from both loads, of any date; the primary load has ``source_priority`` 1."""
    columns = ["disbursement_id", "inserted_date", *HISTORY_VALUES]
    both = [df.where(F.col("bank_mst_id") == tenant).select(*columns, F.lit(n).alias("source_priority")) for n, df in ((1, primary), (2, backup))]
    return one_per_load(both[0].unionByName(both[1]))


def one_per_load(snapshots: DataFrame) -> DataFrame:
    """One snapshot per account and load time, the primary load's first."""
    values = [*HISTORY_VALUES, "source_priority"]
    best = snapshots.groupBy("disbursement_id", "inserted_date").agg(
        first_by([asc("source_priority", IntegerType())], **{c: F.col(c) for c in values}).alias("w")
    )
    return best.select("disbursement_id", "inserted_date", *[F.col(f"w.{c}").alias(c) for c in values])


def allocation_history(snapshots: DataFrame) -> DataFrame:
    """From when to when each account's values held: a new row wherever they differ from the load before."""
    loads = Window.partitionBy("disbursement_id").orderBy("inserted_date")
    values = F.struct(*HISTORY_VALUES)
    opening = snapshots.withColumn("opens", ~values.eqNullSafe(F.lag(values).over(loads))).where("opens")
    until = F.lead("inserted_date").over(loads)
    return opening.select(
        "disbursement_id", F.col("inserted_date").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"), *HISTORY_VALUES
    )


def pool_migration(primary: DataFrame, backup: DataFrame, request: ReportRequest) -> DataFrame:
    """Accounts and outstanding that moved between loan pools over the period, and the share of each opening pool that went there.

    An account opens with its latest snapshot before the period, else its first one within, and closes with
    its latest within. Pools are compared without case and edge spaces; a missing or blank one counts as null.
    """
    pool = F.nullif(label_key("loan_classification"), F.lit("")).alias("pool")
    snapshots = [
        df.where(F.col("bank_mst_id") == request.tenant).select("disbursement_id", "inserted_date", pool, "total_outstanding", F.lit(n).alias("priority"))
        for n, df in ((1, primary), (2, backup))
    ]
    within = in_days(F.col("inserted_date"), request.start_date, request.end_date)
    newest, oldest = ([order("inserted_date", TimestampNTZType()), asc("priority", IntegerType())] for order in (desc, asc))
    value = dict(pool=F.col("pool"), outstanding=F.coalesce("total_outstanding", F.lit(0)).cast("decimal(18,2)"))
    accounts = snapshots[0].unionByName(snapshots[1]).groupBy("disbursement_id").agg(
        first_by(newest, where=F.col("inserted_date") < ts_lit(request.start_date), **value).alias("before"),
        first_by(oldest, where=within, **value).alias("first"),
        first_by(newest, where=within, **value).alias("last"),
    )
    opening = lambda field: F.when(F.col("before").isNotNull(), F.col(f"before.{field}")).otherwise(F.col(f"first.{field}"))
    moves = accounts.where("last is not null").groupBy(opening("pool").alias("from_pool"), F.col("last.pool").alias("to_pool")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(opening("outstanding")).cast("decimal(28,2)").alias("opening_outstanding"),
        F.sum("last.outstanding").cast("decimal(28,2)").alias("closing_outstanding"),
    )
    # One row per pair of pools, so the window is small.
    return moves.withColumn("roll_rate", F.col("accounts") / F.sum("accounts").over(Window.partitionBy("from_pool")))
