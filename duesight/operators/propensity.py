"""How likely each account is to pay in the coming period, learned from the period before it.

Every account is looked at twice: at the start of the report period, and as many days earlier as
the period is long. What is known at the earlier time, and who paid in the days after it, teaches a
logistic regression; what is known at the start of the period is then scored with it.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.config import ReportRequest
from duesight.functions.text import has_recording
from duesight.operators.common import in_days, ts_lit
from duesight.sources.sinks import run_dir, write_table

#: What is counted per loan.
FACTS = ["payments", "calls", "answered", "messages", "read", "blasts", "reached", "replies", "promises", "chats"]
#: Log-odds are told apart in steps of this size when scores are brought to the paying share.
_STEP = 0.01


def dated_facts(sources, request: ReportRequest, since: dt.date, until: dt.date) -> DataFrame:
    """Contacts, replies, chat messages and payments from ``since`` up to the day before ``until``: loan_mst_id, at, and a 0/1 column for each of ``FACTS``."""
    one = F.lit(1)

    def rows(table: str, at: str, facts: dict[str, Column], only: Column | None = None) -> DataFrame:
        found = sources[table].where(in_days(F.col(at), since, until - dt.timedelta(days=1)) & F.col("loan_mst_id").isNotNull())
        found = found if only is None else found.where(only)
        flags = [F.coalesce(facts[f].cast("int"), F.lit(0)).alias(f) if f in facts else F.lit(0).alias(f) for f in FACTS]
        return found.select("loan_mst_id", F.col(at).alias("at"), *flags)

    own = F.col("bank_mst_id") == request.tenant
    promised = F.col("status").isin(*request.promise_statuses)
    parts = [
        rows("voice_calls", "created_date", {"calls": one, "answered": has_recording("recording")}, own),
        rows("whatsapp_sends", "created_date", {"messages": one, "read": F.col("is_read")}, own),
        rows("blaster_calls", "created_date", {"blasts": one, "reached": F.col("call_connected")}, own),
        rows("attempt_responses", "response_date_time", {"replies": one, "promises": promised}, own),
        rows("chat_messages", "message_date", {"chats": one}),
        rows("loan_payments", "collected_date", {"payments": one}, own & (F.col("collected_amt") > 0)),
    ]
    both = parts[0]
    for part in parts[1:]:
        both = both.union(part)
    return both


def _known_facts(cohort: DataFrame, sources, request: ReportRequest, history_days: int) -> DataFrame:
    """Per account the facts counted before the earlier time (``then_*``) and before the period (``now_*``), and whether it paid between."""
    earlier = request.start_date - (request.end_exclusive - request.start_date)
    back = dt.timedelta(days=history_days)
    dated = dated_facts(sources, request, earlier - back, request.start_date)
    then, now = F.col("at") < ts_lit(earlier), F.col("at") >= ts_lit(request.start_date - back)
    counted = lambda fact, when: F.sum(F.when(when, F.col(fact)).otherwise(0))
    counts = {f"then_{f}": counted(f, then) for f in FACTS} | {f"now_{f}": counted(f, now) for f in FACTS} | {"paid": counted("payments", ~then)}
    per_loan = dated.groupBy("loan_mst_id").agg(*[c.alias(name) for name, c in counts.items()])
    joined = cohort.select("disbursement_id", "loan_mst_id").join(per_loan, "loan_mst_id", "left")
    known = [F.coalesce(name, F.lit(0)).alias(name) for name in counts if name != "paid"]
    return joined.select("disbursement_id", "loan_mst_id", *known, (F.coalesce("paid", F.lit(0)) > 0).cast("double").alias("paid"))


def _shift(margins: list[tuple[float, int]], share: float) -> float:
    """What to add to all log-odds (each with its number of accounts) so that the mean chance is ``share``."""
    total = sum(n for _, n in margins)
    low, high = -60.0, 60.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = sum(n / (1 + math.exp(-(m + middle))) for m, n in margins) / total
        low, high = (middle, high) if mean < share else (low, middle)
    return (low + high) / 2


def payment_propensity(cohort: DataFrame, sources, request: ReportRequest, history_days: int = 180, sample: int = 200_000) -> DataFrame:
    """Each cohort account's chance (score, 0 to 1) of a payment to the tenant in the request's period.

    Apart from the cohort's ids, only rows dated before the period count, up to ``history_days`` back.
    Counts are taken relative to their mean over all accounts, so that a longer history means the
    same as a short one. The regression learns from about ``sample`` accounts at most, drawn by a hash
    of their id, in one task and in a fixed order: a repeated run gives the same scores. The mean score
    is brought to the share of accounts that paid in the days before. If none or all of them paid,
    every account gets that share, moved a little away from 0 and 1. Accounts without any history are
    scored too; an empty cohort gives an empty result.
    """
    table = write_table(_known_facts(cohort, sources, request, history_days), run_dir(cohort.sparkSession, "payment_propensity"))
    sums = table.agg(F.count("*").alias("accounts"), F.sum("paid").alias("paid"), *[F.sum(f"{t}_{f}").alias(f"{t}_{f}") for t in ("then", "now") for f in FACTS]).first()
    accounts, paid = sums["accounts"], sums["paid"] or 0.0
    share = (paid + 0.5) / (accounts + 1)
    if not 0 < paid < accounts:
        return table.select("disbursement_id", "loan_mst_id", F.lit(share).alias("score"))

    def relative(when: str, fact: str) -> Column:
        mean = (sums[f"{when}_{fact}"] or 0) / accounts
        return F.log1p(F.col(f"{when}_{fact}") / mean) if mean else F.lit(0.0)

    place = F.pmod(F.xxhash64("disbursement_id", F.lit("sample")), F.lit(1_000_000))
    drawn = table.where(place < min(1.0, sample / accounts) * 1_000_000)
    examples = drawn.select("disbursement_id", F.col("paid").alias("label"), *[relative("then", f).alias(f) for f in FACTS])
    examples = VectorAssembler(inputCols=FACTS, outputCol="features").transform(examples.repartition(1).sortWithinPartitions("disbursement_id"))
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(examples.select("features", "label"))

    margin = F.lit(float(model.intercept))
    for fact, weight in zip(FACTS, model.coefficients):
        margin = margin + F.lit(float(weight)) * relative("now", fact)
    margin = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), margin))
    steps = table.groupBy(F.round(margin / _STEP).cast("int").alias("step")).count().orderBy("step").collect()  # at most 6,001 rows
    shift = _shift([(r["step"] * _STEP, r["count"]) for r in steps], share)
    return table.select("disbursement_id", "loan_mst_id", (1 / (1 + F.exp(-(margin + shift)))).alias("score"))
