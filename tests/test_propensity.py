"""Scores of coming payments: held against what accounts then paid, and blind to everything later."""

import random

import pytest
from pyspark.sql import functions as F

from duesight.config import JUNE_2026
from duesight.operators.cohort import account_cohort
from duesight.operators.propensity import payment_propensity
from duesight.plans import jobs
from duesight.sources.tables import Sources
from helpers import money, sources, ts


def _paid(payments):
    june = (F.col("collected_date") >= "2026-06-01") & (F.col("collected_date") < "2026-07-01")
    return {r[0] for r in payments.where(june & (F.col("bank_mst_id") == 53) & (F.col("collected_amt") > 0)).select("loan_mst_id").distinct().collect()}


def test_payers_score_higher_and_scores_match_their_share(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = jobs.payment_propensity(spark, folder).collect()
    paid = _paid(Sources.from_parquet(spark, folder)["loan_payments"])
    scores = {True: [], False: []}
    for r in rows:
        scores[r["loan_mst_id"] in paid].append(r["score"])
    pick = random.Random(3)
    pairs = [(pick.choice(scores[True]), pick.choice(scores[False])) for _ in range(50_000)]
    assert sum((a > b) + 0.5 * (a == b) for a, b in pairs) / len(pairs) > 0.78
    share = len(scores[True]) / len(rows)
    assert share / 1.5 < sum(r["score"] for r in rows) / len(rows) < share * 1.5


def test_later_rows_change_nothing_and_runs_agree(spark, data_dir):
    source = Sources.from_parquet(spark, f"{data_dir}/sf0.01")
    cohort = account_cohort(source, JUNE_2026)
    dates = {"voice_calls": "created_date", "whatsapp_sends": "created_date", "blaster_calls": "created_date",
             "attempt_responses": "response_date_time", "chat_messages": "message_date", "loan_payments": "collected_date"}
    earlier = Sources(spark, {t: source[t].where(F.col(c) < "2026-06-01") for t, c in dates.items()})
    scores = lambda s: sorted(payment_propensity(cohort, s, JUNE_2026).collect())
    first = scores(source)
    assert len(first) == cohort.count() and all(0 <= r["score"] <= 1 for r in first)
    assert scores(earlier) == first


@pytest.mark.parametrize("payers", [0, 2])
def test_without_payers_or_others_all_get_one_score(spark, payers):
    # Made-up accounts: none or both paid in May.
    accounts = [dict(disbursement_id=f"A{n}", bank_mst_id=53, inserted_date=ts("2026-06-02")) for n in range(2)]
    loans = [dict(loan_mst_id=n, disbursement_id=f"A{n}", bank_mst_id=53) for n in range(2)]
    payments = [dict(loan_mst_id=n, bank_mst_id=53, collected_date=ts("2026-05-20"), collected_amt=money(5)) for n in range(payers)]
    source = sources(spark, allocations=accounts, loan_accounts=loans, loan_payments=payments)
    rows = payment_propensity(account_cohort(source, JUNE_2026), source, JUNE_2026).collect()
    assert [r["score"] for r in rows] == [(payers + 0.5) / 3] * 2


def test_empty_tables(spark):
    source = sources(spark)
    assert payment_propensity(account_cohort(source, JUNE_2026), source, JUNE_2026).collect() == []
