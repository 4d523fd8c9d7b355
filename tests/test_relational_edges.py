"""Hand-worked relational cases: snapshot merge, loan choice, payments, replies, transcripts, period edges."""

import datetime as dt

from duesight.config import ReportRequest
from duesight.operators import features as ft
from duesight.operators import payments as pay
from duesight.operators.cohort import account_cohort, allocation_merge
from duesight.operators.context import ReportContext
from duesight.operators.messages import customer_messages, message_transcript
from helpers import money, rule_rows, sources, ts

JUNE = ReportRequest(dt.date(2026, 6, 1), dt.date(2026, 6, 30))


def alloc(acc, when, **kw):
    # A made-up allocation row; the mobile number is invented for the test.
    row = dict(disbursement_id=acc, bank_mst_id=53, inserted_date=ts(when), mobile_no="9876543210", emi_amount=money(1000))
    row.update(kw)
    return row


def loan(loan_id, acc, active=True, dnd=False):
    return dict(loan_mst_id=loan_id, disbursement_id=acc, bank_mst_id=53, is_active=active, dnd=dnd)


def test_primary_wins_a_tie_and_newer_backup_wins(spark):
    src = sources(
        spark,
        allocations=[alloc("A", "2026-06-15 01:00:00", customer_name="p"), alloc("B", "2026-06-01 00:00:00", customer_name="p")],
        allocation_backup=[alloc("A", "2026-06-15 01:00:00", customer_name="b"), alloc("B", "2026-06-30 23:59:59", customer_name="b"),
                           alloc("C", "2026-06-10 00:00:00", customer_name="b")],
    )
    merged = {r.disbursement_id: r for r in allocation_merge(src["allocations"], src["allocation_backup"], JUNE).collect()}
    assert merged["A"].customer_name == "p" and merged["A"].source_priority == 1
    assert merged["B"].customer_name == "b" and merged["B"].source_priority == 2 and merged["B"].customer_id is None
    assert merged["C"].source_priority == 2


def test_cohort_prefers_active_loan_and_drops_backup_only_accounts(spark):
    src = sources(
        spark,
        allocations=[alloc("A", "2026-06-01 00:00:00"), alloc("X", "2026-05-31 23:59:59"), alloc("Y", "2026-07-01 00:00:00")],
        allocation_backup=[alloc("C", "2026-06-10 00:00:00")],
        loan_accounts=[loan(5, "A", True), loan(9, "A", False), loan(7, "C"), loan(8, "X"), loan(10, "Y")],
    )
    rows = account_cohort(src, JUNE).collect()
    assert [(r.disbursement_id, r.loan_mst_id, r.loan_status) for r in rows] == [("A", 5, "Active")]


def test_null_activity_is_preferred_then_highest_loan(spark):
    src = sources(
        spark,
        allocations=[alloc("A", "2026-06-01 00:00:00"), alloc("B", "2026-06-01 00:00:00")],
        loan_accounts=[loan(5, "A", True), loan(4, "A", None), loan(6, "B", False), loan(8, "B", False)],
    )
    got = sorted((r.disbursement_id, r.loan_mst_id, r.loan_status) for r in account_cohort(src, JUNE).collect())
    assert got == [("A", 4, "Inactive"), ("B", 8, "Inactive")]


def test_collection_status_against_one_emi(spark):
    src = sources(
        spark,
        allocations=[alloc("A", "2026-06-01 00:00:00", emi_amount=money(1000)), alloc("B", "2026-06-01 00:00:00", emi_amount=money(1001)),
                     alloc("Z", "2026-06-01 00:00:00", emi_amount=None)],
        loan_accounts=[loan(1, "A"), loan(2, "B"), loan(3, "Z")],
        loan_payments=[
            dict(loan_mst_id=1, disbursement_id="A", bank_mst_id=53, collected_date=ts("2026-06-03 00:00:00"), collected_amt=money(400)),
            dict(loan_mst_id=1, disbursement_id="A", bank_mst_id=53, collected_date=ts("2026-06-30 23:59:59"), collected_amt=money(600)),
            dict(loan_mst_id=1, disbursement_id="A", bank_mst_id=53, collected_date=ts("2026-07-01 00:00:00"), collected_amt=money(999)),
            dict(loan_mst_id=2, disbursement_id="B", bank_mst_id=53, collected_date=ts("2026-06-03 00:00:00"), collected_amt=money(400)),
            dict(loan_mst_id=2, disbursement_id="B", bank_mst_id=53, collected_date=ts("2026-06-04 00:00:00"), collected_amt=money(600)),
        ],
    )
    cohort = account_cohort(src, JUNE)
    totals = pay.total_collection(pay.cohort_payments(src["loan_payments"], cohort, JUNE))
    got = {r.disbursement_id: r for r in pay.collection_status(cohort, totals).collect()}
    assert (got["A"].collection_ge_1_emi, got["A"].resolve_pos) == (money(1000), money(1000))
    assert (got["B"].collection_ge_1_emi, got["B"].resolve_pos) == (money(0), money(0))
    # No payments and no EMI: 0 >= 0, so both are 0 and the total stays null.
    assert got["Z"].total_collected_amt is None and got["Z"].collection_ge_1_emi == money(0)


def test_transcript_keeps_empty_items_and_drops_the_bot(spark):
    src = sources(
        spark,
        allocations=[alloc("A", "2026-06-01 00:00:00")],
        loan_accounts=[loan(1, "A")],
        chat_messages=[
            dict(message_id=1, loan_mst_id=1, message_date=ts("2026-06-02 10:00:00"), assigned_to=None, content="a"),
            dict(message_id=2, loan_mst_id=1, message_date=ts("2026-06-02 11:00:00"), assigned_to="agent_1", content=None),
            dict(message_id=3, loan_mst_id=1, message_date=ts("2026-06-02 12:00:00"), assigned_to="system", content="b"),
            dict(message_id=4, loan_mst_id=1, message_date=ts("2026-06-02 09:00:00"), assigned_to="System", content="bot"),
        ],
    )
    cohort = account_cohort(src, JUNE)
    got = message_transcript(customer_messages(src["chat_messages"], cohort, JUNE)).collect()
    assert [(r.loan_mst_id, r.all_messages) for r in got] == [(1, "a |  | b")]


def _voice(qid, loan_id, when, duration, recording="rec://x", tried=1, text="Pay Later"):
    return dict(voicebot_queue_id=qid, loan_mst_id=loan_id, bank_mst_id=53, campaign_mst_id=1, created_date=ts(when),
                call_tried=tried, call_id=f"c{qid}", call_duration=duration, recording=recording, extra_column1=text)


def _reply(rid, loan_id, vq=None, wq=None, status="Pending", when="2026-06-20 10:00:00"):
    return dict(response_id=rid, loan_mst_id=loan_id, bank_mst_id=53, voicebot_queue_id=vq, whatsapp_queue_id=wq, status=status,
                promise_date_time=ts("2026-06-25 00:00:00"), response_date_time=ts(when))


def test_promises_need_calls_longer_than_the_threshold(spark):
    src = sources(
        spark,
        allocations=[alloc("A", "2026-06-01 00:00:00")],
        loan_accounts=[loan(1, "A")],
        voice_calls=[_voice(100, 1, "2026-06-05 10:00:00", 15), _voice(101, 1, "2026-06-05 11:00:00", 16)],
        whatsapp_sends=[dict(whatsapp_queue_id=500, loan_mst_id=1, bank_mst_id=53, created_date=ts("2026-06-05 09:00:00"), is_sent=True)],
        attempt_responses=[
            _reply(1, 1, vq=100),  # 15 s call: dropped
            _reply(2, 1, vq=101),  # 16 s call: kept
            _reply(3, 1, vq=999),  # unknown call: kept
            _reply(4, 1, vq=101, wq=500),  # both ids: counts twice
            _reply(5, 1, vq=101, status="Terminated"),
            _reply(6, 1, vq=101, when="2026-07-01 00:00:00"),
        ],
        **rule_rows(),
    )
    ctx = ReportContext(src, JUNE)
    assert sorted(r.response_id for r in ctx.period_responses.collect()) == [2, 3, 4]
    pc = ctx.promise_counts.collect()
    assert [(r.voice_ptp_count, r.wa_ptp_count, r.total_ptp) for r in pc] == [(3, 1, 4)]
    flags = {r.voicebot_queue_id: r for r in ctx.voice_flags.collect()}
    assert set(flags) == {101} and flags[101].has_ptp == 1


def test_attempt_totals_sum_tries_while_summary_counts_rows(spark):
    src = sources(
        spark,
        allocations=[alloc("A", "2026-06-01 00:00:00")],
        loan_accounts=[loan(1, "A")],
        voice_calls=[_voice(100, 1, "2026-06-30 23:59:59", 20, tried=3), _voice(101, 1, "2026-07-01 00:00:00", 20, tried=5)],
        **rule_rows(),
    )
    ctx = ReportContext(src, JUNE)
    assert [(r.voice_tries, r.blaster_tries) for r in ft.attempt_totals(ctx).collect()] == [(3, 0)]
    vs = ft.voice_summary(ctx).collect()
    assert [(r.call_attempts, r.calling_date) for r in vs] == [(1, dt.date(2026, 6, 30))]


def test_recording_of_one_two_byte_character_counts_as_connected(spark):
    src = sources(
        spark,
        allocations=[alloc("A", "2026-06-01 00:00:00"), alloc("B", "2026-06-01 00:00:00")],
        loan_accounts=[loan(1, "A"), loan(2, "B")],
        voice_calls=[_voice(100, 1, "2026-06-05 10:00:00", 20, recording="x"), _voice(101, 2, "2026-06-05 10:00:00", 20, recording="é")],
        **rule_rows(),
    )
    got = {r.loan_mst_id: r.cn_nc for r in ft.voice_summary(ReportContext(src, JUNE)).collect()}
    assert got == {1: "Not Connected", 2: "Connected"}
