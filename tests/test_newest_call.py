"""Hand-worked cases for the labels of newest and look-back calls. All calls are made up for the tests."""

import datetime as dt

import pytest

from duesight import ReportRequest
from duesight.operators import report as rp
from helpers import money, rule_rows, sources, ts

REQUEST = ReportRequest(dt.date(2026, 6, 1), dt.date(2026, 6, 30))


def _context(spark, calls):
    account = dict(disbursement_id="LN1", bank_mst_id=53, inserted_date=ts("2026-06-01"), mobile_no="9876543210", emi_amount=money(100))
    loan = dict(loan_mst_id=1, disbursement_id="LN1", bank_mst_id=53, is_active=True)
    common = dict(loan_mst_id=1, bank_mst_id=53, call_tried=1, call_id="c", call_duration=90)
    rows = [common | dict(voicebot_queue_id=i) | c for i, c in enumerate(calls, 1)]
    return rp.report_context(sources(spark, allocations=[account], loan_accounts=[loan], voice_calls=rows, **rule_rows()), REQUEST)


@pytest.mark.parametrize(
    "text, short_code, recording, expected",
    [
        (None, "already_paid", "s3://r/1", "Already Paid"),  # a connected call without text has its outcome in the short code
        ("", "already_paid", "s3://r/1", "No Response"),  # empty text is no missing text
        ("token_amount", None, "s3://r/1", "PTP - Token Amount"),  # no further promise word is needed
    ],
)
def test_newest_call(spark, text, short_code, recording, expected):
    call = dict(created_date=ts("2026-06-10 10:00:00"), extra_column1=text, deposition=short_code, recording=recording)
    older = dict(created_date=ts("2026-06-09 10:00:00"), extra_column1="refused", recording="s3://r/0")
    ctx = _context(spark, [older, call])
    assert rp.latest_call(ctx).first().dp_code == expected
    assert rp.loan_state(ctx).first().dp_code == expected


def test_last_month_reads_the_short_code_too(spark):
    campaign = REQUEST.voice_lookback_campaigns[0]
    call = dict(created_date=ts("2026-05-10 10:00:00"), extra_column1=None, deposition="field visit", recording="s3://r/1", campaign_mst_id=campaign)
    found = rp.lookback_best_disposition(_context(spark, [call]))
    assert found.columns == ["loan_mst_id", *(f"last_month_{c}" for c in ("best_disposition", "rank", "category", "channel", "date"))]
    assert found.first().last_month_best_disposition == "Field Visit"
