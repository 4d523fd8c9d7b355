"""Hand-worked cases for newest Blaster calls, most engaged messages and channel states. All contacts are made up for the tests."""

import datetime as dt

from duesight import ReportRequest
from duesight.operators import report as rp
from helpers import money, rule_rows, sources, ts

REQUEST = ReportRequest(dt.date(2026, 6, 1), dt.date(2026, 6, 30))


def _context(spark, loans, **contacts):
    accounts = [dict(disbursement_id=f"LN{i}", bank_mst_id=53, inserted_date=ts("2026-06-01"), mobile_no="9876543210", emi_amount=money(100)) for i in loans]
    masters = [dict(loan_mst_id=i, disbursement_id=f"LN{i}", bank_mst_id=53, is_active=True) for i in loans]
    rows = {name: [dict(bank_mst_id=53) | row for row in own] for name, own in contacts.items()}
    return rp.report_context(sources(spark, allocations=accounts, loan_accounts=masters, **rows, **rule_rows()), REQUEST)


def _blaster(loan, text, connected, duration=90, day=10, **more):
    return dict(blaster_queue_id=loan * 100 + day, loan_mst_id=loan, created_date=ts(f"2026-06-{day:02d} 10:00:00"), call_tried=2, call_connected=connected, call_duration=duration, extra_column1=text) | more


BLASTER_CODES = [
    ("Wants settlement", True, 59, "Other"),  # too short to settle anything
    ("Wants settlement", True, 60, "Wants settlement"),
    ("Settlement promise", True, 10, "Settlement promise"),
    ("Wants settlement", True, None, "Wants settlement"),
    ("  Call Back:: ", True, 90, "Call Back"),
    (" ", True, 90, "No Response"),
    ("08_SwitchedOff", False, 0, "Switched Off"),
    ("network-congestion", False, 0, "Network Congestion"),
    ("BUSY", None, 0, "Busy"),  # an unknown connection counts as none
    ("Left a note:", False, 0, "Left a note"),
    (None, False, 0, "No Communication"),
]


def test_newest_blaster_call(spark):
    newest = [_blaster(i, text, connected, duration, conclusion=f"c{i}") for i, (text, connected, duration, _) in enumerate(BLASTER_CODES, 1)]
    older = [_blaster(i, "Older", True, day=9) for i in range(1, len(BLASTER_CODES) + 1)]
    found = {r.loan_mst_id: r for r in rp.latest_blaster(_context(spark, range(1, len(BLASTER_CODES) + 1), blaster_calls=older + newest)).collect()}
    assert {i: r.blaster_dp_code for i, r in found.items()} == {i: case[3] for i, case in enumerate(BLASTER_CODES, 1)}
    for i, (_, connected, duration, _) in enumerate(BLASTER_CODES, 1):
        r = found[i]
        assert (r.blaster_conclusion, r.blaster_call_duration, r.blaster_attempts) == (f"c{i}", duration, 4)
        assert (r.blaster_connected_count, r.blaster_not_connected_count) == ((2, 0) if connected else (1, 1))


def _message(loan, day, text=None, **more):
    return dict(whatsapp_queue_id=loan * 100 + day, loan_mst_id=loan, created_date=ts(f"2026-06-{day:02d} 10:00:00"), is_sent=True, extra_column2=text, extra_column3=f"r{day}") | more


def _reply(loan, day, status):
    return dict(response_id=loan * 100 + day, loan_mst_id=loan, whatsapp_queue_id=loan * 100 + day, status=status, response_date_time=ts("2026-06-20 10:00:00"))


def test_most_engaged_message(spark):
    messages = [
        _message(1, 5), _message(1, 6, "already paid"), _message(1, 7, is_read=True),  # answered beats text and newer
        _message(2, 5), _message(2, 6, "ALREADY PAID in cash"), _message(2, 7),  # text beats plain sends
        _message(3, 5, is_delivered=True), _message(3, 6, "wrong number"),  # of the engaged ones, those without text come first
        _message(4, 5), _message(4, 8), _message(4, 7),  # nothing but sends: the newest
        _message(5, 5, "Promise, token amount"), _message(5, 6, " "),
        _message(6, 5, "Something else:"), _message(7, 5), _message(8, 5, "paid?"),
    ]
    replies = [_reply(1, 5, "Pending"), _reply(7, 5, "Anything"), _reply(8, 5, "Denied")]
    ctx = _context(spark, range(1, 9), whatsapp_sends=messages, attempt_responses=replies)
    found = {r.loan_mst_id: (r.whatsapp_sent_date.day, r.whatsapp_latest_disposition, r.whatsapp_reason) for r in rp.latest_whatsapp(ctx).collect()}
    # Labels take the spelling of the first equal one in the ranking table.
    assert found == {
        1: (5, "PTP - WhatsApp", "r5"), 2: (6, "Already Paid", "r6"), 3: (5, "NO ANSWER", "r5"), 4: (8, "NO ANSWER", "r8"),
        5: (5, "PTP Whatsapp - Free Text", "r5"), 6: (5, "Something else", "r5"), 7: (5, "Not Categorized", "r5"), 8: (5, "Refused to pay", "r5"),
    }


def test_channel_states(spark):
    call = lambda loan, recording, text=None: dict(voicebot_queue_id=loan, loan_mst_id=loan, created_date=ts("2026-06-10 10:00:00"), call_tried=1, call_id="c", call_duration=90, recording=recording, extra_column1=text)
    ctx = _context(
        spark, range(1, 8),
        voice_calls=[call(1, "s3://r/1", "field visit"), call(2, None, "08_SwitchedOff"), call(3, "x")],  # "x" is neither a recording nor blank
        blaster_calls=[_blaster(1, "Answered", True), _blaster(2, "Refused to Pay", True), _blaster(3, None, False), _blaster(4, "Call Back", None)],
        whatsapp_sends=[_message(1, 5), _message(2, 5, is_delivered=True), _message(3, 5, is_read=True), _message(4, 5), _message(5, 5)],
        attempt_responses=[_reply(4, 5, "Anything")],
        chat_messages=[dict(message_id=i, loan_mst_id=i, message_date=ts("2026-06-11 10:00:00"), content="ok") for i in (5, 6)],
    )
    found = {r.loan_mst_id: r for r in rp.channel_status(ctx).collect()}
    voice = {i: (r.voicebot_cn_nc, r.voicebot_cn_flag, r.voicebot_latest_dp) for i, r in found.items()}
    assert voice[1] == ("CN", 1, "Field Visit") and voice[2] == ("NC", 0, "Switched Off")
    assert voice[3][:2] == ("", 0) and voice[3][2] != "" and all(voice[i] == ("", 0, "") for i in (4, 5, 6, 7))
    assert {i: (r.blaster_cn_nc, r.blaster_cn_flag, r.blaster_latest_dp) for i, r in found.items()} == {
        1: ("CN", 1, "No Response"), 2: ("CN", 1, "Denied"), 3: ("NC", 0, "No Answer"), 4: ("NC", 0, "Follow-up Required"),
        5: ("", 0, ""), 6: ("", 0, ""), 7: ("", 0, ""),
    }
    # Sent, delivered, read: a reply or a chat message shows that the message was read.
    assert {i: (r.wa_sent, r.wa_delivered, r.wa_read) for i, r in found.items()} == {
        1: (1, 0, 0), 2: (1, 1, 0), 3: (1, 1, 1), 4: (1, 1, 1), 5: (1, 1, 1), 6: (0, 0, 0), 7: (0, 0, 0),
    }
    assert [found[i].dp_code_whatsapp == "" for i in (5, 6, 7)] == [False, True, True]


MASTER = {
    "bigint": "loan_mst_id call_attempts calls_connected calls_not_connected blaster_attempts blaster_connected_count blaster_not_connected_count"
    " whatsapp_attempts whatsapp_delivered_count whatsapp_read_count whatsapp_connected_count voice_reply_queue_id reply_whatsapp_queue_id"
    " whatsapp_reply_queue_id voicebot_queue_id blaster_queue_id whatsapp_queue_id best_source_queue_id ai_ptp_count wa_ptp_count",
    "decimal(18,2)": "overdue_amount emi_amount total_outstanding last_collected_amount total_collected_amt",
    "date": "voice_calling_date blaster_calling_date calling_date whatsapp_sent_date last_collection_date best_date best_ptp_date"
    " voicebot_latest_disposition_date blaster_latest_disposition_date whatsapp_latest_disposition_date whatsapp_latest_disposition_ptp_date"
    " latest_date last_connected_date",
    "timestamp_ntz": "voice_reply_promise_datetime whatsapp_reply_promise_datetime call_promise_datetime",
    "boolean": "connected_latest not_connected_latest blaster_connected_latest blaster_not_connected_latest last_wa_sent last_wa_delivered last_wa_read",
    "int": "dnd call_has_paid call_has_denied call_has_ptp unique_total_attempt unique_total_connect ai_connected_mtd blaster_connected_mtd"
    " wa_connected_mtd best_is_ptp_source last_connected_call_duration max_connected_call_duration voicebot_max_connected_call_duration",
}


def test_account_master_has_every_column(spark):
    replies = [_reply(1, 5, "Pending"), dict(response_id=9, loan_mst_id=1, voicebot_queue_id=77, status="Denied", response_date_time=ts("2026-06-21 10:00:00"))]
    table = rp.master_table(_context(spark, [1], whatsapp_sends=[_message(1, 5, "yes")], blaster_calls=[_blaster(1, "Answered", True)], attempt_responses=replies))
    kinds = dict(table.dtypes)
    assert len(table.columns) == len(kinds) == 97
    named = {c: kind for kind, names in MASTER.items() for c in names.split()}
    assert {c: kind for c, kind in kinds.items() if kind != "string"} == named
    r = table.first()
    assert (r.voice_reply_status, r.voice_reply_queue_id, r.reply_whatsapp_queue_id) == ("Denied", 77, None)
    assert (r.whatsapp_reply_status, r.whatsapp_reply_queue_id, r.whatsapp_queue_id, r.blaster_queue_id) == ("Pending", 105, 105, 110)
    assert (r.blaster_latest_disposition_date.day, r.whatsapp_latest_disposition_date.day, r.whatsapp_reason) == (10, 5, "r5")
