"""Hand-worked classification cases: cascade arm, alias and rank for each channel."""

import pytest
from pyspark.sql import functions as F

from duesight.operators import classify as cl
from duesight.operators.rules import RuleBook, rule_lookup_tables
from helpers import frame, rule_rows


@pytest.fixture(scope="module")
def rules(spark):
    r = rule_rows()
    return RuleBook(frame(spark, "disposition_ranks", r["disposition_ranks"]), frame(spark, "disposition_aliases", r["disposition_aliases"]))


def _attempts(spark, rows):
    schema = "text string, deposition string, connected boolean, duration int"
    return spark.createDataFrame(rows, schema)


VOICE_CASES = [
    # text, deposition, connected, duration -> label, rank, category, is_ptp_source
    (("Promise to pay", None, True, 30), ("Follow-up Required", 3.0, "Positive", 1)),
    (("Pay Later", None, True, 30), ("Pay Later", 1.0, "Positive", 1)),
    (("Want Settlement", None, True, 59), ("Other", 9.0, "Not Categorized", 0)),
    (("Want Settlement", None, True, 60), ("Want Settlement", 2.0, "Positive", 0)),
    (("insurance dispute", None, True, 30), ("Insurance Dispute", 7.0, "Negative", 0)),
    (("refused, promise broken", None, True, 30), ("Denied", 7.0, "Positive", 0)),
    (("", "PTP", True, 30), ("No Response", 10.9, "Positive", 0)),
    ((None, "PTP", True, 30), ("Follow-up Required", 3.0, "Positive", 1)),
    (("field visit::", None, True, 30), ("Field Visit", 4.0, "Positive", 0)),
    (("xyz", None, True, 30), ("Other", 999.0, "Not Categorized", 0)),
    (("08_SwitchedOff", None, False, 0), ("Switched Off", 14.0, "Not Contactable", 0)),
    (("8-switched off", None, False, 0), ("Switched Off", 14.0, "Not Contactable", 0)),
    (("phone switched off", None, False, 0), ("Not Reachable / Out of Network", 14.0, "Not Contactable", 0)),
    ((None, None, False, 0), ("NO ANSWER", 13.0, "Not Contactable", 0)),
    (("\u00a0Pay Later\t", None, True, 5), ("Pay Later", 1.0, "Positive", 1)),
    (("Pay\u00a0Later", None, True, 5), ("Other", 999.0, "Not Categorized", 0)),
]


@pytest.mark.parametrize("row,expected", VOICE_CASES)
def test_voice_cascade(spark, rules, row, expected):
    out = cl.classify_voice(_attempts(spark, [row]), rules, 60).select(
        "dispo_label", "dispo_rank_val", "dispo_category", "dispo_is_ptp_source"
    ).collect()
    assert tuple(out[0]) == expected


WHATSAPP_CASES = [
    ("ptp tomorrow", ("PTP Whatsapp - Free Text", 1.0, "Positive")),
    ("denied", ("Refused to Pay", 7.0, "Positive")),
    ("hello:", ("hello:", 9.0, "Not Categorized")),
    (None, ("No Answer", 13.0, "Not Contactable")),
]


@pytest.mark.parametrize("text,expected", WHATSAPP_CASES)
def test_whatsapp_cascade(spark, rules, text, expected):
    df = spark.createDataFrame([(text,)], "text string").withColumn(
        "connected", F.coalesce(F.trim("text") != "", F.lit(False))
    )
    no = F.lit(False)
    out = cl.classify_whatsapp(df, rules, no, no, no, no).select("dispo_label", "dispo_rank_val", "dispo_category").collect()
    assert tuple(out[0]) == expected


def test_whatsapp_reply_flags_win(spark, rules):
    df = spark.createDataFrame([("hello", True)], "text string, connected boolean")
    out = cl.classify_whatsapp(df, rules, F.lit(False), F.lit(False), F.lit(True), F.lit(True)).select("dispo_label").first()
    assert out[0] == "PTP - WhatsApp"


BLASTER_CASES = [
    (("PTP token", None, True, 30), ("PTP", 3.0, "Positive")),
    (("Blaster Completed", None, True, 30), ("No Response", 10.9, "Positive")),
    ((None, None, False, 0), ("No Answer", 13.0, "Not Contactable")),
]


@pytest.mark.parametrize("row,expected", BLASTER_CASES)
def test_blaster_cascade(spark, rules, row, expected):
    out = cl.classify_blaster(_attempts(spark, [row]), rules, 60).select("dispo_label", "dispo_rank_val", "dispo_category").collect()
    assert tuple(out[0]) == expected


def test_lookup_keys_collapse_case_and_space(spark, rules):
    r = rule_rows()
    t = rule_lookup_tables(frame(spark, "disposition_ranks", r["disposition_ranks"]), frame(spark, "disposition_aliases", r["disposition_aliases"]))
    rows = {(x.lookup, x.key): x for x in t.collect()}
    # 'PTP' and ' ptp ' share a key; the lower rule_seq wins.
    assert rows[("alias", "PTP")].target == "Follow-up Required"
    # 'Other' and ' other ' share a key and rank; the first declared wins, spelled as stored.
    assert rows[("rank", "OTHER")].target == "Other"
    # 'NO ANSWER' and 'No Answer' tie on rank and category; the first declared wins.
    assert rows[("rank", "NO ANSWER")].target == "NO ANSWER"
    assert len([k for k in rows if k[0] == "rank"]) == 11


def test_carrier_codes_ignore_spelling(spark):
    from duesight.functions.text import carrier_key, carrier_label

    df = spark.createDataFrame([(x,) for x in ["08_SwitchedOff", "8-switched off", "SWITCHED OFF", "08 switched_off!", "x"]], "t string")
    labels = [r[0] for r in df.select(carrier_label(carrier_key("t"))).collect()]
    assert labels == ["Switched Off"] * 4 + [None]
