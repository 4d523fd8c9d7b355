"""Small in-memory source tables for hand-worked cases.

Account numbers, names, mobiles, messages and amounts built here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from duesight.sources.schemas import SCHEMAS
from duesight.sources.tables import Sources


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def frame(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def sources(spark, **tables) -> Sources:
    frames = {name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return Sources(spark, frames)


# Rule tables for the hand-worked cases: a ranked subset and the aliases those cases need.
RANKS = [
    (1, "Pay Later", 1.0, "Positive"),
    (2, "Want Settlement", 2.0, "Positive"),
    (3, "Follow-up Required", 3.0, "Positive"),
    (4, "Field Visit", 4.0, "Positive"),
    (5, "Denied", 7.0, "Positive"),
    (6, "Insurance Dispute", 7.0, "Negative"),
    (7, "Other", 9.0, "Not Categorized"),
    (8, "No Response", 10.9, "Positive"),
    (9, "NO ANSWER", 13.0, "Not Contactable"),
    (10, "No Answer", 13.0, "Not Contactable"),
    (11, "Switched Off", 14.0, "Not Contactable"),
    (12, "Not Reachable / Out of Network", 14.0, "Not Contactable"),
    (13, " other ", 9.0, "Not Categorized"),
]
ALIASES = [
    (1, "Promise to Pay", "Follow-up Required", "Follow-up Required"),
    (2, "PTP", "Follow-up Required", "Follow-up Required"),
    (3, "Refused to pay", "Denied", "Denied"),
    (4, "Field Visit", "Field Visit", "Field Visit"),
    (5, "08_SwitchedOff", "Switched Off", "Switched Off"),
    (6, "No Communication", "No Answer", "No Answer"),
    (7, "PTP - Token Amount", "Follow-up Required", "Follow-up Required"),
    (8, "Blaster Completed", "No Response", "No Response"),
    (9, " ptp ", "Other", "Other"),
]


def rule_rows():
    ranks = [dict(rule_seq=a, label=b, rank_val=c, category=d) for a, b, c, d in RANKS]
    aliases = [dict(rule_seq=a, raw_disposition=b, normalized_disposition=c, ranking_disposition=d) for a, b, c, d in ALIASES]
    return dict(disposition_ranks=ranks, disposition_aliases=aliases)
