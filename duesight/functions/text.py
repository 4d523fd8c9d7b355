"""Scalar column functions over labels, codes, flags and dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): Java's \s, the Z (separator)
# categories, vertical tab and NEL. Spark's trim() strips only ASCII spaces.
_WS = r"[\s\p{Z}\x{0B}\x{85}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"

# Dialler carrier codes, keyed by their compacted spelling, and the outcome each means.
CARRIER_LABELS: dict[str, str] = {
    "NODOESNOTEXIST": "Number Does Not Exist",
    "USEROUTOFFCOVERAGE": "User Out Of Coverage",
    "NETWORKCONGESTION": "Network Congestion",
    "ONLYRINGING": "Only Ringing",
    "SWITCHEDOFF": "Switched Off",
    "SPEAKINGTOSOMEONEELSE": "Speaking To Someone Else",
    "CALLREJECTED": "Call Rejected",
    "OUTOFSERVICE": "Out Of Service",
    "INCOMINGNOTAVAILABLE": "Incoming Not Available",
    "BUSY": "Busy",
}


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs, NBSP, ideographic space...)."""
    return F.regexp_replace(col_(c), _EDGE_WS, "")


def label_key(c) -> Column:
    """Lookup key of a label: edge white space removed, upper-cased."""
    return F.upper(strip_edges(c))


def clean_label(c) -> Column:
    """A disposition label without edge white space and without trailing colons."""
    return F.regexp_replace(strip_edges(c), r":+[ \t]*$", "")


def is_blank(c) -> Column:
    """True when null or only white space."""
    c = col_(c)
    return c.isNull() | (strip_edges(c) == "")


def carrier_key(c) -> Column:
    """Compact a dialler code: upper-case, drop a numeric prefix and every non-alphanumeric.

    ``08_SwitchedOff``, ``8-switched off`` and ``SWITCHED OFF`` all become ``SWITCHEDOFF``.
    """
    up = F.upper(col_(c))
    return F.regexp_replace(F.regexp_replace(up, r"^[0-9]+[_ \t-]*", ""), r"[^A-Z0-9]", "")


def carrier_label(key) -> Column:
    """Standard not-connected outcome of a compacted carrier code, or null."""
    mapping = F.create_map(*[F.lit(x) for kv in CARRIER_LABELS.items() for x in kv])
    return F.element_at(mapping, col_(key))


def has_recording(c) -> Column:
    """A call connected when its recording is non-null and longer than one UTF-8 byte."""
    return F.coalesce(F.octet_length(col_(c)) > 1, F.lit(False))


def effective_duration(c) -> Column:
    """Duration used by the rules: 0 seconds counts as 1, unknown as 0."""
    c = col_(c)
    return F.when(c == 0, F.lit(1)).otherwise(F.coalesce(c, F.lit(0)))


def quote_code(c) -> Column:
    """Wrap a code in single quotes so spreadsheets keep leading zeros; null stays null."""
    return F.concat(F.lit("'"), col_(c), F.lit("'"))


def day_label(c) -> Column:
    """Day column header such as ``01-Jun-26``."""
    return F.date_format(col_(c), "dd-MMM-yy")


def flag(c) -> Column:
    """Boolean to 0/1 with null as 0."""
    return F.coalesce(col_(c).cast("int"), F.lit(0))


def true_(c) -> Column:
    """Null-safe truth: null counts as false."""
    return F.coalesce(col_(c), F.lit(False))
