"""Keyword cascades that turn free-text call and message outcomes into disposition labels.

A cascade is an ordered list of arms ``(test, label)``; the first arm whose
test holds gives the label. Arms are built from named fragments over one
normalised view of the text, so each channel's cascade reads as a list. The
arms are SQL expressions over the view's columns, compiled into one
``CASE WHEN`` per cascade with a single ``F.expr`` call: the rules stay data,
the expression is built in one round trip, and it runs in generated code.
Matching is plain substring on the upper-cased text, so ``OTHER`` also
matches "mother".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.functions.text import CARRIER_LABELS, carrier_key, clean_label, effective_duration, label_key, strip_edges

Arm = tuple[str, str]

# Words that signal a promise inside a longer outcome text.
PROMISE_WORDS = ("PTP", "PROMISE", "PENDING")
# Exact outcome spellings that are kept as they are (compared ignoring case).
EXACT_LABELS = (
    "Inquiry",
    "Payment Inquiry",
    "Overdue Inquiry",
    "Payment Difficulty",
    "Payment Arrangement",
    "Greeting/Confirmation",
    "Family/Third Party",
    "Contact Verification",
    "No Request",
    "Unclear Intent",
    "Service Request",
    "Complaint/Escalation",
    "Account Issue",
)
# Lower-case codes a bot writes for a future payment.
FUTURE_PAY_CODES = ("futurepay", "ready_to_pay", "willing_to_pay")


def q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def any_of(*tests: str) -> str:
    return "(" + " OR ".join(tests) + ")"


def all_of(*tests: str) -> str:
    return "(" + " AND ".join(tests) + ")"


@dataclass(frozen=True)
class TextView:
    """Column names holding the normalised forms of one outcome text (see ``prepare_view``)."""

    trimmed: str  # edge white space removed, null as ''
    upper: str
    lower: str
    compact: str  # carrier key
    duration: str  # effective call duration (0 as 1, null as 0)

    def has(self, *words: str) -> str:
        return any_of(*[f"contains({self.upper}, {q(w)})" for w in words])

    def is_(self, *codes: str) -> str:
        return f"({self.lower} IN ({', '.join(q(c.lower()) for c in codes)}))"

    @property
    def blank(self) -> str:
        return f"({self.trimmed} = '')"

    @property
    def promise(self) -> str:
        return self.has(*PROMISE_WORDS)


def prepare_view(df: DataFrame, name: str, text: Column, duration: Column) -> tuple[DataFrame, TextView]:
    """Add the normalised forms of ``text`` as columns ``_{name}_*`` and return a view over them."""
    p = f"_{name}_"
    df = df.withColumn(f"{p}t", F.coalesce(strip_edges(text), F.lit("")))
    df = df.withColumns(
        {
            f"{p}u": F.upper(F.col(f"{p}t")),
            f"{p}l": F.lower(F.col(f"{p}t")),
            f"{p}c": carrier_key(F.col(f"{p}t")),
            f"{p}d": duration,
        }
    )
    return df, TextView(f"{p}t", f"{p}u", f"{p}l", f"{p}c", f"{p}d")


def drop_views(df: DataFrame, *names: str) -> DataFrame:
    prefixes = tuple(f"_{n}_" for n in names)
    return df.drop(*[c for c in df.columns if c.startswith(prefixes)])


# Fragments: each returns the arms it contributes, in order.
def paid(v: TextView, codes: bool = True) -> list[Arm]:
    test = any_of(v.has("ALREADY PAID"), v.is_("already_paid")) if codes else v.has("ALREADY PAID")
    return [(test, q("Already Paid"))]


def refuse(v: TextView, codes: bool = True, not_ready_phrase: bool = False) -> list[Arm]:
    tests = [v.has("DENIED", "DENIES", "DENIAL", "REFUSED")]
    if codes:
        tests.append(v.is_("not_ready_to_pay"))
    if not_ready_phrase:
        tests.append(v.has("NOT READY TO PAY"))
    return [(any_of(*tests), q("Refused to pay"))]


def disputes(v: TextView, codes: bool = True) -> list[Arm]:
    last = any_of(v.has("DISPUTE"), v.is_("dispute_raised")) if codes else v.has("DISPUTE")
    return [
        (v.has("CONFUSION"), q("Confusion")),
        (v.has("PAYMENT DISPUTE"), q("Payment Dispute")),
        (v.has("INSURANCE"), q("Insurance Dispute")),
        (last, q("Dispute")),
    ]


def follow(v: TextView, codes: bool = True) -> list[Arm]:
    test = any_of(v.has("FOLLOW_UP_REQUIRED"), v.is_("follow_up_required")) if codes else v.has("FOLLOW_UP_REQUIRED")
    return [(test, q("Follow-up Required"))]


def callback(v: TextView) -> list[Arm]:
    return [(v.is_("callback", "call back"), q("Call Back"))]


def exact(v: TextView) -> list[Arm]:
    return [(f"({v.lower} = {q(x.lower())})", q(x)) for x in EXACT_LABELS]


def token(v: TextView, label: str = "PTP - Token Amount") -> list[Arm]:
    return [(all_of(v.has("TOKEN"), v.promise), q(label))]


def settle(v: TextView, codes: bool = False, label: str = "PTP (Promise to Pay) - Settlement") -> list[Arm]:
    promise = any_of(v.promise, v.is_(*FUTURE_PAY_CODES)) if codes else v.promise
    return [(all_of(v.has("SETTLEMENT"), promise), q(label))]


def brief(v: TextView, seconds: int) -> list[Arm]:
    return [(all_of(v.has("SETTLEMENT"), f"({v.duration} < {int(seconds)})"), q("Other"))]


def ptp(v: TextView, codes: bool = False, label: str = "PTP") -> list[Arm]:
    value = label if label.startswith("CASE") else q(label)
    arms: list[Arm] = []
    if codes:
        arms.append((any_of(v.is_(*FUTURE_PAY_CODES), v.has("WILL PAY AFTER SOMETIME")), value))
    test = v.has("PENDING", "PTP", "PROMISE", "DUE DATE PAYMENT INTENDED", "NO EARLY PAYMENT", "CONFIRM")
    if codes:
        test = any_of(test, v.is_("positive"))
    arms.append((test, value))
    return arms


def wrong(v: TextView, codes: bool = False) -> list[Arm]:
    arms: list[Arm] = []
    if codes:
        arms.append((v.is_("wrongnumber", "wrong number"), q("Wrong Contact")))
    arms.append((v.has("WRONG CONTACT", "WRONG NUMBER"), q("Wrong Contact")))
    return arms


def unaware(v: TextView) -> list[Arm]:
    return [(v.has("UNAWARE", "COMMUNICATION ISSUE", "LANGUAGE"), q("Unaware / Communication Issue"))]


def health(v: TextView) -> list[Arm]:
    return [(v.has("FAMILY ISSUE", "HEALTH"), q("Health / Family Issue"))]


def officer(v: TextView) -> list[Arm]:
    return [(v.is_("collectionofficer missing", "collection officer missing"), q("Collection Officer Missing"))]


def other(v: TextView) -> list[Arm]:
    return [(v.has("OTHER"), q("Other"))]


def noisy(v: TextView) -> list[Arm]:
    return [(v.has("NOISY ENV"), q("Noisy Env"))]


def short(v: TextView) -> list[Arm]:
    return [(v.has("INSUFFICIENT CALL DURATION", "CALL TOO SHORT"), q("Call too short for categorization"))]


def neutral(v: TextView) -> list[Arm]:
    return [(v.is_("neutral"), q("Neutral"))]


def hangup(v: TextView) -> list[Arm]:
    return [(v.has("DISCONNECTED", "HANG UP", "HANGUP"), q("Hang Up / No Response"))]


def carrier_case(key_sql: str) -> str:
    """The standard label of a compacted carrier key (null for any other key)."""
    whens = " ".join(f"WHEN {q(k)} THEN {q(v)}" for k, v in CARRIER_LABELS.items())
    return f"CASE {key_sql} {whens} END"


def carrier(v: TextView) -> list[Arm]:
    keys = ", ".join(q(k) for k in CARRIER_LABELS)
    return [(f"({v.compact} IN ({keys}))", carrier_case(v.compact))]


def failed(v: TextView) -> list[Arm]:
    return [(v.has("FAILED", "CONGESTION"), q("No Answer"))]


def off(v: TextView) -> list[Arm]:
    return [(v.has("SWITCHED OFF", "OUT OF SERVICE", "NOT REACHABLE"), q("Not Reachable / Out of Network"))]


def busy(v: TextView) -> list[Arm]:
    return [(v.has("BUSY"), q("Busy"))]


def silent(v: TextView) -> list[Arm]:
    return [(v.has("NO COMM", "ANSWERED"), q("No Answer"))]


def echo(v: TextView) -> str:
    """The trimmed text with any-case ``busy`` respelled ``Busy``."""
    return f"regexp_replace({v.trimmed}, '(?i)busy', 'Busy')"


def cascade_sql(arms: list[Arm], otherwise: str) -> str:
    """Ordered arms as one CASE expression; a null test falls through."""
    if not arms:
        return otherwise
    whens = " ".join(f"WHEN coalesce({test}, false) THEN {value}" for test, value in arms)
    return f"CASE {whens} ELSE {otherwise} END"


def cascade(arms: list[Arm], otherwise: str) -> Column:
    return F.expr(cascade_sql(arms, otherwise))


def voice_connected_arms(v: TextView, brief_seconds: int) -> list[Arm]:
    return (
        [(v.blank, q("No Response"))]
        + paid(v)
        + [(v.has("NO COMM"), q("Hang Up / No Response"))]
        + refuse(v)
        + disputes(v)
        + follow(v)
        + callback(v)
        + exact(v)
        + token(v)
        + settle(v, codes=True)
        + brief(v, brief_seconds)
        + ptp(v, codes=True)
        + wrong(v, codes=True)
        + unaware(v)
        + health(v)
        + officer(v)
        + other(v)
        + noisy(v)
        + short(v)
        + neutral(v)
    )


def voice_not_connected_arms(v: TextView) -> list[Arm]:
    return (
        hangup(v)
        + carrier(v)
        + failed(v)
        + off(v)
        + busy(v)
        + silent(v)
        + refuse(v, codes=False, not_ready_phrase=True)
        + exact(v)
        + token(v)
        + settle(v)
        + ptp(v)
        + wrong(v)
        + unaware(v)
        + health(v)
        + other(v)
        + noisy(v)
        + short(v)
        + [(v.blank, q("No Answer"))]
    )


def blaster_connected_arms(v: TextView, brief_seconds: int) -> list[Arm]:
    return (
        [(v.blank, q("No Response")), (v.has("BLASTER COMPLETED"), q("Blaster Completed"))]
        + paid(v, codes=False)
        + refuse(v, codes=False)
        + disputes(v, codes=False)
        + follow(v, codes=False)
        + [(v.has("CALL BACK"), q("Call Back"))]
        + token(v)
        + settle(v)
        + brief(v, brief_seconds)
        + ptp(v)
        + wrong(v)
        + unaware(v)
        + health(v)
        + other(v)
    )


def blaster_not_connected_arms(v: TextView) -> list[Arm]:
    return (
        [(v.blank, q("No Communication"))]
        + hangup(v)
        + carrier(v)
        + failed(v)
        + off(v)
        + busy(v)
        + silent(v)
        + refuse(v, codes=False)
        + ptp(v)
        + wrong(v)
        + unaware(v)
        + other(v)
    )


def whatsapp_arms(v: TextView, raw: str, paid_f: str, denied_f: str, ptp_f: str, responded: str) -> list[Arm]:
    """WhatsApp reply cascade: reply flags first, then the customer's text."""
    free = "PTP Whatsapp - Free Text"
    return (
        [(paid_f, q("Already Paid")), (denied_f, q("Refused to pay")), (ptp_f, q("PTP - WhatsApp"))]
        + paid(v, codes=False)
        + [(v.has("DENIED"), q("Refused to pay")), (v.has("NO COMM"), q("No Response"))]
        + token(v, label=free)
        + settle(v, label=free)
        + ptp(v, label=free)
        + disputes(v, codes=False)
        + wrong(v)
        + unaware(v)
        + health(v)
        + noisy(v)
        + short(v)
        + other(v)
        + hangup(v)
        + carrier(v)
        + failed(v)
        + busy(v)
        + off(v)
        + [(f"NOT {v.blank}", raw), (responded, q("Not Categorized"))]
    )


def call_text(connected: Column) -> Column:
    """Outcome text of a voice call: a connected call without ``extra_column1`` has it in ``deposition``."""
    return F.when(connected, F.coalesce(strip_edges(F.col("text")), strip_edges(F.col("deposition")))).otherwise(F.col("text"))


def classify_voice(df: DataFrame, rules, brief_seconds: int) -> DataFrame:
    """Label voice calls: connected calls read the bot disposition (falling back to
    ``deposition`` only when ``extra_column1`` is null), others the dialler text."""
    dur = effective_duration(F.col("duration"))
    conn_text = F.coalesce(strip_edges(F.col("text")), strip_edges(F.col("deposition")))
    df, v_conn = prepare_view(df, "vc", conn_text, dur)
    df, v_nc = prepare_view(df, "vn", F.col("text"), dur)
    raw = F.expr(
        f"CASE WHEN connected THEN {cascade_sql(voice_connected_arms(v_conn, brief_seconds), echo(v_conn))} "
        f"ELSE {cascade_sql(voice_not_connected_arms(v_nc), echo(v_nc))} END"
    )
    df = drop_views(df.withColumn("_dispo_raw", raw), "vc", "vn")
    return rules.resolve(df, F.col("_dispo_raw"), F.col("connected"), out="dispo_").drop("_dispo_raw")


def classify_blaster(df: DataFrame, rules, brief_seconds: int) -> DataFrame:
    """Label Blaster calls; a ``PTP - ...`` label shows as PTP but keeps its own rank."""
    df, v = prepare_view(df, "bl", F.col("text"), effective_duration(F.col("duration")))
    not_connected = f"CASE WHEN text IS NULL THEN 'No Communication' ELSE {echo(v)} END"
    raw = F.expr(
        f"CASE WHEN connected THEN {cascade_sql(blaster_connected_arms(v, brief_seconds), echo(v))} "
        f"ELSE {cascade_sql(blaster_not_connected_arms(v), not_connected)} END"
    )
    df = drop_views(df.withColumn("_dispo_raw", raw), "bl")
    df = rules.resolve(df, F.col("_dispo_raw"), F.col("connected"), out="dispo_")
    cleaned = clean_label(F.col("_dispo_raw"))
    ptp_variant = cleaned.startswith("PTP - ") & (cleaned != "PTP - WhatsApp")
    return df.withColumn("dispo_label", F.when(ptp_variant, F.lit("PTP")).otherwise(F.col("dispo_label"))).drop("_dispo_raw")


def classify_whatsapp(df: DataFrame, rules, paid_f: Column, denied_f: Column, ptp_f: Column, responded: Column) -> DataFrame:
    """Label WhatsApp messages through the reply cascade and the WhatsApp resolution policy.

    The alias decides the label when there is one; otherwise the cascade's own
    output is kept as written. Ranks come from the ranking table, with
    Denied shown as "Refused to Pay" (7, Positive), the two WhatsApp promise
    labels ranked 1, and unranked labels 9 / Not Categorized when connected.
    """
    p = "_wa_"
    df = df.withColumns({f"{p}paid": paid_f, f"{p}denied": denied_f, f"{p}ptp": ptp_f, f"{p}resp": responded})
    df, v = prepare_view(df, "wt", F.col("text"), F.lit(0))
    raw = cascade(whatsapp_arms(v, "text", f"{p}paid", f"{p}denied", f"{p}ptp", f"{p}resp"), q("No Answer"))
    df = drop_views(df.withColumn(f"{p}raw", raw), "wt").withColumn(f"{p}cleaned", clean_label(F.col(f"{p}raw")))
    df = rules.with_alias(df, label_key(F.col(f"{p}cleaned")), p)
    df = df.withColumn(f"{p}ranking", F.coalesce(F.col(f"{p}alias_rank"), F.col(f"{p}cleaned")))
    df = rules.with_rank(df, label_key(F.col(f"{p}ranking")), p)
    wa_ptp = f"{p}cleaned IN ('PTP - WhatsApp', 'PTP Whatsapp - Free Text')"
    denied = f"coalesce({p}ranking = 'Denied', false)"
    norm_or_raw = f"coalesce(nullif({p}alias_norm, ''), nullif({p}raw, ''))"
    conn = "coalesce(connected, false)"
    df = df.withColumns(
        {
            "dispo_label": F.expr(
                f"CASE WHEN {denied} THEN 'Refused to Pay' WHEN {wa_ptp} THEN {p}cleaned "
                f"WHEN {norm_or_raw} IS NOT NULL THEN {norm_or_raw} WHEN {p}cleaned <> '' THEN {p}cleaned "
                f"WHEN {conn} THEN 'Not Categorized' ELSE 'No Answer' END"
            ),
            "dispo_rank_val": F.expr(
                f"CASE WHEN {denied} THEN 7.0D WHEN {wa_ptp} THEN 1.0D WHEN {p}rank_val IS NOT NULL THEN {p}rank_val "
                f"WHEN {conn} THEN 9.0D ELSE 10.9D END"
            ),
            "dispo_category": F.expr(
                f"CASE WHEN {denied} OR {wa_ptp} THEN 'Positive' WHEN {p}rank_category IS NOT NULL THEN {p}rank_category "
                f"WHEN {conn} THEN 'Not Categorized' ELSE 'Positive' END"
            ),
            "dispo_is_ptp_source": F.lit(0),
        }
    )
    return df.drop(*[c for c in df.columns if c.startswith(p)])


def whatsapp_engaged_label(df: DataFrame, rules, paid_f: Column, denied_f: Column, ptp_f: Column, responded: Column,
                           out: str = "engaged_label") -> DataFrame:
    """Label of a loan's most engaged message: the reply cascade with its real reply flags,
    cleaned, shown in the ranking table's first-declared spelling when it has one."""
    p = "_we_"
    df = df.withColumns({f"{p}paid": paid_f, f"{p}denied": denied_f, f"{p}ptp": ptp_f, f"{p}resp": responded})
    df, v = prepare_view(df, "wv", F.col("text"), F.lit(0))
    raw = cascade(whatsapp_arms(v, "text", f"{p}paid", f"{p}denied", f"{p}ptp", f"{p}resp"), q("No Answer"))
    df = drop_views(df.withColumn(f"{p}cleaned", clean_label(raw)), "wv")
    df = rules.with_spelling(df, F.upper(F.col(f"{p}cleaned")), f"{p}spelled")
    df = df.withColumn(out, F.coalesce(F.col(f"{p}spelled"), F.col(f"{p}cleaned")))
    return df.drop(*[c for c in df.columns if c.startswith(p)])


def with_cascade_labels(attempts: DataFrame, rules, brief_seconds: int) -> DataFrame:
    """Attach ``dispo_label``, ``dispo_rank_val``, ``dispo_category`` and ``dispo_is_ptp_source``
    from each channel's cascade. WhatsApp messages are labelled from their text
    alone here (reply flags are not part of the period classification)."""
    from duesight.operators.attempts import BLASTER, VOICE, WHATSAPP

    no = F.lit(False)
    voice = classify_voice(attempts.where(F.col("channel") == VOICE), rules, brief_seconds)
    blaster = classify_blaster(attempts.where(F.col("channel") == BLASTER), rules, brief_seconds)
    wa = classify_whatsapp(attempts.where(F.col("channel") == WHATSAPP), rules, no, no, no, no)
    return voice.unionByName(wa).unionByName(blaster)


def latest_call_code(v: TextView, raw_text: str, raw_duration: str, connected: str, has_promise_time: str,
                     brief_seconds: int, category: bool) -> Column:
    """Code (or, with ``category``, category) shown for a loan's newest voice call.

    Connected calls follow the connected voice cascade without the no-comm,
    noisy and too-short arms; settlement talk is discounted on the recorded
    duration; a promise becomes "PTP - Date" when the call's replies carry a
    promise time. Other calls show their carrier label or their own text.
    Arguments other than the view are SQL expressions.
    """
    ptp_label = f"CASE WHEN {has_promise_time} THEN 'PTP - Date' ELSE 'PTP' END"
    if category:
        tok = token(v)
        sett = settle(v, codes=True)
    else:
        tok = [(v.has("TOKEN_AMOUNT"), q("PTP - Token Amount"))]
        sett = [(all_of(v.has("SETTLEMENT"), any_of(v.promise, v.is_(*FUTURE_PAY_CODES))), q("PTP - Settlement"))]
    arms = (
        [(v.blank, q("No Response"))]
        + paid(v)
        + refuse(v)
        + disputes(v)
        + follow(v)
        + callback(v)
        + exact(v)
        + tok
        + sett
        + [(all_of(v.has("SETTLEMENT"), f"({raw_duration} < {int(brief_seconds)})"), q("Other"))]
        + ptp(v, codes=True, label=ptp_label)
        + wrong(v, codes=True)
        + unaware(v)
        + health(v)
        + officer(v)
        + other(v)
        + neutral(v)
    )
    raw_key = f"regexp_replace(regexp_replace(upper({raw_text}), '^[0-9]+[_ \\t-]*', ''), '[^A-Z0-9]', '')"
    not_connected = f"coalesce({carrier_case(raw_key)}, {echo(v)})"
    code = F.expr(f"CASE WHEN {connected} THEN {cascade_sql(arms, echo(v))} ELSE {not_connected} END")
    return clean_label(code)


def latest_blaster_code(v: TextView, raw_text: str, raw_duration: str, connected: str) -> Column:
    """Code of a loan's newest Blaster call: discounted settlement talk, else its text.
    Arguments other than the view are SQL expressions."""
    brief_talk = all_of(v.has("SETTLEMENT"), f"NOT {v.promise}", f"({raw_duration} < 60)")
    conn = cascade_sql([(brief_talk, q("Other")), (f"NOT {v.blank}", v.trimmed)], q("No Response"))
    raw_key = f"regexp_replace(regexp_replace(upper({raw_text}), '^[0-9]+[_ \\t-]*', ''), '[^A-Z0-9]', '')"
    not_conn = cascade_sql([(f"({carrier_case(raw_key)} IS NOT NULL)", carrier_case(raw_key)), (f"NOT {v.blank}", v.trimmed)],
                           q("No Communication"))
    return clean_label(F.expr(f"CASE WHEN {connected} THEN {conn} ELSE {not_conn} END"))


# Blaster codes shown in the report under the display vocabulary (exact spellings).
BLASTER_DISPLAY = {
    "PTP": "Follow-up Required",
    "Pending": "Follow-up Required",
    "Promise to Pay": "Follow-up Required",
    "PTP (Promise to Pay)": "Follow-up Required",
    "PTP - Token Amount": "Follow-up Required",
    "PTP - Settlement": "Follow-up Required",
    "PTP (Promise to Pay) - Settlement": "Follow-up Required",
    "Call Back": "Follow-up Required",
    "Refused to pay": "Denied",
    "Refused to Pay": "Denied",
    "Dispute": "Payment Dispute",
    "Answered": "No Response",
    "ANSWERED": "No Response",
    "Blaster Completed": "No Response",
    "Hang Up / No Response": "Hang Up",
    "Unaware / Communication Issue": "Communication Issue",
    "No Communication": "No Answer",
}


def blaster_display(code: Column, has_call: Column, connected: Column) -> Column:
    """Report vocabulary for a Blaster code; blank codes show by call state."""
    mapping = F.create_map(*[F.lit(x) for kv in BLASTER_DISPLAY.items() for x in kv])
    mapped = F.coalesce(F.element_at(mapping, code), code)
    blank = code.isNull() | (strip_edges(code) == "")
    return (
        F.when(~blank, mapped)
        .when(~has_call, F.lit(""))
        .when(connected, F.lit("No Response"))
        .otherwise(F.lit("No Answer"))
    )


def lookback_voice_label(v: TextView, connected: str, long_call: str, paid_f: str, denied_f: str, ptp_f: str,
                         brief_seconds: int) -> str:
    """Previous-month voice cascade (SQL): replies first (on calls long enough), then the text."""
    arms = (
        [
            (all_of(long_call, paid_f), q("Already Paid")),
            (all_of(long_call, denied_f), q("Refused to pay")),
            (all_of(long_call, ptp_f), q("PTP")),
            (all_of(connected, v.blank), q("No Response")),
        ]
        + paid(v)
        + refuse(v)
        + disputes(v)
        + [(v.is_("follow_up_required"), q("Follow-up Required"))]
        + callback(v)
        + exact(v)
        + token(v)
        + settle(v, codes=True)
        + brief(v, brief_seconds)
        + ptp(v, codes=True)
        + [(v.has("WRONG"), q("Wrong Contact"))]
        + unaware(v)
        + health(v)
        + officer(v)
        + other(v)
        + noisy(v)
        + short(v)
        + neutral(v)
        + [(f"NOT {v.blank}", v.trimmed)]
    )
    return cascade_sql(arms, q("No Communication"))


def lookback_whatsapp_label(paid_f: str, denied_f: str, ptp_f: str) -> str:
    return cascade_sql(
        [(paid_f, q("Already Paid")), (denied_f, q("Refused to pay")), (ptp_f, q("PTP - WhatsApp"))],
        q("No Answer"),
    )
