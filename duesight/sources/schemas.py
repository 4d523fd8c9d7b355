"""Declared schemas of the source tables.

Declaring the schema keeps empty inputs typed, lets the Parquet reader prune
columns without inferring anything, and fixes money as ``decimal(18,2)`` so
sums are exact and do not depend on partitioning.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
TS = TimestampNTZType()


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ALLOCATIONS = _schema(
    ("disbursement_id", StringType()),
    ("customer_name", StringType()),
    ("customer_id", StringType()),
    ("mobile_no", StringType()),
    ("branch_name", StringType()),
    ("branch_code", StringType()),
    ("bank_mst_id", LongType()),
    ("loan_classification", StringType()),
    ("overdue_amount", MONEY),
    ("emi_amount", MONEY),
    ("total_outstanding", MONEY),
    ("inserted_date", TS),
)

# The backup load has no customer id or branch name.
ALLOCATION_BACKUP = StructType([f for f in ALLOCATIONS.fields if f.name not in ("customer_id", "branch_name")])

LOAN_ACCOUNTS = _schema(
    ("loan_mst_id", LongType()),
    ("disbursement_id", StringType()),
    ("bank_mst_id", LongType()),
    ("is_active", BooleanType()),
    ("dnd", BooleanType()),
)

VOICE_CALLS = _schema(
    ("voicebot_queue_id", LongType()),
    ("loan_mst_id", LongType()),
    ("bank_mst_id", LongType()),
    ("campaign_mst_id", LongType()),
    ("created_date", TS),
    ("call_tried", IntegerType()),
    ("call_id", StringType()),
    ("call_duration", IntegerType()),
    ("recording", StringType()),
    ("extra_column1", StringType()),
    ("extra_column2", StringType()),
    ("deposition", StringType()),
    ("conclusion", StringType()),
    ("disbursement_id", StringType()),
)

WHATSAPP_SENDS = _schema(
    ("whatsapp_queue_id", LongType()),
    ("loan_mst_id", LongType()),
    ("bank_mst_id", LongType()),
    ("campaign_mst_id", LongType()),
    ("created_date", TS),
    ("is_sent", BooleanType()),
    ("is_delivered", BooleanType()),
    ("is_read", BooleanType()),
    ("extra_column2", StringType()),
    ("extra_column3", StringType()),
    ("received_after_send", BooleanType()),
    ("disbursement_id", StringType()),
)

BLASTER_CALLS = _schema(
    ("blaster_queue_id", LongType()),
    ("loan_mst_id", LongType()),
    ("bank_mst_id", LongType()),
    ("created_date", TS),
    ("call_tried", IntegerType()),
    ("call_connected", BooleanType()),
    ("call_duration", IntegerType()),
    ("extra_column1", StringType()),
    ("recording", StringType()),
    ("conclusion", StringType()),
    ("disbursement_id", StringType()),
)

ATTEMPT_RESPONSES = _schema(
    ("response_id", LongType()),
    ("loan_mst_id", LongType()),
    ("bank_mst_id", LongType()),
    ("voicebot_queue_id", LongType()),
    ("whatsapp_queue_id", LongType()),
    ("status", StringType()),
    ("promise_date_time", TS),
    ("response_date_time", TS),
)

CHAT_MESSAGES = _schema(
    ("message_id", LongType()),
    ("loan_mst_id", LongType()),
    ("message_date", TS),
    ("assigned_to", StringType()),
    ("content", StringType()),
)

LOAN_PAYMENTS = _schema(
    ("loan_mst_id", LongType()),
    ("disbursement_id", StringType()),
    ("bank_mst_id", LongType()),
    ("collected_date", TS),
    ("collected_amt", MONEY),
)

DISPOSITION_RANKS = _schema(
    ("rule_seq", IntegerType()),
    ("label", StringType()),
    ("rank_val", DoubleType()),
    ("category", StringType()),
)

DISPOSITION_ALIASES = _schema(
    ("rule_seq", IntegerType()),
    ("raw_disposition", StringType()),
    ("normalized_disposition", StringType()),
    ("ranking_disposition", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "allocations": ALLOCATIONS,
    "allocation_backup": ALLOCATION_BACKUP,
    "loan_accounts": LOAN_ACCOUNTS,
    "voice_calls": VOICE_CALLS,
    "whatsapp_sends": WHATSAPP_SENDS,
    "blaster_calls": BLASTER_CALLS,
    "attempt_responses": ATTEMPT_RESPONSES,
    "chat_messages": CHAT_MESSAGES,
    "loan_payments": LOAN_PAYMENTS,
    "disposition_ranks": DISPOSITION_RANKS,
    "disposition_aliases": DISPOSITION_ALIASES,
}

# Columns that a delivery of a source may leave out; they are then null.
OPTIONAL_COLUMNS: dict[str, set[str]] = {
    "voice_calls": {"disbursement_id"},
    "whatsapp_sends": {"disbursement_id", "received_after_send"},
    "blaster_calls": {"disbursement_id"},
}

# Spellings used by the operational database, mapped to our snake_case names.
# Matching ignores case and underscores, so "LoanMstID", "loanmstid" and
# "loan_mst_id" all resolve to loan_mst_id; only names that differ beyond that
# need an entry here.
COLUMN_SPELLINGS: dict[str, str] = {
    "disbursementid": "disbursement_id",
    "disposition": "deposition",
    "extracolumn1": "extra_column1",
    "extracolumn2": "extra_column2",
    "extracolumn3": "extra_column3",
    "whatsappqueueid": "whatsapp_queue_id",
    "voicebotqueueid": "voicebot_queue_id",
    "promisedatetime": "promise_date_time",
    "responsedatetime": "response_date_time",
    "receivedaftersend": "received_after_send",
}
