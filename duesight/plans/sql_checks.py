"""SQL statements (DuckDB dialect) of what each job returns, used to test the jobs.

Each constant is a standalone query over the source tables registered as
views under their own names, for the standard run (June 2026, tenant 53,
look-back May 2026). The shared parts are spelled out once as CTE text.
"""

# Unicode edge white space, as in the library's strip_edges.
_WS = r"[\s\pZ\x{0B}\x{85}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _key(x: str) -> str:
    return f"upper({_strip(x)})"


_IN_JUNE = "CAST({} AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'"


def _june(col: str) -> str:
    return _IN_JUNE.format(col)


COHORT_CTES = f"""
snaps AS (
    SELECT disbursement_id, customer_name, customer_id, mobile_no, branch_name, branch_code, bank_mst_id,
           loan_classification, overdue_amount, emi_amount, total_outstanding, inserted_date, 1 AS source_priority
    FROM allocations WHERE bank_mst_id = 53 AND {_june('inserted_date')}
    UNION ALL
    SELECT disbursement_id, customer_name, CAST(NULL AS VARCHAR), mobile_no, CAST(NULL AS VARCHAR), branch_code, bank_mst_id,
           loan_classification, overdue_amount, emi_amount, total_outstanding, inserted_date, 2
    FROM allocation_backup WHERE bank_mst_id = 53 AND {_june('inserted_date')}
),
merged AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY disbursement_id ORDER BY inserted_date DESC, source_priority) AS rn
        FROM snaps) WHERE rn = 1
),
chosen AS (
    SELECT disbursement_id, loan_mst_id, is_active, dnd FROM (
        SELECT *, row_number() OVER (PARTITION BY disbursement_id
            ORDER BY CASE WHEN is_active IS NULL THEN 0 WHEN is_active THEN 1 ELSE 2 END, loan_mst_id DESC) AS rn
        FROM loan_accounts
        WHERE bank_mst_id = 53 AND disbursement_id IN (
            SELECT disbursement_id FROM allocations WHERE bank_mst_id = 53 AND {_june('inserted_date')})
    ) WHERE rn = 1
),
cohort AS (
    SELECT m.disbursement_id, c.loan_mst_id, m.customer_name, m.customer_id, m.mobile_no, m.branch_name, m.branch_code,
           m.bank_mst_id, m.loan_classification,
           CASE WHEN c.is_active THEN 'Active' ELSE 'Inactive' END AS loan_status,
           CASE WHEN c.dnd THEN 1 ELSE 0 END AS dnd,
           COALESCE(m.overdue_amount, 0)::DECIMAL(18,2) AS overdue_amount,
           COALESCE(m.emi_amount, 0)::DECIMAL(18,2) AS emi_amount,
           COALESCE(m.total_outstanding, 0)::DECIMAL(18,2) AS total_outstanding
    FROM merged m JOIN chosen c ON c.disbursement_id = m.disbursement_id
)"""

ATTEMPT_CTES = COHORT_CTES + f""",
attempts AS (
    SELECT 'VoiceBot' AS channel, voicebot_queue_id AS queue_id, loan_mst_id, created_date,
           CAST(created_date AS DATE) AS attempt_date, call_tried AS tries, call_duration AS duration,
           COALESCE(strlen(recording) > 1, false) AS connected, extra_column1 AS text
    FROM voice_calls
    WHERE bank_mst_id = 53 AND call_tried > 0 AND call_id IS NOT NULL AND call_id <> '' AND {_june('created_date')}
      AND loan_mst_id IN (SELECT loan_mst_id FROM cohort)
    UNION ALL
    SELECT 'WhatsApp', whatsapp_queue_id, loan_mst_id, created_date, CAST(created_date AS DATE), NULL, NULL,
           COALESCE({_strip('extra_column2')} <> '', false), extra_column2
    FROM whatsapp_sends
    WHERE bank_mst_id = 53 AND is_sent AND {_june('created_date')} AND loan_mst_id IN (SELECT loan_mst_id FROM cohort)
    UNION ALL
    SELECT 'Blaster', blaster_queue_id, loan_mst_id, created_date, CAST(created_date AS DATE), call_tried, call_duration,
           COALESCE(call_connected, false), extra_column1
    FROM blaster_calls
    WHERE bank_mst_id = 53 AND call_tried > 0 AND {_june('created_date')} AND loan_mst_id IN (SELECT loan_mst_id FROM cohort)
)"""

RULE_CTES = f"""
alias_dim AS (
    SELECT k, normalized_disposition, ranking_disposition FROM (
        SELECT {_key('raw_disposition')} AS k, *, row_number() OVER (PARTITION BY {_key('raw_disposition')} ORDER BY rule_seq) AS rn
        FROM disposition_aliases) WHERE rn = 1
),
rank_dim AS (
    SELECT k, label, rank_val, category FROM (
        SELECT {_key('label')} AS k, *, row_number() OVER (PARTITION BY {_key('label')} ORDER BY rank_val, category, rule_seq) AS rn
        FROM disposition_ranks) WHERE rn = 1
)"""


def _resolved(source: str) -> str:
    """SELECT over ``source`` (with ``text`` and ``connected``) adding label, rank_val, category, is_ptp_source."""
    return f"""
    SELECT s.*,
        COALESCE(CASE WHEN s.cl = 'PTP - Date' THEN s.cl ELSE al.normalized_disposition END, r.label,
                 CASE WHEN s.connected THEN 'Other' ELSE 'No Answer' END) AS label,
        COALESCE(r.rank_val, 999.0) AS rank_val,
        COALESCE(r.category, CASE WHEN s.connected THEN 'Not Categorized' ELSE 'Not Contactable' END) AS category,
        CASE WHEN s.cl IN ('PTP', 'PTP - Date', 'PTP Date', 'PTP - Token Amount', 'PTP (Promise to Pay) - Settlement',
                           'Promise to Pay', 'Pay Later', 'Pending') THEN 1 ELSE 0 END AS is_ptp_source
    FROM (SELECT *, regexp_replace({_strip('text')}, ':+[ \\t]*$', '') AS cl FROM {source}) s
    LEFT JOIN alias_dim al ON al.k = {_key('s.cl')}
    LEFT JOIN rank_dim r ON r.k = CASE WHEN s.cl = 'PTP - Date' THEN 'PTP DATE'
                                       ELSE {_key('COALESCE(al.ranking_disposition, s.cl)')} END"""


LABELLED_CTES = ATTEMPT_CTES + "," + RULE_CTES + f""",
labelled AS ({_resolved('attempts')})"""

RESPONSE_CTES = ATTEMPT_CTES + f""",
valid AS (
    SELECT * FROM attempt_responses WHERE bank_mst_id = 53 AND status IS NOT NULL AND status NOT IN ('', 'Terminated')
),
voice_dur AS (
    SELECT queue_id, max(COALESCE(duration, 0)) AS d FROM attempts WHERE channel = 'VoiceBot' GROUP BY queue_id
),
period_resp AS (
    SELECT v.response_id, v.loan_mst_id, v.voicebot_queue_id, v.whatsapp_queue_id, v.status, v.promise_date_time, v.response_date_time
    FROM valid v
    WHERE v.loan_mst_id IN (SELECT loan_mst_id FROM cohort) AND {_june('v.response_date_time')}
      AND NOT EXISTS (SELECT 1 FROM voice_dur d WHERE d.queue_id = v.voicebot_queue_id AND d.d <= 15)
),
wa_flags AS (
    SELECT whatsapp_queue_id, 1 AS has_any_response,
        max(CASE WHEN status IN ('Already Paid', 'Claim_Expired') THEN 1 ELSE 0 END) AS has_paid,
        max(CASE WHEN status = 'Denied' THEN 1 ELSE 0 END) AS has_denied,
        max(CASE WHEN status IN ('Pending', 'Fulfilled', 'Broken', 'Partially Paid') THEN 1 ELSE 0 END) AS has_ptp,
        max(CASE WHEN status IN ('Pending', 'Fulfilled', 'Broken', 'Partially Paid') THEN promise_date_time END) AS promise_datetime,
        max(response_date_time) AS latest_response_datetime
    FROM valid
    WHERE whatsapp_queue_id IN (SELECT queue_id FROM attempts WHERE channel = 'WhatsApp')
    GROUP BY whatsapp_queue_id
),
wa_msgs AS (
    SELECT a.*, w.is_read, w.received_after_send, w.is_delivered
    FROM attempts a
    JOIN (SELECT DISTINCT whatsapp_queue_id, is_read, received_after_send, is_delivered FROM whatsapp_sends) w
      ON w.whatsapp_queue_id = a.queue_id
    WHERE a.channel = 'WhatsApp'
)"""

PAYMENT_CTES = COHORT_CTES + f""",
pays AS (
    SELECT * FROM loan_payments
    WHERE bank_mst_id = 53 AND {_june('collected_date')} AND loan_mst_id IN (SELECT loan_mst_id FROM cohort)
)"""

CUSTOMER_MESSAGE_CTES = COHORT_CTES + f""",
cust AS (
    SELECT * FROM chat_messages
    WHERE loan_mst_id IN (SELECT loan_mst_id FROM cohort) AND {_june('message_date')}
      AND (assigned_to IS NULL OR assigned_to <> 'System')
)"""

ACCOUNT_COHORT_SQL = f"WITH {COHORT_CTES} SELECT * FROM cohort"

ALLOCATION_MERGE_SQL = f"WITH {COHORT_CTES} SELECT * FROM merged"

POOL_MIGRATION_SQL = f"""WITH {COHORT_CTES},
loads AS (
    SELECT disbursement_id, inserted_date, loan_classification, total_outstanding, 1 AS priority FROM allocations WHERE bank_mst_id = 53
    UNION ALL
    SELECT disbursement_id, inserted_date, loan_classification, total_outstanding, 2 FROM allocation_backup WHERE bank_mst_id = 53),
opening AS (
    SELECT *, row_number() OVER (PARTITION BY disbursement_id ORDER BY inserted_date < TIMESTAMP '2026-06-01' DESC,
        CASE WHEN inserted_date < TIMESTAMP '2026-06-01' THEN inserted_date END DESC, inserted_date, priority) AS n
    FROM loads WHERE inserted_date < TIMESTAMP '2026-07-01'),
moves AS (
    SELECT NULLIF({_key('o.loan_classification')}, '') AS from_pool, NULLIF({_key('m.loan_classification')}, '') AS to_pool,
           COALESCE(o.total_outstanding, 0) AS opened, COALESCE(m.total_outstanding, 0) AS closed
    FROM merged m JOIN opening o ON o.disbursement_id = m.disbursement_id AND o.n = 1)
SELECT from_pool, to_pool, count(*) AS accounts, CAST(sum(opened) AS DECIMAL(28,2)) AS opening_outstanding,
       CAST(sum(closed) AS DECIMAL(28,2)) AS closing_outstanding,
       count(*) / sum(count(*)) OVER (PARTITION BY from_pool) AS roll_rate
FROM moves GROUP BY from_pool, to_pool"""

INVALID_MOBILE_ACCOUNTS_SQL = f"""WITH {COHORT_CTES}
SELECT disbursement_id, loan_mst_id, mobile_no FROM cohort WHERE mobile_no IS NULL OR mobile_no IN ('0', 'nan')"""

REPORT_PAGE_SQL = f"WITH {COHORT_CTES} SELECT * FROM cohort ORDER BY disbursement_id LIMIT 100 OFFSET 200"

ATTEMPT_LOG_SQL = f"WITH {ATTEMPT_CTES} SELECT * FROM attempts"

LOOKBACK_ATTEMPTS_SQL = """
SELECT 'VoiceBot' AS channel, voicebot_queue_id AS queue_id, loan_mst_id, campaign_mst_id, created_date FROM voice_calls
WHERE bank_mst_id = 53 AND CAST(created_date AS DATE) BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
  AND call_tried > 0 AND call_id IS NOT NULL
  AND campaign_mst_id IN (2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 1282, 1441, 1972, 1973, 1979, 2010, 2304, 2312)
UNION ALL
SELECT 'WhatsApp', whatsapp_queue_id, loan_mst_id, campaign_mst_id, created_date FROM whatsapp_sends
WHERE bank_mst_id = 53 AND CAST(created_date AS DATE) BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
  AND is_sent AND campaign_mst_id IN (1283, 1442, 1974, 1975, 2305, 2313)"""

RULE_LOOKUP_TABLES_SQL = f"""WITH {RULE_CTES}
SELECT 'alias' AS lookup, k AS key, ranking_disposition AS target, CAST(NULL AS DOUBLE) AS rank_val, CAST(NULL AS VARCHAR) AS category
FROM alias_dim
UNION ALL
SELECT 'rank', k, label, rank_val, category FROM rank_dim"""

RESOLVE_DISPOSITION_SQL = f"""WITH {RULE_CTES},
pairs AS (SELECT DISTINCT extra_column1 AS text, COALESCE(strlen(recording) > 1, false) AS connected FROM voice_calls)
SELECT text, connected, label, rank_val, category, is_ptp_source FROM ({_resolved('pairs')})"""

CARRIER_CODE_MAP_SQL = """
SELECT text, k AS carrier_key,
    CASE k WHEN 'NODOESNOTEXIST' THEN 'Number Does Not Exist' WHEN 'USEROUTOFFCOVERAGE' THEN 'User Out Of Coverage'
           WHEN 'NETWORKCONGESTION' THEN 'Network Congestion' WHEN 'ONLYRINGING' THEN 'Only Ringing'
           WHEN 'SWITCHEDOFF' THEN 'Switched Off' WHEN 'SPEAKINGTOSOMEONEELSE' THEN 'Speaking To Someone Else'
           WHEN 'CALLREJECTED' THEN 'Call Rejected' WHEN 'OUTOFSERVICE' THEN 'Out Of Service'
           WHEN 'INCOMINGNOTAVAILABLE' THEN 'Incoming Not Available' WHEN 'BUSY' THEN 'Busy' END AS carrier_label
FROM (SELECT text, regexp_replace(regexp_replace(upper(text), '^[0-9]+[_ \\t-]*', ''), '[^A-Z0-9]', '', 'g') AS k
      FROM (SELECT DISTINCT extra_column1 AS text FROM voice_calls WHERE extra_column1 IS NOT NULL))"""

ATTEMPT_TOTALS_SQL = f"""WITH {ATTEMPT_CTES}
SELECT loan_mst_id,
    COALESCE(sum(CASE WHEN channel = 'VoiceBot' THEN tries END), 0)::BIGINT AS voice_tries,
    COALESCE(sum(CASE WHEN channel = 'Blaster' THEN tries END), 0)::BIGINT AS blaster_tries
FROM attempts WHERE channel IN ('VoiceBot', 'Blaster') GROUP BY loan_mst_id"""

VOICE_RESPONSE_FLAGS_SQL = f"""WITH {RESPONSE_CTES}
SELECT v.voicebot_queue_id,
    max(CASE WHEN status IN ('Already Paid', 'Claim_Expired') THEN 1 ELSE 0 END) AS has_paid,
    max(CASE WHEN status = 'Denied' THEN 1 ELSE 0 END) AS has_denied,
    max(CASE WHEN status IN ('Pending', 'Fulfilled', 'Broken', 'Partially Paid') THEN 1 ELSE 0 END) AS has_ptp,
    max(CASE WHEN status IN ('Pending', 'Fulfilled', 'Broken', 'Partially Paid') THEN promise_date_time END) AS promise_datetime
FROM valid v JOIN voice_dur d ON d.queue_id = v.voicebot_queue_id AND d.d > 15
GROUP BY v.voicebot_queue_id"""

WHATSAPP_RESPONSE_FLAGS_SQL = f"WITH {RESPONSE_CTES} SELECT * FROM wa_flags"

PERIOD_RESPONSES_SQL = f"WITH {RESPONSE_CTES} SELECT * FROM period_resp"

PROMISE_COUNTS_SQL = f"""WITH {RESPONSE_CTES}
SELECT loan_mst_id, count(voicebot_queue_id) AS voice_ptp_count, count(whatsapp_queue_id) AS wa_ptp_count,
       count(voicebot_queue_id) + count(whatsapp_queue_id) AS total_ptp
FROM period_resp WHERE status IN ('Pending', 'Fulfilled', 'Broken', 'Partially Paid') GROUP BY loan_mst_id"""

LATEST_RESPONSE_SQL = f"""WITH {RESPONSE_CTES},
scoped AS (
    SELECT 'all' AS scope, * FROM period_resp
    UNION ALL SELECT 'VoiceBot', * FROM period_resp WHERE voicebot_queue_id IS NOT NULL
    UNION ALL SELECT 'WhatsApp', * FROM period_resp WHERE whatsapp_queue_id IS NOT NULL
)
SELECT loan_mst_id, scope, response_id, status, promise_date_time, response_date_time FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_mst_id, scope ORDER BY response_date_time DESC, response_id DESC) AS rn
    FROM scoped) WHERE rn = 1"""


def _latest_label(channel: str) -> str:
    return f"""(SELECT loan_mst_id, label AS latest_label FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_mst_id ORDER BY attempt_date DESC, queue_id DESC, label) AS rn
        FROM labelled WHERE channel = '{channel}') WHERE rn = 1)"""


VOICE_SUMMARY_SQL = f"""WITH {LABELLED_CTES},
counted AS (
    SELECT * FROM voice_calls
    WHERE bank_mst_id = 53 AND call_tried > 0 AND {_june('created_date')} AND loan_mst_id IN (SELECT loan_mst_id FROM cohort)
),
agg AS (
    SELECT loan_mst_id, CAST(max(created_date) AS DATE) AS calling_date, count(*) AS call_attempts,
           count(*) FILTER (WHERE COALESCE(strlen(recording) > 1, false)) AS connected_count
    FROM counted GROUP BY loan_mst_id
)
SELECT a.loan_mst_id, calling_date, call_attempts, connected_count,
    CASE WHEN connected_count > 0 THEN 'Connected' ELSE 'Not Connected' END AS cn_nc,
    CASE WHEN connected_count > 0 THEN 1 ELSE 0 END AS cn_flag, l.latest_label
FROM agg a LEFT JOIN {_latest_label('VoiceBot')} l ON l.loan_mst_id = a.loan_mst_id"""

WHATSAPP_SUMMARY_SQL = f"""WITH {LABELLED_CTES},
msgs AS (
    SELECT a.*, w.is_read, w.received_after_send FROM attempts a
    JOIN (SELECT DISTINCT whatsapp_queue_id, is_read, received_after_send FROM whatsapp_sends) w ON w.whatsapp_queue_id = a.queue_id
    WHERE a.channel = 'WhatsApp'
),
agg AS (
    SELECT loan_mst_id, CAST(max(created_date) AS DATE) AS sent_date, count(*) AS attempts,
           count(*) FILTER (WHERE COALESCE(is_read, false) OR COALESCE(received_after_send, false)) AS connected_count
    FROM msgs GROUP BY loan_mst_id
)
SELECT a.loan_mst_id, sent_date, attempts, connected_count,
    CASE WHEN connected_count > 0 THEN 'Connected' ELSE 'Not Connected' END AS cn_nc,
    CASE WHEN connected_count > 0 THEN 1 ELSE 0 END AS cn_flag, l.latest_label
FROM agg a LEFT JOIN {_latest_label('WhatsApp')} l ON l.loan_mst_id = a.loan_mst_id"""

BLASTER_SUMMARY_SQL = f"""WITH {LABELLED_CTES},
agg AS (
    SELECT loan_mst_id, CAST(max(created_date) AS DATE) AS calling_date, count(*) AS attempts,
           count(*) FILTER (WHERE connected) AS connected_count
    FROM attempts WHERE channel = 'Blaster' GROUP BY loan_mst_id
)
SELECT a.loan_mst_id, calling_date, attempts, connected_count,
    CASE WHEN connected_count > 0 THEN 'Connected' ELSE 'Not Connected' END AS cn_nc,
    CASE WHEN connected_count > 0 THEN 1 ELSE 0 END AS cn_flag, l.latest_label
FROM agg a LEFT JOIN {_latest_label('Blaster')} l ON l.loan_mst_id = a.loan_mst_id"""

BEST_DISPOSITION_SQL = f"""WITH {LABELLED_CTES}
SELECT loan_mst_id, label AS best_disposition, category AS best_category, rank_val AS best_rank, channel AS best_channel,
       attempt_date AS best_date, CASE WHEN channel <> 'WhatsApp' THEN text END AS best_source_text
FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_mst_id ORDER BY
        rank_val, connected DESC, CASE WHEN channel = 'WhatsApp' THEN 2 ELSE 1 END, attempt_date DESC,
        CASE WHEN channel = 'WhatsApp' THEN NULL ELSE queue_id END DESC NULLS LAST, label,
        CASE WHEN channel = 'WhatsApp' THEN NULL ELSE text END NULLS LAST) AS rn
    FROM labelled) WHERE rn = 1"""

LATEST_DISPOSITION_SQL = f"""WITH {LABELLED_CTES}
SELECT loan_mst_id, label AS latest_disposition, category AS latest_category, channel AS latest_channel, attempt_date AS latest_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_mst_id ORDER BY attempt_date DESC,
        CASE channel WHEN 'VoiceBot' THEN 1 WHEN 'WhatsApp' THEN 2 ELSE 3 END, created_date DESC, queue_id DESC NULLS LAST, label) AS rn
    FROM labelled WHERE label IS NOT NULL AND {_strip('label')} <> '') WHERE rn = 1"""

LATEST_CHANNEL_DISPOSITION_SQL = f"""WITH {LABELLED_CTES}
SELECT loan_mst_id, channel, label, category, rank_val, connected, attempt_date FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_mst_id, channel ORDER BY attempt_date DESC, connected DESC, rank_val, label, category) AS rn
    FROM labelled) WHERE rn = 1"""

CONNECTION_FLAGS_SQL = f"""WITH {RESPONSE_CTES},
conn AS (
    SELECT loan_mst_id, channel, connected AS c FROM attempts WHERE channel <> 'WhatsApp'
    UNION ALL
    SELECT loan_mst_id, channel,
        COALESCE(is_read, false) OR COALESCE(received_after_send, false) OR queue_id IN (SELECT whatsapp_queue_id FROM wa_flags)
    FROM wa_msgs
)
SELECT loan_mst_id, 1 AS unique_total_attempt, max(CASE WHEN c THEN 1 ELSE 0 END) AS unique_total_connect,
    max(CASE WHEN c AND channel = 'VoiceBot' THEN 1 ELSE 0 END) AS voice_connected,
    max(CASE WHEN c AND channel = 'Blaster' THEN 1 ELSE 0 END) AS blaster_connected
FROM conn GROUP BY loan_mst_id"""

WHATSAPP_CONNECTED_SQL = f"""WITH {RESPONSE_CTES}
SELECT loan_mst_id, max(CASE WHEN COALESCE(is_read, false) OR COALESCE(received_after_send, false)
    OR queue_id IN (SELECT whatsapp_queue_id FROM wa_flags) THEN 1 ELSE 0 END) AS wa_connected
FROM wa_msgs GROUP BY loan_mst_id"""

WHATSAPP_FUNNEL_SQL = f"""WITH {RESPONSE_CTES},
m AS (
    SELECT loan_mst_id, is_delivered,
        COALESCE(is_read, false) OR COALESCE(received_after_send, false) OR queue_id IN (SELECT whatsapp_queue_id FROM wa_flags) AS rd
    FROM wa_msgs
)
SELECT loan_mst_id, count(*) AS sent_count, count(*) FILTER (WHERE rd OR COALESCE(is_delivered, false)) AS delivered_count,
    count(*) FILTER (WHERE rd) AS read_count, count(*) FILTER (WHERE rd) AS connected_count
FROM m GROUP BY loan_mst_id"""

LAST_CONNECTED_SQL = f"""WITH {RESPONSE_CTES},
ev AS (
    SELECT loan_mst_id, channel, attempt_date AS d FROM attempts WHERE channel <> 'WhatsApp' AND connected
    UNION ALL
    SELECT loan_mst_id, channel, attempt_date FROM wa_msgs WHERE COALESCE(is_read, false) OR COALESCE(received_after_send, false)
    UNION ALL
    SELECT m.loan_mst_id, m.channel, CAST(f.latest_response_datetime AS DATE) FROM wa_msgs m
    JOIN wa_flags f ON f.whatsapp_queue_id = m.queue_id
)
SELECT loan_mst_id, d AS last_connected_date, channel AS last_connected_channel FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_mst_id ORDER BY d DESC NULLS LAST,
        CASE channel WHEN 'VoiceBot' THEN 1 WHEN 'WhatsApp' THEN 2 ELSE 3 END) AS rn FROM ev) WHERE rn = 1"""

LAST_CALL_DURATION_SQL = f"""WITH {ATTEMPT_CTES}
SELECT loan_mst_id, duration AS last_connected_call_duration FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_mst_id ORDER BY created_date DESC,
        CASE channel WHEN 'VoiceBot' THEN 1 ELSE 2 END, queue_id DESC, duration DESC NULLS LAST) AS rn
    FROM attempts WHERE channel <> 'WhatsApp' AND connected) WHERE rn = 1"""

MAX_CALL_DURATION_SQL = f"""WITH {ATTEMPT_CTES}
SELECT loan_mst_id, max(COALESCE(duration, 0)) AS max_connected_duration,
    max(CASE WHEN channel = 'VoiceBot' THEN COALESCE(duration, 0) END) AS max_voice_duration
FROM attempts WHERE channel <> 'WhatsApp' AND connected GROUP BY loan_mst_id"""

LATEST_CONNECTED_CALL_SQL = f"""WITH {COHORT_CTES}
SELECT loan_mst_id, voicebot_queue_id, created_date, conclusion, recording FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_mst_id ORDER BY created_date DESC, voicebot_queue_id DESC,
        conclusion NULLS LAST, recording) AS rn
    FROM voice_calls
    WHERE bank_mst_id = 53 AND call_tried > 0 AND call_id IS NOT NULL AND call_id <> '' AND {_june('created_date')}
      AND loan_mst_id IN (SELECT loan_mst_id FROM cohort) AND strlen(recording) > 1) WHERE rn = 1"""

DAILY_DISPOSITIONS_SQL = f"""WITH {LABELLED_CTES},
last_call AS (
    SELECT loan_mst_id, attempt_date, queue_id FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_mst_id, attempt_date ORDER BY created_date DESC, queue_id DESC) AS rn
        FROM labelled WHERE channel = 'VoiceBot') WHERE rn = 1
)
SELECT l.loan_mst_id, l.attempt_date, l.queue_id AS voicebot_queue_id, v.label
FROM last_call l JOIN labelled v ON v.channel = 'VoiceBot' AND v.queue_id = l.queue_id"""

MESSAGE_TRANSCRIPT_SQL = f"""WITH {CUSTOMER_MESSAGE_CTES}
SELECT loan_mst_id, string_agg(COALESCE(content, ''), ' | ' ORDER BY message_date, COALESCE(content, '')) AS all_messages
FROM cust GROUP BY loan_mst_id"""

REPLY_DAYS_SQL = f"""WITH {CUSTOMER_MESSAGE_CTES}
SELECT DISTINCT loan_mst_id, CAST(message_date AS DATE) AS received_date FROM cust"""

TOTAL_COLLECTION_SQL = f"""WITH {PAYMENT_CTES}
SELECT disbursement_id, COALESCE(sum(collected_amt), 0)::DECIMAL(18,2) AS total_collected_amt FROM pays GROUP BY disbursement_id"""

LATEST_COLLECTION_SQL = f"""WITH {PAYMENT_CTES}
SELECT disbursement_id, CAST(collected_date AS DATE) AS last_collection_date, collected_amt AS last_collected_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY disbursement_id ORDER BY collected_date DESC, collected_amt DESC NULLS LAST) AS rn
    FROM pays) WHERE rn = 1"""

COLLECTION_STATUS_SQL = f"""WITH {PAYMENT_CTES},
tot AS (SELECT disbursement_id, COALESCE(sum(collected_amt), 0)::DECIMAL(18,2) AS t FROM pays GROUP BY disbursement_id)
SELECT c.disbursement_id, tot.t AS total_collected_amt,
    (CASE WHEN COALESCE(tot.t, 0) >= COALESCE(c.emi_amount, 0) THEN COALESCE(tot.t, 0) ELSE 0 END)::DECIMAL(18,2) AS collection_ge_1_emi,
    (CASE WHEN COALESCE(tot.t, 0) >= COALESCE(c.emi_amount, 0) THEN COALESCE(c.emi_amount, 0) ELSE 0 END)::DECIMAL(18,2) AS resolve_pos
FROM cohort c LEFT JOIN tot ON tot.disbursement_id = c.disbursement_id
WHERE NOT (c.mobile_no IS NULL OR c.mobile_no IN ('0', 'nan'))"""

PAYMENT_ACCOUNT_MISMATCH_SQL = f"""
SELECT p.loan_mst_id, p.disbursement_id AS payment_disbursement_id, any_value(l.disbursement_id) AS loan_disbursement_id,
    count(*) AS payments, COALESCE(sum(p.collected_amt), 0)::DECIMAL(28,2) AS amount
FROM loan_payments p JOIN loan_accounts l ON l.loan_mst_id = p.loan_mst_id
WHERE p.bank_mst_id = 53 AND {_june('p.collected_date')}
  AND (p.disbursement_id IS NULL OR l.disbursement_id IS NULL OR p.disbursement_id <> l.disbursement_id)
GROUP BY p.loan_mst_id, p.disbursement_id"""

DAILY_CHANNEL_ACTIVITY_SQL = f"""WITH {ATTEMPT_CTES}
SELECT attempt_date, channel, count(*) AS attempts, count(*) FILTER (WHERE connected) AS connected_attempts,
    count(DISTINCT loan_mst_id) AS loans, count(DISTINCT CASE WHEN connected THEN loan_mst_id END) AS connected_loans
FROM attempts GROUP BY attempt_date, channel"""

CAMPAIGN_PERFORMANCE_SQL = f"""WITH {RESPONSE_CTES},
vrows AS (
    SELECT 'VoiceBot' AS channel, campaign_mst_id, voicebot_queue_id AS queue_id, loan_mst_id,
        COALESCE(strlen(recording) > 1, false) AS connected
    FROM voice_calls
    WHERE bank_mst_id = 53 AND call_tried > 0 AND call_id IS NOT NULL AND call_id <> '' AND {_june('created_date')}
      AND loan_mst_id IN (SELECT loan_mst_id FROM cohort)
    UNION ALL
    SELECT 'WhatsApp', campaign_mst_id, whatsapp_queue_id, loan_mst_id, COALESCE({_strip('extra_column2')} <> '', false)
    FROM whatsapp_sends
    WHERE bank_mst_id = 53 AND is_sent AND {_june('created_date')} AND loan_mst_id IN (SELECT loan_mst_id FROM cohort)
),
base AS (
    SELECT channel, campaign_mst_id, count(*) AS attempts, count(*) FILTER (WHERE connected) AS connected_attempts,
        count(DISTINCT loan_mst_id) AS loans
    FROM vrows GROUP BY channel, campaign_mst_id
),
ptp AS (
    SELECT r.channel, r.campaign_mst_id, count(DISTINCT p.response_id) AS n
    FROM (SELECT DISTINCT channel, campaign_mst_id, queue_id FROM vrows) r
    JOIN period_resp p ON p.status IN ('Pending', 'Fulfilled', 'Broken', 'Partially Paid')
        AND ((r.channel = 'VoiceBot' AND p.voicebot_queue_id = r.queue_id) OR (r.channel = 'WhatsApp' AND p.whatsapp_queue_id = r.queue_id))
    GROUP BY r.channel, r.campaign_mst_id
)
SELECT b.channel, b.campaign_mst_id, b.attempts, b.connected_attempts, b.loans, COALESCE(p.n, 0) AS ptp_responses
FROM base b LEFT JOIN ptp p ON p.channel = b.channel AND p.campaign_mst_id IS NOT DISTINCT FROM b.campaign_mst_id"""

DND_CONTACT_VIOLATIONS_SQL = f"""WITH {ATTEMPT_CTES}
SELECT c.disbursement_id, c.loan_mst_id,
    count(*) FILTER (WHERE a.channel = 'VoiceBot') AS voice_attempts,
    count(*) FILTER (WHERE a.channel = 'WhatsApp') AS whatsapp_attempts,
    count(*) FILTER (WHERE a.channel = 'Blaster') AS blaster_attempts,
    min(a.created_date) AS first_attempt_at
FROM cohort c JOIN attempts a ON a.loan_mst_id = c.loan_mst_id
WHERE c.dnd = 1 GROUP BY c.disbursement_id, c.loan_mst_id"""

UNCONTACTED_ACCOUNTS_SQL = f"""WITH {ATTEMPT_CTES}
SELECT disbursement_id, loan_mst_id, branch_code, loan_status, emi_amount FROM cohort
WHERE loan_mst_id NOT IN (SELECT loan_mst_id FROM attempts)"""

BRANCH_COLLECTION_SUMMARY_SQL = f"""WITH {RESPONSE_CTES},
conn AS (
    SELECT loan_mst_id, channel, connected AS c FROM attempts WHERE channel <> 'WhatsApp'
    UNION ALL
    SELECT loan_mst_id, channel,
        COALESCE(is_read, false) OR COALESCE(received_after_send, false) OR queue_id IN (SELECT whatsapp_queue_id FROM wa_flags)
    FROM wa_msgs
),
flags AS (SELECT loan_mst_id, max(CASE WHEN c THEN 1 ELSE 0 END) AS utc FROM conn GROUP BY loan_mst_id),
ptp AS (
    SELECT loan_mst_id FROM period_resp WHERE status IN ('Pending', 'Fulfilled', 'Broken', 'Partially Paid')
    GROUP BY loan_mst_id HAVING count(voicebot_queue_id) + count(whatsapp_queue_id) > 0
),
pays AS (
    SELECT disbursement_id, COALESCE(sum(collected_amt), 0) AS t FROM loan_payments
    WHERE bank_mst_id = 53 AND {_june('collected_date')} AND loan_mst_id IN (SELECT loan_mst_id FROM cohort)
    GROUP BY disbursement_id
)
SELECT c.branch_code, count(*) AS accounts, count(f.loan_mst_id) AS attempted_accounts,
    count(*) FILTER (WHERE f.utc = 1) AS connected_accounts, count(p.loan_mst_id) AS ptp_accounts,
    COALESCE(sum(c.emi_amount), 0)::DECIMAL(28,2) AS emi_due, COALESCE(sum(y.t), 0)::DECIMAL(28,2) AS collected
FROM cohort c LEFT JOIN flags f ON f.loan_mst_id = c.loan_mst_id LEFT JOIN ptp p ON p.loan_mst_id = c.loan_mst_id
LEFT JOIN pays y ON y.disbursement_id = c.disbursement_id
GROUP BY c.branch_code"""

def _duplicates(channel: str, table: str, key: str, columns: list[str]) -> str:
    return f"""SELECT '{channel}' AS channel, {key} AS queue_id, count(*) AS row_count,
    count(DISTINCT row({', '.join(columns)})) AS distinct_rows, count(DISTINCT loan_mst_id) AS loan_count
FROM {table} GROUP BY {key} HAVING count(*) >= 2"""


def _columns(name: str) -> list[str]:
    from duesight.sources.schemas import SCHEMAS

    return [f.name for f in SCHEMAS[name].fields]


DUPLICATE_QUEUE_IDS_SQL = "\nUNION ALL\n".join(
    [
        _duplicates("VoiceBot", "voice_calls", "voicebot_queue_id", _columns("voice_calls")),
        _duplicates("WhatsApp", "whatsapp_sends", "whatsapp_queue_id", _columns("whatsapp_sends")),
        _duplicates("Blaster", "blaster_calls", "blaster_queue_id", _columns("blaster_calls")),
    ]
)

COMMUNICATION_SUMMARY_SQL = f"""WITH {LABELLED_CTES},
best AS (
    SELECT loan_mst_id, label AS best_disposition, category AS best_category, channel AS best_channel, attempt_date AS best_date FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_mst_id ORDER BY
            rank_val, connected DESC, CASE WHEN channel = 'WhatsApp' THEN 2 ELSE 1 END, attempt_date DESC,
            CASE WHEN channel = 'WhatsApp' THEN NULL ELSE queue_id END DESC NULLS LAST, label,
            CASE WHEN channel = 'WhatsApp' THEN NULL ELSE text END NULLS LAST) AS rn
        FROM labelled) WHERE rn = 1
),
vc AS (
    SELECT loan_mst_id, CAST(max(created_date) AS DATE) AS d, count(*) AS n,
           count(*) FILTER (WHERE COALESCE(strlen(recording) > 1, false)) AS cn
    FROM voice_calls
    WHERE bank_mst_id = 53 AND call_tried > 0 AND {_june('created_date')} AND loan_mst_id IN (SELECT loan_mst_id FROM cohort)
    GROUP BY loan_mst_id
),
wm AS (
    SELECT a.loan_mst_id, CAST(max(a.created_date) AS DATE) AS d, count(*) AS n,
        count(*) FILTER (WHERE COALESCE(w.is_read, false) OR COALESCE(w.received_after_send, false)) AS cn
    FROM attempts a JOIN (SELECT DISTINCT whatsapp_queue_id, is_read, received_after_send FROM whatsapp_sends) w
      ON w.whatsapp_queue_id = a.queue_id
    WHERE a.channel = 'WhatsApp' GROUP BY a.loan_mst_id
),
bc AS (
    SELECT loan_mst_id, CAST(max(created_date) AS DATE) AS d, count(*) AS n, count(*) FILTER (WHERE connected) AS cn
    FROM attempts WHERE channel = 'Blaster' GROUP BY loan_mst_id
),
vl AS {_latest_label('VoiceBot')},
wl AS {_latest_label('WhatsApp')},
bl AS {_latest_label('Blaster')}
SELECT c.disbursement_id, c.loan_mst_id, c.customer_name, c.mobile_no, c.branch_code, c.loan_status, c.dnd, c.emi_amount,
    b.best_disposition, b.best_category, b.best_channel, b.best_date,
    vc.d AS voice_last_date, vc.n AS voice_attempts, vc.cn AS voice_connected_count,
    CASE WHEN vc.n IS NULL THEN NULL WHEN vc.cn > 0 THEN 'Connected' ELSE 'Not Connected' END AS voice_cn_nc,
    CASE WHEN vc.n IS NULL THEN NULL WHEN vc.cn > 0 THEN 1 ELSE 0 END AS voice_cn_flag,
    CASE WHEN vc.n IS NOT NULL THEN vl.latest_label END AS voice_latest_label,
    CASE WHEN vc.n IS NOT NULL THEN vl.latest_label END AS voice_lm_dispo,
    wm.d AS wa_last_date, wm.n AS wa_attempts, wm.cn AS wa_connected_count,
    CASE WHEN wm.n IS NULL THEN NULL WHEN wm.cn > 0 THEN 'Connected' ELSE 'Not Connected' END AS wa_cn_nc,
    CASE WHEN wm.n IS NULL THEN NULL WHEN wm.cn > 0 THEN 1 ELSE 0 END AS wa_cn_flag,
    wl.latest_label AS wa_latest_label, wl.latest_label AS wa_lm_dispo,
    bc.d AS blaster_last_date, bc.n AS blaster_attempts, bc.cn AS blaster_connected_count,
    CASE WHEN bc.n IS NULL THEN NULL WHEN bc.cn > 0 THEN 'Connected' ELSE 'Not Connected' END AS blaster_cn_nc,
    CASE WHEN bc.n IS NULL THEN NULL WHEN bc.cn > 0 THEN 1 ELSE 0 END AS blaster_cn_flag,
    bl.latest_label AS blaster_latest_label, bl.latest_label AS blaster_lm_dispo
FROM cohort c
LEFT JOIN best b ON b.loan_mst_id = c.loan_mst_id
LEFT JOIN vc ON vc.loan_mst_id = c.loan_mst_id LEFT JOIN vl ON vl.loan_mst_id = c.loan_mst_id
LEFT JOIN wm ON wm.loan_mst_id = c.loan_mst_id LEFT JOIN wl ON wl.loan_mst_id = c.loan_mst_id
LEFT JOIN bc ON bc.loan_mst_id = c.loan_mst_id LEFT JOIN bl ON bl.loan_mst_id = c.loan_mst_id"""

# The allocation table's columns in file order, each rendered as exported.
REPORT_COLUMN_WIDTHS_SQL = """
SELECT column_position, column_name, CAST(least(greatest(l + 3, 10), 50) AS INTEGER) AS width FROM (
    SELECT 1 AS column_position, 'disbursement_id' AS column_name, greatest(15, COALESCE(max(length(disbursement_id)), 0)) AS l FROM allocations
    UNION ALL
    SELECT 2 AS column_position, 'customer_name' AS column_name, greatest(13, COALESCE(max(length(customer_name)), 0)) AS l FROM allocations
    UNION ALL
    SELECT 3 AS column_position, 'customer_id' AS column_name, greatest(11, COALESCE(max(length(customer_id)), 0)) AS l FROM allocations
    UNION ALL
    SELECT 4 AS column_position, 'mobile_no' AS column_name, greatest(9, COALESCE(max(length(mobile_no)), 0)) AS l FROM allocations
    UNION ALL
    SELECT 5 AS column_position, 'branch_name' AS column_name, greatest(11, COALESCE(max(length(branch_name)), 0)) AS l FROM allocations
    UNION ALL
    SELECT 6 AS column_position, 'branch_code' AS column_name, greatest(11, COALESCE(max(length(branch_code)), 0)) AS l FROM allocations
    UNION ALL
    SELECT 7 AS column_position, 'bank_mst_id' AS column_name, greatest(11, COALESCE(max(length(CAST(bank_mst_id AS VARCHAR))), 0)) AS l FROM allocations
    UNION ALL
    SELECT 8 AS column_position, 'loan_classification' AS column_name, greatest(19, COALESCE(max(length(loan_classification)), 0)) AS l FROM allocations
    UNION ALL
    SELECT 9 AS column_position, 'overdue_amount' AS column_name, greatest(14, COALESCE(max(length(CAST(overdue_amount AS VARCHAR))), 0)) AS l FROM allocations
    UNION ALL
    SELECT 10 AS column_position, 'emi_amount' AS column_name, greatest(10, COALESCE(max(length(CAST(emi_amount AS VARCHAR))), 0)) AS l FROM allocations
    UNION ALL
    SELECT 11 AS column_position, 'total_outstanding' AS column_name, greatest(17, COALESCE(max(length(CAST(total_outstanding AS VARCHAR))), 0)) AS l FROM allocations
    UNION ALL
    SELECT 12 AS column_position, 'inserted_date' AS column_name, greatest(13, COALESCE(max(length(strftime(inserted_date, '%Y-%m-%d %H:%M:%S'))), 0)) AS l FROM allocations
)"""

ATTEMPT_STREAM_COUNTS_SQL = f"""WITH {ATTEMPT_CTES}
SELECT loan_mst_id, channel, attempt_date, count(*) AS attempts, count(*) FILTER (WHERE connected) AS connected_attempts,
    COALESCE(sum(COALESCE(tries, 0)), 0)::BIGINT AS tries_total
FROM attempts GROUP BY loan_mst_id, channel, attempt_date"""

PAYMENT_UPSERT_SQL = f"""WITH {PAYMENT_CTES},
tot AS (SELECT disbursement_id, COALESCE(sum(collected_amt), 0)::DECIMAL(18,2) AS total_collected FROM pays GROUP BY disbursement_id),
lat AS (
    SELECT disbursement_id, CAST(collected_date AS DATE) AS last_collection_date, collected_amt AS last_collected_amount FROM (
        SELECT *, row_number() OVER (PARTITION BY disbursement_id ORDER BY collected_date DESC, collected_amt DESC NULLS LAST) AS rn
        FROM pays) WHERE rn = 1
)
SELECT tot.disbursement_id, total_collected, last_collection_date, last_collected_amount
FROM tot JOIN lat ON lat.disbursement_id IS NOT DISTINCT FROM tot.disbursement_id"""

RESPONSE_STREAM_LATEST_SQL = f"""WITH {RESPONSE_CTES}
SELECT loan_mst_id, response_id, status, promise_date_time, response_date_time FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_mst_id ORDER BY response_date_time DESC, response_id DESC) AS rn
    FROM period_resp) WHERE rn = 1"""


def _profile(table: str) -> str:
    parts = []
    for col in _columns_of_file(table):
        parts.append(
            f"SELECT '{table}' AS table_name, '{col.lower()}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({col}) AS null_count, count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END) AS distinct_count, "
            f"count(*) - count(DISTINCT {col}) - max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END) AS duplicate_count FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


def _columns_of_file(table: str) -> list[str]:
    # The stored columns: the declared schema minus those the backup load does not carry.
    return _columns(table)


DATA_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile(t)
    for t in (
        "allocations", "allocation_backup", "loan_accounts", "voice_calls", "whatsapp_sends", "blaster_calls",
        "attempt_responses", "chat_messages", "loan_payments", "disposition_ranks", "disposition_aliases",
    )
)

_PROMISED = "status IN ('Pending', 'Fulfilled', 'Broken', 'Partially Paid')"

PROMISE_FULFILMENT_SQL = f"""WITH {RESPONSE_CTES},
promises AS (
    SELECT p.response_id, p.loan_mst_id, c.disbursement_id, CAST(p.promise_date_time AS DATE) AS promised_date, c.emi_amount,
        p.status AS recorded_status,
        COALESCE((SELECT sum(y.collected_amt) FROM loan_payments y
            WHERE y.bank_mst_id = 53 AND {_june('y.collected_date')} AND y.loan_mst_id IN (SELECT loan_mst_id FROM cohort)
              AND y.disbursement_id = c.disbursement_id
              AND CAST(y.collected_date AS DATE) BETWEEN CAST(p.response_date_time AS DATE) AND CAST(p.promise_date_time AS DATE)), 0)::DECIMAL(18,2) AS paid_amount
    FROM period_resp p JOIN cohort c ON c.loan_mst_id = p.loan_mst_id
    WHERE p.{_PROMISED} AND p.promise_date_time IS NOT NULL
)
SELECT *, CASE WHEN paid_amount > 0 AND paid_amount >= emi_amount THEN 'Fulfilled' WHEN promised_date > DATE '2026-06-30' THEN 'Pending'
    WHEN paid_amount > 0 THEN 'Partially Paid' ELSE 'Broken' END AS outcome FROM promises"""

COLLECTION_ATTRIBUTION_SQL = f"""WITH {ATTEMPT_CTES},
pays AS (
    SELECT row_number() OVER () AS pay_id, loan_mst_id, CAST(collected_date AS DATE) AS day, collected_amt FROM loan_payments
    WHERE bank_mst_id = 53 AND {_june('collected_date')} AND loan_mst_id IN (SELECT loan_mst_id FROM cohort)
),
campaigns AS (
    SELECT DISTINCT 'VoiceBot' AS channel, voicebot_queue_id AS queue_id, loan_mst_id, created_date, campaign_mst_id FROM voice_calls
    WHERE bank_mst_id = 53 AND call_tried > 0 AND call_id <> '' AND strlen(recording) > 1
    UNION ALL
    SELECT DISTINCT 'WhatsApp', whatsapp_queue_id, loan_mst_id, created_date, campaign_mst_id FROM whatsapp_sends WHERE bank_mst_id = 53 AND is_sent
),
contacts AS (
    SELECT a.channel, a.queue_id, a.loan_mst_id, a.created_date, a.attempt_date, k.campaign_mst_id
    FROM attempts a LEFT JOIN campaigns k USING (channel, queue_id, loan_mst_id, created_date) WHERE a.connected
),
credited AS (
    SELECT p.*, c.channel, c.campaign_mst_id, row_number() OVER (PARTITION BY p.pay_id ORDER BY c.created_date DESC NULLS LAST,
        CASE c.channel WHEN 'VoiceBot' THEN 1 WHEN 'WhatsApp' THEN 2 ELSE 3 END, c.queue_id DESC, c.campaign_mst_id NULLS LAST) AS rn
    FROM pays p LEFT JOIN contacts c ON c.loan_mst_id = p.loan_mst_id AND c.attempt_date <= p.day
)
SELECT channel, campaign_mst_id, count(*) AS payments, count(DISTINCT loan_mst_id) AS loans, COALESCE(sum(collected_amt), 0)::DECIMAL(28,2) AS collected
FROM credited WHERE rn = 1 GROUP BY channel, campaign_mst_id"""

MTD_PROGRESS_SQL = f"""WITH {RESPONSE_CTES},
pays AS (
    SELECT disbursement_id, CAST(collected_date AS DATE) AS day, collected_amt FROM loan_payments
    WHERE bank_mst_id = 53 AND {_june('collected_date')} AND loan_mst_id IN (SELECT loan_mst_id FROM cohort)
),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-06-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
tried AS (SELECT d.day, count(*) AS n, count(DISTINCT loan_mst_id) AS loans, count(DISTINCT loan_mst_id) FILTER (WHERE connected) AS reached
    FROM days d JOIN attempts a ON a.attempt_date <= d.day GROUP BY d.day),
promising AS (SELECT d.day, count(DISTINCT loan_mst_id) AS n FROM days d
    JOIN period_resp p ON p.{_PROMISED} AND CAST(p.response_date_time AS DATE) <= d.day GROUP BY d.day),
money AS (SELECT d.day, sum(collected_amt) AS total FROM days d JOIN pays p ON p.day <= d.day GROUP BY d.day),
emi AS (SELECT day, count(*) AS n FROM (
    SELECT d.day, c.disbursement_id FROM days d JOIN pays p ON p.day <= d.day JOIN cohort c ON c.disbursement_id = p.disbursement_id
    GROUP BY d.day, c.disbursement_id, c.emi_amount HAVING sum(p.collected_amt) > 0 AND sum(p.collected_amt) >= c.emi_amount) GROUP BY day)
SELECT d.day, COALESCE(t.n, 0) AS attempts, COALESCE(t.loans, 0) AS attempted_loans, COALESCE(t.reached, 0) AS connected_loans,
    COALESCE(promising.n, 0) AS promising_loans, COALESCE(money.total, 0)::DECIMAL(28,2) AS collected, COALESCE(emi.n, 0) AS emi_accounts
FROM days d LEFT JOIN tried t ON t.day = d.day LEFT JOIN promising ON promising.day = d.day LEFT JOIN money ON money.day = d.day LEFT JOIN emi ON emi.day = d.day"""

_HISTORY_VALUES = "customer_name, mobile_no, branch_code, loan_classification, overdue_amount, emi_amount, total_outstanding"

ALLOCATION_HISTORY_SQL = f"""WITH loads AS (
    SELECT disbursement_id, inserted_date, {_HISTORY_VALUES}, 1 AS priority FROM allocations WHERE bank_mst_id = 53
    UNION ALL SELECT disbursement_id, inserted_date, {_HISTORY_VALUES}, 2 FROM allocation_backup WHERE bank_mst_id = 53
),
one AS (SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY disbursement_id, inserted_date ORDER BY priority) = 1),
opening AS (SELECT * FROM one WINDOW w AS (PARTITION BY disbursement_id ORDER BY inserted_date)
    QUALIFY row_number() OVER w = 1 OR row({_HISTORY_VALUES}) IS DISTINCT FROM lag(row({_HISTORY_VALUES})) OVER w)
SELECT disbursement_id, inserted_date AS valid_from, lead(inserted_date) OVER w AS valid_to, lead(inserted_date) OVER w IS NULL AS is_current, {_HISTORY_VALUES}
FROM opening WINDOW w AS (PARTITION BY disbursement_id ORDER BY inserted_date)"""
