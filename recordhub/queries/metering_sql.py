"""DuckDB SQL equivalents of the queries in ``metering``."""

from recordhub.queries.accounts_sql import APPLIED_TOPUPS
from recordhub.queries.master_sql import COUNT_MATCHES, SEARCH_RESULT_PAGES

_SEARCH = "endpoint = '/query'"
_LOOKUP = "endpoint = '/record/{canonical_key}'"

ATTRIBUTE_REQUESTS = """
SELECT DISTINCT ON (request_id) request_id,
       CASE WHEN coalesce(r.api_key, '') = '' THEN 'missing_key'
            WHEN users.id IS NULL THEN 'invalid_key' ELSE 'ok' END AS status,
       api_keys.id AS key_id, users.id AS user_id, email
FROM api_requests r
LEFT JOIN (api_keys JOIN users ON users.id = api_keys.user_id)
    ON api_keys.api_key = sha256(nullif(r.api_key, ''))
ORDER BY key_id
"""

PRICE_REQUESTS = f"""
SELECT request_id, size >= 1 AND skipped >= 0 AS is_valid,
       if(is_valid, size, NULL) AS effective_limit, if(is_valid, skipped, NULL) AS effective_offset,
       ceil(effective_limit / 100)::BIGINT AS cost
FROM (SELECT DISTINCT request_id, if({_SEARCH}, least(coalesce(page_limit, 100), 1000), 1) AS size,
             if({_SEARCH}, coalesce(page_offset, 0), 0) AS skipped
      FROM api_requests WHERE {_SEARCH} OR {_LOOKUP})
"""

_CALLS = f"""
SELECT DISTINCT * REPLACE (coalesce(name_like, '') AS name_like,
                           coalesce(email_like, '') AS email_like)
FROM api_requests
JOIN ({ATTRIBUTE_REQUESTS}) USING (request_id) JOIN ({PRICE_REQUESTS}) USING (request_id)
"""

CHARGES = f"""
SELECT 'charge' AS kind, request_id, ts, user_id, cost AS amount
FROM ({_CALLS}) WHERE user_id IS NOT NULL AND is_valid
"""


def build_ledger_sql(
    entries_sql: str, order_by: str = "ts, kind DESC, request_id"
) -> str:
    """Build SQL for each entry's status and running balance, per user in ``order_by`` order."""
    return f"""
WITH RECURSIVE
    entries AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {order_by}) AS step FROM ({entries_sql})
    ),
    walk AS (
        SELECT user_id, 0::BIGINT AS step, '' AS status, credits_balance AS balance
        FROM (SELECT DISTINCT user_id FROM entries) LEFT JOIN credits USING (user_id)
        UNION ALL
        SELECT e.user_id, e.step,
               CASE WHEN kind = 'topup' OR balance >= amount THEN 'ok'
                    WHEN balance IS NULL THEN 'no_credit_row' ELSE 'insufficient_credits' END,
               CASE WHEN kind = 'topup' THEN coalesce(balance, 0) + amount
                    WHEN balance >= amount THEN balance - amount ELSE balance END
        FROM walk JOIN entries e ON e.user_id = walk.user_id AND e.step = walk.step + 1
    )
SELECT kind, request_id, user_id, amount, status, balance AS balance_after
FROM entries JOIN walk USING (user_id, step)
"""


def _build_outcomes_sql(endpoint_filter: str) -> str:
    return f"""
SELECT c.* REPLACE (coalesce(l.status, nullif(c.status, 'ok'), 'invalid_request') AS status),
       if(l.status = 'ok', cost, 0) AS credits_used
FROM ({_CALLS}) c LEFT JOIN ({build_ledger_sql(f"{CHARGES} AND {endpoint_filter}")}) l USING (request_id)
WHERE {endpoint_filter}
"""


CREDIT_LEDGER = build_ledger_sql(
    f"{CHARGES} UNION ALL SELECT 'topup', * FROM ({APPLIED_TOPUPS})"
)

_PAGES_AND_TOTALS = f"""
WITH pages AS (
        SELECT 'ok' AS status, name_like, email_like, page_limit AS effective_limit,
               page_offset AS effective_offset, count(*) AS n,
               min(canonical_key) AS first_key, max(canonical_key) AS last_key
        FROM ({SEARCH_RESULT_PAGES}) GROUP BY ALL
    ),
    totals AS (SELECT 'ok' AS status, * FROM ({COUNT_MATCHES}))
"""

METERED_SEARCH = f"""
{_PAGES_AND_TOTALS}
SELECT request_id, user_id, status, credits_used, total_records,
       if(status = 'ok', coalesce(n, 0), NULL) AS records_returned, first_key, last_key
FROM ({_build_outcomes_sql(_SEARCH)})
LEFT JOIN totals USING (status, name_like, email_like)
LEFT JOIN pages USING (status, name_like, email_like, effective_limit, effective_offset)
"""

METERED_LOOKUP = f"""
SELECT request_id, user_id, if(status = 'ok' AND name IS NULL, 'not_found', status) AS status,
       credits_used, name, email, phone, dob, ingest_timestamp
FROM (SELECT * EXCLUDE (email) FROM ({_build_outcomes_sql(_LOOKUP)}))
LEFT JOIN (SELECT DISTINCT ON (canonical_key) 'ok' AS status, * FROM master_records
           ORDER BY ingest_timestamp DESC, name, email, phone, dob) USING (status, canonical_key)
"""

SERVE_MIXED_REQUESTS = f"""
{_PAGES_AND_TOTALS},
    calls AS (
        SELECT c.* EXCLUDE (status),
               coalesce(l.status, nullif(c.status, 'ok'), 'invalid_request') AS status,
               if(l.status = 'ok', cost, 0) AS credits_used, balance_after,
               if(l.status = 'ok', (canonical_key IN (FROM master_records SELECT canonical_key))
                                   IS TRUE, NULL) AS hit
        FROM ({_CALLS}) c
        LEFT JOIN (FROM ({CREDIT_LEDGER}) WHERE kind = 'charge') l USING (request_id)
    )
SELECT request_id, endpoint, user_id, status, credits_used, balance_after, total_records,
       if(status = 'ok', coalesce(n, 0), NULL) AS records_returned, first_key, last_key
FROM calls LEFT JOIN totals USING (status, name_like, email_like)
LEFT JOIN pages USING (status, name_like, email_like, effective_limit, effective_offset)
WHERE {_SEARCH}
UNION ALL
SELECT request_id, endpoint, user_id, if(NOT hit, 'not_found', status), credits_used, balance_after,
       hit::BIGINT, hit::BIGINT, if(hit, canonical_key, NULL), if(hit, canonical_key, NULL)
FROM calls WHERE {_LOOKUP}
"""

SETTLE_AND_LOG_USAGE = f"""
SELECT request_id, user_id, endpoint,
       json_merge_patch('{{}}', if({_SEARCH},
           json_object('limit', effective_limit, 'offset', effective_offset,
                       'name_like', nullif(name_like, ''), 'email_like', nullif(email_like, '')),
           json_object('key', canonical_key)))::VARCHAR AS query_params,
       if({_SEARCH}, greatest(0, least(effective_limit, total_records - effective_offset)),
          if(canonical_key IN (SELECT canonical_key FROM master_records), 1, 0)
       ) AS records_returned,
       cost AS credits_used, response_time_ms, ts AS created_at
FROM ({_CALLS}) LEFT JOIN ({COUNT_MATCHES}) USING (name_like, email_like)
WHERE request_id IN (SELECT request_id FROM ({CREDIT_LEDGER})
                     WHERE kind = 'charge' AND status = 'ok')
"""
