"""DuckDB batch queries that define the expected final results of the queries in ``streams``."""

from recordhub.queries.accounts_sql import build_signup_decisions_sql
from recordhub.queries.feeds_sql import KEYED_FEED
from recordhub.queries.metering_sql import ATTRIBUTE_REQUESTS, CHARGES, build_ledger_sql

FIRST_SEEN_RECORDS = f"""
SELECT DISTINCT ON (canonical_key) canonical_key, row_id, source_name, name, email, phone, dob,
       coalesce(company, '') AS company, coalesce(city, '') AS city
FROM ({KEYED_FEED}) ANTI JOIN master_records USING (canonical_key)
ORDER BY row_id
"""

CHARGES_ON_ARRIVAL = f"""
SELECT request_id, user_id, amount AS cost, status, balance_after
FROM ({build_ledger_sql(CHARGES, "request_id")})
"""

SIGNUPS_ON_ARRIVAL = build_signup_decisions_sql("request_id")

LANDED_REQUESTS = """
SELECT DISTINCT request_id, ts, ts::DATE AS request_date, sha256(nullif(api_key, '')) AS key_hash,
       * EXCLUDE (request_id, ts, api_key)
FROM api_requests
"""

HOURLY_USAGE = """
SELECT date_trunc('hour', created_at) AS hour_start, endpoint, count(*) AS n_calls,
       sum(coalesce(credits_used, 0))::BIGINT AS credits_used,
       sum(coalesce(records_returned, 0))::BIGINT AS records_returned,
       avg(response_time_ms) AS mean_response_ms, max(response_time_ms) AS max_response_ms
FROM usage_logs WHERE created_at IS NOT NULL GROUP BY ALL
"""

AUTH_FAILURE_ALERTS = f"""
SELECT key_hash, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*) AS n_failures,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({LANDED_REQUESTS}) JOIN ({ATTRIBUTE_REQUESTS}) USING (request_id)
WHERE status = 'invalid_key'
GROUP BY ALL HAVING n_failures >= 5
"""
