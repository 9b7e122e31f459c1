"""DuckDB SQL equivalents of the queries in ``usage``, with exact baselines for approximate ones."""

_LOGS = "SELECT *, try_cast(query_params AS JSON) AS params FROM usage_logs"
_CALLS_WITH_USER_AND_TIME = (
    "SELECT * FROM usage_logs WHERE user_id IS NOT NULL AND created_at IS NOT NULL"
)
_LOOKUPS = f"""
SELECT *, params ->> 'key' AS canonical_key FROM ({_LOGS})
WHERE endpoint = '/record/{{canonical_key}}' AND json_type(params, 'key') = 'VARCHAR'
"""

USAGE_SUMMARY = """
SELECT user_id, endpoint, created_at::DATE AS usage_date, count(*) AS n_requests,
       sum(coalesce(records_returned, 0))::BIGINT AS records_returned,
       sum(coalesce(credits_used, 0))::BIGINT AS credits_used,
       avg(response_time_ms) AS mean_response_ms
FROM usage_logs GROUP BY ALL
"""

RECENT_USAGE = """
SELECT l.id AS log_id, email, endpoint, credits_used, l.created_at
FROM usage_logs l JOIN users ON users.id = user_id
ORDER BY l.created_at DESC NULLS LAST, l.id DESC LIMIT 50
"""

BILLING_AUDIT = f"""
SELECT id AS log_id, user_id, credits_used,
       CASE WHEN endpoint = '/record/{{canonical_key}}' THEN 1
            WHEN endpoint = '/query' AND json_type(params, 'limit') = 'UBIGINT'
            THEN nullif(least(ceil((params ->> 'limit')::DOUBLE / 100), 10), 0)
       END::BIGINT AS expected_credits,
       CASE WHEN expected_credits IS NULL THEN 'unpriceable'
            WHEN credits_used IS NULL THEN 'unbilled'
            WHEN credits_used > expected_credits THEN 'overcharged'
            WHEN credits_used < expected_credits THEN 'undercharged' END AS finding
FROM ({_LOGS}) WHERE finding IS NOT NULL
"""

TOP_SEARCH_TERMS = f"""
SELECT filter_name, term,
       row_number() OVER (PARTITION BY filter_name ORDER BY count(*) DESC, term)::INT AS term_rank,
       count(*) AS n_searches, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (records_returned = 0) AS n_empty,
       sum(coalesce(credits_used, 0))::BIGINT AS credits_used
FROM (SELECT *, params ->> filter_name AS term
      FROM (SELECT *, unnest(['name_like', 'email_like']) AS filter_name FROM ({_LOGS}))
      WHERE endpoint = '/query' AND json_type(params, filter_name) = 'VARCHAR')
WHERE term != ''
GROUP BY filter_name, term
QUALIFY term_rank <= 100
"""

RECORD_ACCESS_AUDIT = f"""
SELECT canonical_key, email, count(*) AS n_lookups, count(DISTINCT user_id) AS n_users,
       min(created_at) AS first_lookup, max(created_at) AS last_lookup
FROM ({_LOOKUPS})
JOIN (SELECT DISTINCT ON (canonical_key) canonical_key, email FROM master_records
      ORDER BY ingest_timestamp DESC, email) USING (canonical_key)
GROUP BY ALL
"""

RATE_LIMIT_BREACHES = f"""
SELECT user_id, count(*) AS n_calls, count(*) FILTER (recent > 10) AS n_over,
       max(recent) AS peak_load, min(created_at) FILTER (recent > 10) AS first_breach
FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(created_at)
                               RANGE 59999999 PRECEDING) AS recent
      FROM ({_CALLS_WITH_USER_AND_TIME}))
GROUP BY user_id HAVING n_over > 0
"""

USAGE_SESSIONS = f"""
WITH gaps AS (
        SELECT *,
               created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS gap
        FROM ({_CALLS_WITH_USER_AND_TIME})
    ),
    placed AS (
        SELECT *, max(if(gap < INTERVAL 30 MINUTE, NULL, created_at))
                  OVER (PARTITION BY user_id ORDER BY created_at) AS started_at
        FROM gaps
    )
SELECT user_id, started_at, max(created_at) AS ended_at, count(*) AS n_calls,
       count(*) FILTER (endpoint = '/query') AS n_searches,
       sum(coalesce(records_returned, 0))::BIGINT AS records_returned,
       sum(coalesce(credits_used, 0))::BIGINT AS credits_used
FROM placed GROUP BY ALL
"""

SIGNUP_COHORTS = f"""
SELECT cohort_month, date_trunc('month', created_at)::DATE AS usage_month, cohort_size,
       count(DISTINCT user_id) AS active_users,
       sum(coalesce(credits_used, 0))::BIGINT AS credits_used,
       active_users / cohort_size AS active_share
FROM ({_CALLS_WITH_USER_AND_TIME})
JOIN (SELECT id AS user_id, date_trunc('month', created_at)::DATE AS cohort_month,
             count(*) OVER (PARTITION BY cohort_month) AS cohort_size
      FROM users WHERE created_at IS NOT NULL) USING (user_id)
GROUP BY 1, 2, 3
"""

CREDIT_RUNWAY = """
SELECT user_id, email, coalesce(credits_balance, 0) AS credits_balance, spent,
       30 * greatest(credits_balance, 0) / spent AS days_left
FROM (SELECT user_id, sum(credits_used)::BIGINT AS spent FROM usage_logs
      WHERE (SELECT max(created_at)::DATE FROM usage_logs) - created_at::DATE < 30 GROUP BY 1)
JOIN users ON id = user_id LEFT JOIN credits USING (user_id)
WHERE spent > 0
"""

SORTED_LATENCIES = """
SELECT endpoint, created_at::DATE AS usage_date, list_sort(list(response_time_ms)) AS latencies
FROM usage_logs
WHERE endpoint IS NOT NULL AND created_at IS NOT NULL AND response_time_ms IS NOT NULL
GROUP BY ALL
"""

EXACT_LOOKUP_COUNTS = (
    f"SELECT canonical_key, count(*) AS n_lookups FROM ({_LOOKUPS}) GROUP BY 1"
)

EXACT_ACTIVE_USERS = f"""
WITH calls AS (SELECT user_id, created_at::DATE AS day FROM ({_CALLS_WITH_USER_AND_TIME}))
SELECT usage_date, count(*) FILTER (day = usage_date) AS n_calls,
       count(DISTINCT user_id) FILTER (day = usage_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > usage_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT day AS usage_date FROM calls)
JOIN calls ON day BETWEEN usage_date - 29 AND usage_date
GROUP BY usage_date
"""
