"""DuckDB SQL equivalents of the queries in ``accounts``."""


def build_signup_decisions_sql(order_by: str) -> str:
    """Build SQL for each signup's status and new user id, processed in ``order_by`` order."""
    return f"""
WITH signups AS (
        SELECT DISTINCT *, coalesce(length(user_name) <= 255 AND length(user_email) <= 255
                                    AND api_key_hash IS NOT NULL, false) AS is_valid
        FROM account_requests WHERE request_type = 'signup'
    ),
    decided AS (
        SELECT *, CASE WHEN NOT is_valid THEN 'invalid_request'
                       WHEN user_email IN (SELECT email FROM users)
                            OR row_number() OVER (PARTITION BY user_email, is_valid
                                                  ORDER BY {order_by}) > 1 THEN 'duplicate_email'
                       ELSE 'ok' END AS status
        FROM signups
    ),
    ids AS (SELECT id FROM users UNION SELECT user_id FROM api_keys
            UNION SELECT user_id FROM credits)
SELECT request_id, user_email, status,
       if(status = 'ok', (SELECT coalesce(max(id), 0) FROM ids)
                         + row_number() OVER (PARTITION BY status ORDER BY {order_by}),
          NULL) AS user_id
FROM decided
"""


REGISTER_USERS = f"""
SELECT *, if(status = 'ok', 100, NULL)::BIGINT AS credits_balance
FROM ({build_signup_decisions_sql("ts, request_id")})
"""

APPLIED_TOPUPS = """
SELECT DISTINCT request_id, ts, users.id AS user_id, amount
FROM account_requests JOIN users ON email = user_email
WHERE request_type = 'topup' AND amount IS NOT NULL
"""

TOPUP_CREDITS = f"""
SELECT user_id,
       if(n IS NULL, credits_balance, coalesce(credits_balance, 0) + total) AS credits_balance,
       coalesce(n, 0) AS n_topups, coalesce(total, 0) AS added,
       credits.user_id IS NULL AS row_created
FROM credits
FULL JOIN (SELECT user_id, count(*) AS n, sum(amount)::BIGINT AS total
           FROM ({APPLIED_TOPUPS}) GROUP BY 1) USING (user_id)
"""

PROMOTE_ADMINS = """
SELECT id, name, email, is_admin OR asked AS is_admin, created_at,
       asked AND NOT is_admin AS promoted
FROM (SELECT *, EXISTS (FROM account_requests
                        WHERE request_type = 'promote' AND user_email = email) AS asked
      FROM users)
"""

SET_BALANCES = """
SELECT user_id, credits_balance AS old_balance,
       coalesce(amount, credits_balance) AS credits_balance, request_id
FROM credits
LEFT JOIN (SELECT DISTINCT ON (user_id) * FROM account_requests
           WHERE request_type = 'set_balance' AND amount IS NOT NULL
           ORDER BY ts DESC, request_id DESC) USING (user_id)
"""

CASCADE_DELETE = """
SELECT *
FROM (SELECT 'users' AS table_name, id AS row_id, id AS user_id FROM users
      UNION ALL SELECT 'api_keys', id, user_id FROM api_keys
      UNION ALL SELECT 'credits', user_id, user_id FROM credits
      UNION ALL SELECT 'usage_logs', id, user_id FROM usage_logs)
ANTI JOIN (SELECT user_id FROM account_requests JOIN users ON id = user_id
           WHERE request_type = 'delete') USING (user_id)
"""

BALANCE_REPORT = """
SELECT id AS user_id, email, credits_balance, credits.user_id IS NOT NULL AS has_credit_row,
       coalesce(credits_balance, 0) AS available_credits
FROM users LEFT JOIN credits ON credits.user_id = id
"""

KEYS_FOR_USERS = """
SELECT * FROM api_keys
WHERE user_id IN (SELECT user_id FROM account_requests WHERE request_type = 'list_keys')
"""

CONSTRAINT_AUDIT = """
WITH signups AS (
        SELECT *, count(*) AS copies FROM account_requests
        WHERE request_type = 'signup' GROUP BY ALL
    ),
    checks AS (
        SELECT request_id, copies > 1 AS id_repeated, user_name IS NULL AS name_null,
               user_email IS NULL AS email_null, api_key_hash IS NULL AS key_null,
               length(user_name) > 255 AS name_too_long, length(user_email) > 255 AS email_too_long,
               length(api_key_hash) != 64 AS key_length,
               user_email IN (SELECT email FROM users)
                   OR count(user_email) OVER (PARTITION BY user_email) > 1 AS email_taken,
               api_key_hash IN (SELECT api_key FROM api_keys)
                   OR count(api_key_hash) OVER (PARTITION BY api_key_hash) > 1 AS key_taken
        FROM signups
    )
SELECT 'account_requests' AS table_name, request_id AS row_id, rule_name
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (request_id)) INTO NAME rule_name VALUE broken)
WHERE broken
UNION ALL
SELECT table_name, id, 'unknown_user'
FROM (SELECT 'api_keys' AS table_name, id, user_id FROM api_keys
      UNION ALL SELECT 'credits', user_id, user_id FROM credits
      UNION ALL SELECT 'usage_logs', id, user_id FROM usage_logs)
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT users.id FROM users)
"""
