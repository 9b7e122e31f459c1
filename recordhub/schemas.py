"""Schema definitions for tables with fixed columns.

The master table, staged datasets and profile exports are not listed: their columns vary, so their
schemas are always inferred from the data.
"""

RAW_FILES = "file_name STRING, arrived_at TIMESTAMP, content BINARY"

LEGACY_FILES = f"{RAW_FILES}, declared_charset STRING, held_out BOOLEAN"

CONTACT_FEED = (
    "row_id BIGINT, source_name STRING, exported_at TIMESTAMP, name STRING, email STRING, "
    "phone STRING, dob STRING, company STRING, city STRING, notes STRING"
)

MATCH_REVIEWS = (
    "review_id BIGINT, left_row_id BIGINT, right_row_id BIGINT, same_person BOOLEAN, "
    "held_out BOOLEAN"
)

USERS = (
    "id BIGINT, name STRING, email STRING, is_admin BOOLEAN, created_at TIMESTAMP_NTZ"
)

API_KEYS = "id BIGINT, user_id BIGINT, api_key STRING, created_at TIMESTAMP_NTZ"

CREDITS = "user_id BIGINT, credits_balance BIGINT, updated_at TIMESTAMP_NTZ"

USAGE_LOGS = (
    "id BIGINT, user_id BIGINT, endpoint STRING, query_params STRING, records_returned BIGINT, "
    "credits_used BIGINT, response_time_ms BIGINT, created_at TIMESTAMP_NTZ"
)

ABUSE_REVIEWS = "user_id BIGINT, verdict STRING, held_out BOOLEAN"

API_REQUESTS = (
    "request_id BIGINT, ts TIMESTAMP_NTZ, api_key STRING, endpoint STRING, page_limit INT, "
    "page_offset INT, name_like STRING, email_like STRING, canonical_key STRING, "
    "response_time_ms BIGINT"
)

ACCOUNT_REQUESTS = (
    "request_id BIGINT, ts TIMESTAMP_NTZ, request_type STRING, user_email STRING, "
    "user_id BIGINT, user_name STRING, api_key_hash STRING, amount BIGINT"
)

SCHEMAS_BY_TABLE = {
    "raw_files": RAW_FILES,
    "legacy_files": LEGACY_FILES,
    "contact_feed": CONTACT_FEED,
    "match_reviews": MATCH_REVIEWS,
    "users": USERS,
    "api_keys": API_KEYS,
    "credits": CREDITS,
    "usage_logs": USAGE_LOGS,
    "partner_usage_logs": USAGE_LOGS,
    "abuse_reviews": ABUSE_REVIEWS,
    "api_requests": API_REQUESTS,
    "account_requests": ACCOUNT_REQUESTS,
}
