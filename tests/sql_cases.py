"""Reference SQL for each query whose full result can be expressed in SQL."""

from recordhub.queries import (
    accounts,
    accounts_sql,
    feeds,
    feeds_sql,
    files,
    files_sql,
    master,
    master_sql,
    metering,
    metering_sql,
    streams,
    streams_sql,
    usage,
    usage_sql,
)

SQL_BY_QUERY = {
    files.file_manifest: files_sql.FILE_MANIFEST,
    feeds.require_fields: feeds_sql.REQUIRE_FIELDS,
    feeds.clean_text: feeds_sql.CLEAN_TEXT,
    feeds.sanitize_text: feeds_sql.SANITIZE_TEXT,
    feeds.feed_defect_report: feeds_sql.FEED_DEFECT_REPORT,
    feeds.flatten_nested: feeds_sql.FLATTEN_NESTED,
    feeds.union_sources: feeds_sql.UNION_SOURCES,
    feeds.key_contacts: feeds_sql.KEY_CONTACTS,
    feeds.dedup_contacts: feeds_sql.DEDUP_CONTACTS,
    feeds.source_overlap: feeds_sql.SOURCE_OVERLAP,
    feeds.consolidate_validated_feed: feeds_sql.CONSOLIDATE_VALIDATED_FEED,
    feeds.identity_clusters: feeds_sql.IDENTITY_CLUSTERS,
    feeds.merged_identities: feeds_sql.MERGED_IDENTITIES,
    master.load_master_table: master_sql.LOAD_MASTER_TABLE,
    master.load_external_database: master_sql.LOAD_EXTERNAL_DATABASE,
    master.compact_master: master_sql.COMPACT_MASTER,
    master.upsert_master: master_sql.UPSERT_MASTER,
    master.export_pages: master_sql.EXPORT_PAGES,
    master.search_page: master_sql.SEARCH_PAGE,
    master.filter_records: master_sql.FILTER_RECORDS,
    master.count_matches: master_sql.COUNT_MATCHES,
    master.search_result_pages: master_sql.SEARCH_RESULT_PAGES,
    master.key_lookup: master_sql.KEY_LOOKUP,
    master.master_column_profile: master_sql.MASTER_COLUMN_PROFILE,
    master.split_identities: master_sql.SPLIT_IDENTITIES,
    master.similar_name_pairs: master_sql.SIMILAR_NAME_PAIRS,
    accounts.register_users: accounts_sql.REGISTER_USERS,
    accounts.topup_credits: accounts_sql.TOPUP_CREDITS,
    accounts.promote_admins: accounts_sql.PROMOTE_ADMINS,
    accounts.set_balances: accounts_sql.SET_BALANCES,
    accounts.cascade_delete: accounts_sql.CASCADE_DELETE,
    accounts.balance_report: accounts_sql.BALANCE_REPORT,
    accounts.keys_for_users: accounts_sql.KEYS_FOR_USERS,
    accounts.constraint_audit: accounts_sql.CONSTRAINT_AUDIT,
    metering.attribute_requests: metering_sql.ATTRIBUTE_REQUESTS,
    metering.price_requests: metering_sql.PRICE_REQUESTS,
    metering.credit_ledger: metering_sql.CREDIT_LEDGER,
    metering.metered_search: metering_sql.METERED_SEARCH,
    metering.metered_lookup: metering_sql.METERED_LOOKUP,
    metering.serve_mixed_requests: metering_sql.SERVE_MIXED_REQUESTS,
    metering.settle_and_log_usage: metering_sql.SETTLE_AND_LOG_USAGE,
    usage.usage_summary: usage_sql.USAGE_SUMMARY,
    usage.recent_usage: usage_sql.RECENT_USAGE,
    usage.billing_audit: usage_sql.BILLING_AUDIT,
    usage.top_search_terms: usage_sql.TOP_SEARCH_TERMS,
    usage.record_access_audit: usage_sql.RECORD_ACCESS_AUDIT,
    usage.rate_limit_breaches: usage_sql.RATE_LIMIT_BREACHES,
    usage.usage_sessions: usage_sql.USAGE_SESSIONS,
    usage.signup_cohorts: usage_sql.SIGNUP_COHORTS,
    usage.credit_runway: usage_sql.CREDIT_RUNWAY,
    streams.stream_feed_load: streams_sql.FIRST_SEEN_RECORDS,
    streams.stream_metering: streams_sql.CHARGES_ON_ARRIVAL,
    streams.stream_signups: streams_sql.SIGNUPS_ON_ARRIVAL,
    streams.stream_request_log: streams_sql.LANDED_REQUESTS,
    streams.stream_usage_windows: streams_sql.HOURLY_USAGE,
    streams.stream_auth_failures: streams_sql.AUTH_FAILURE_ALERTS,
}
