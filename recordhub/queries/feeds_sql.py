"""DuckDB SQL equivalents of the queries in ``feeds``."""

_CONTROL_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\x7F"
_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def _normalize_sql(expr: str) -> str:
    return f"trim(lower(coalesce({expr}, '')), ' ')"


def _clean_text_sql(expr: str) -> str:
    printable = f"regexp_replace(coalesce({expr}, ''), '[{_CONTROL_CHARS}]', '', 'g')"
    return f"trim(regexp_replace({printable}, '[{_WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"


_KEY = "sha256(name || '||' || email || '||' || phone || '||' || dob)"

KEYED_FEED = f"""
SELECT *, {_KEY} AS canonical_key
FROM (SELECT * REPLACE ({_normalize_sql("name")} AS name, {_normalize_sql("email")} AS email,
                        {_normalize_sql("phone")} AS phone, coalesce(dob, '') AS dob)
      FROM contact_feed)
"""

REQUIRE_FIELDS = """
SELECT profile_id, len(missing_fields) = 0 AS is_valid, missing_fields
FROM (SELECT profile_id, [field FOR field IN [
          if(coalesce(full_name, '') = '', 'full_name', NULL),
          if(coalesce(email_address, '') = '', 'email_address', NULL),
          if(coalesce(phone_number, '') = '', 'phone_number', NULL),
          if(coalesce(score, 0) = 0, 'score', NULL),
          if(coalesce(visits, 0) = 0, 'visits', NULL),
          if(opted_in, NULL, 'opted_in'),
          if(len(tags) > 0, NULL, 'tags')] IF field IS NOT NULL] AS missing_fields
      FROM member_profiles)
"""

CLEAN_TEXT = f"""
SELECT row_id, {_clean_text_sql("name")} AS name, {_clean_text_sql("company")} AS company,
       {_clean_text_sql("notes")} AS notes
FROM contact_feed
"""

SANITIZE_TEXT = rf"""
SELECT row_id,
       regexp_replace(kept, '^[{_WHITESPACE_CHARS}\x1C-\x1F]+|[{_WHITESPACE_CHARS}\x1C-\x1F]+$', '', 'g') AS stripped,
       {_clean_text_sql("kept")} AS cleaned,
       kept != coalesce(notes, '') AS was_cut
FROM (SELECT *, substring(coalesce(notes, ''), 1, 10000) AS kept FROM contact_feed)
"""

FEED_DEFECT_REPORT = """
WITH distinct_rows AS (
    SELECT row_id, source_name, count(*) AS copies,
           trim(coalesce(name, ''), ' ') AS n, trim(coalesce(email, ''), ' ') AS e,
           trim(coalesce(phone, ''), ' ') AS p, trim(coalesce(dob, ''), ' ') AS d
    FROM contact_feed GROUP BY ALL
)
SELECT source_name, count(*) AS n_rows, sum(copies - 1)::BIGINT AS n_redelivered,
       count(*) FILTER (n = '') AS no_name, count(*) FILTER (e = '') AS no_email,
       count(*) FILTER (p = '') AS no_phone, count(*) FILTER (d = '') AS no_dob,
       count(*) FILTER (n = '' AND e = '' AND p = '' AND d = '') AS no_identity,
       count(*) FILTER (e != '' AND (e NOT LIKE '_%@_%' OR e LIKE '%@%@%' OR e LIKE '% %'
                                     OR e LIKE '%..%')) AS bad_email,
       count(*) FILTER (p != '' AND NOT regexp_full_match(p, '[0-9]{10}')) AS bad_phone,
       count(*) FILTER (d != '' AND (length(d) != 10
                                     OR try_cast(d AS DATE)::VARCHAR IS DISTINCT FROM d)) AS bad_dob
FROM distinct_rows GROUP BY source_name
"""

FLATTEN_NESTED = """
SELECT profile_id,
       coalesce(account.tier, '') AS account_tier,
       coalesce(account.contact.email, '') AS account_contact_email,
       coalesce(account.contact.phone, '') AS account_contact_phone,
       coalesce(addresses[1].city, '') AS addresses_city,
       coalesce(addresses[1].postcode, '') AS addresses_postcode,
       if(len(tags) > 0, to_json(tags)::VARCHAR, '') AS tags
FROM member_profiles
"""

UNION_SOURCES = """
SELECT source_table, canonical_key, name, first_name, last_name, email, phone, dob, company, city,
       source_name, loyalty_points::VARCHAR AS loyalty_points
FROM (SELECT 'contact_feed' AS source_table, * FROM contact_feed
      UNION ALL BY NAME SELECT 'staged_records' AS source_table, * FROM staged_records
      UNION ALL BY NAME SELECT 'master_records' AS source_table, * FROM master_records)
"""

KEY_CONTACTS = (
    f"SELECT row_id, name, email, phone, dob, canonical_key FROM ({KEYED_FEED})"
)

DEDUP_CONTACTS = f"""
SELECT canonical_key, name, email, phone, dob, row_id, source_name, company, city,
       count(*) OVER by_key AS n_rows, count(DISTINCT source_name) OVER by_key AS n_sources
FROM ({KEYED_FEED})
WINDOW by_key AS (PARTITION BY canonical_key)
QUALIFY row_number() OVER (by_key ORDER BY row_id) = 1
"""

SOURCE_OVERLAP = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY source_name) AS n_keys
    FROM (SELECT DISTINCT source_name, canonical_key FROM ({KEYED_FEED}))
)
SELECT a.source_name AS source_a, b.source_name AS source_b, a.n_keys AS keys_a, b.n_keys AS keys_b,
       count(*) AS shared_keys, count(*) / (a.n_keys + b.n_keys - count(*)) AS overlap
FROM held a JOIN held b ON a.canonical_key = b.canonical_key AND a.source_name < b.source_name
GROUP BY 1, 2, 3, 4
"""

EXACT_DISTINCT_PEOPLE = f"""
SELECT coalesce(source_name, '') AS source_name, count(*) AS n_rows,
       count(DISTINCT canonical_key) AS people
FROM ({KEYED_FEED}) GROUP BY ROLLUP (source_name)
"""

COMBINED_FEED_ROWS = f"""
SELECT {_KEY} AS canonical_key, *
FROM (SELECT name, '' AS first_name, '' AS last_name, email, phone, dob,
             coalesce(company, '') AS company
      FROM ({KEYED_FEED})
      UNION ALL
      SELECT {_normalize_sql("full_name")}, {_normalize_sql("fname")}, {_normalize_sql("lname")},
             {_normalize_sql("email_address")}, {_normalize_sql("phone_number")},
             coalesce(birth_date::VARCHAR, ''), coalesce(company, '')
      FROM member_profiles)
"""

CONSOLIDATE_VALIDATED_FEED = f"""
SELECT {_KEY} AS canonical_key, name, email, phone, dob, count(*) AS n_rows
FROM (SELECT lower({_clean_text_sql("name[:10000]")}) AS name, lower({_clean_text_sql("email[:10000]")}) AS email,
             lower({_clean_text_sql("phone[:10000]")}) AS phone, {_clean_text_sql("dob[:10000]")} AS dob
      FROM contact_feed)
WHERE name != '' AND email != ''
GROUP BY ALL
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE
    links AS (
        SELECT row_id, email AS value FROM ({KEYED_FEED}) WHERE contains(email, '@')
        UNION
        SELECT row_id, phone FROM ({KEYED_FEED}) WHERE regexp_full_match(phone, '[0-9]{{10,}}')
    ),
    spokes AS (SELECT row_id, min(row_id) OVER (PARTITION BY value) AS hub FROM links),
    edges AS (SELECT row_id AS a, hub AS b FROM spokes UNION SELECT hub, row_id FROM spokes),
    lowest(row_id, cluster_id) USING KEY (row_id) AS (
        SELECT DISTINCT row_id, row_id FROM contact_feed
        UNION ALL
        SELECT edges.b, min(changed.cluster_id)
        FROM lowest changed
        JOIN edges ON edges.a = changed.row_id
        JOIN recurring.lowest known ON known.row_id = edges.b
        WHERE changed.cluster_id < known.cluster_id
        GROUP BY edges.b
    )
SELECT row_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lowest
"""

MERGED_IDENTITIES = f"""
WITH members AS (SELECT DISTINCT * FROM ({KEYED_FEED}) JOIN ({IDENTITY_CLUSTERS}) USING (row_id)),
    winners AS (
        SELECT cluster_id, field, value
        FROM members UNPIVOT (value FOR field IN (name, email, phone, dob, company, city))
        WHERE value != ''
        GROUP BY cluster_id, field, value
        QUALIFY row_number() OVER (PARTITION BY cluster_id, field
                                   ORDER BY count(*) DESC, max(row_id) DESC) = 1
    ),
    best AS (SELECT cluster_id, map(list(field), list(value)) AS won FROM winners GROUP BY 1),
    sizes AS (
        SELECT cluster_id, count(*) AS n_rows, count(DISTINCT source_name) AS n_sources
        FROM members GROUP BY 1
    )
SELECT cluster_id, coalesce(won['name'], '') AS name, coalesce(won['email'], '') AS email,
       coalesce(won['phone'], '') AS phone, coalesce(won['dob'], '') AS dob,
       coalesce(won['company'], '') AS company, coalesce(won['city'], '') AS city, n_rows, n_sources
FROM sizes LEFT JOIN best USING (cluster_id)
"""
