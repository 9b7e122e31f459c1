"""DuckDB SQL equivalents of the queries in ``master``."""

_OTHER_COLUMNS = "name, first_name, last_name, email, phone, dob, company, city"
_PAGE_ORDER = f"canonical_key, ingest_timestamp, {_OTHER_COLUMNS}"


def _contains(column: str) -> str:
    term = rf"regexp_replace({column}_like, '\\([\\%_])|(\\)', '\\\1\2', 'g')"
    return rf"{column} LIKE '%' || {term} || '%' ESCAPE '\'"


FILTER_MATCHES = f"""
SELECT *
FROM (SELECT DISTINCT coalesce(name_like, '') AS name_like, coalesce(email_like, '') AS email_like
      FROM api_requests WHERE endpoint = '/query')
LEFT JOIN master_records ON {_contains("name")} AND {_contains("email")}
"""

LATEST_RECORDS = f"""
SELECT * FROM master_records
QUALIFY row_number() OVER (PARTITION BY canonical_key
                           ORDER BY ingest_timestamp DESC, {_OTHER_COLUMNS}) = 1
"""

_STAGED_AS_TEXT = r"""
SELECT coalesce(COLUMNS(* EXCLUDE (ingest_timestamp, score))::VARCHAR, ''),
       if(NOT isnan(score), score::VARCHAR, '') AS score,
       if(regexp_full_match(ingest_timestamp, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?'),
          try_cast(ingest_timestamp[:19] || '+00' AS TIMESTAMPTZ), NULL) AS ingest_timestamp
FROM staged_records
"""

LOAD_MASTER_TABLE = f"""
SELECT *, '' AS loyalty_points, '' AS score, '' AS opted_in, '' AS joined_on FROM master_records
UNION ALL BY NAME
SELECT *, '' AS city FROM ({_STAGED_AS_TEXT})
"""

LOAD_EXTERNAL_DATABASE = (
    f"SELECT * EXCLUDE (score, ingest_timestamp) FROM ({_STAGED_AS_TEXT})"
)

COMPACT_MASTER = f"""
SELECT *
FROM ({LATEST_RECORDS})
JOIN (SELECT canonical_key, count(*) AS n_copies, min(ingest_timestamp) AS first_ingested
      FROM master_records GROUP BY 1) USING (canonical_key)
"""

UPSERT_MASTER = f"""
SELECT canonical_key,
       coalesce(s.name, m.name, '') AS name,
       coalesce(s.first_name, m.first_name, '') AS first_name,
       coalesce(s.last_name, m.last_name, '') AS last_name,
       coalesce(s.email, m.email, '') AS email,
       coalesce(s.phone, m.phone, '') AS phone,
       coalesce(s.dob, m.dob, '') AS dob,
       coalesce(s.company, m.company, '') AS company,
       coalesce(m.city, '') AS city,
       CASE WHEN m.canonical_key IS NULL THEN 'inserted'
            WHEN s.canonical_key IS NULL THEN 'untouched'
            WHEN s.name != m.name OR s.first_name != m.first_name OR s.last_name != m.last_name
                 OR s.email != m.email OR s.phone != m.phone OR s.dob != m.dob
                 OR s.company != m.company THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM staged_records s FULL JOIN ({LATEST_RECORDS}) m USING (canonical_key)
"""

EXPORT_PAGES = f"""
SELECT page_no, page_no * 1000 AS page_offset, count(*) AS n_rows, min(canonical_key) AS first_key,
       max(canonical_key) AS last_key, count(DISTINCT canonical_key) AS n_keys
FROM (SELECT *, (row_number() OVER (ORDER BY {_PAGE_ORDER}) - 1) // 1000 AS page_no
      FROM master_records)
GROUP BY page_no
"""

SEARCH_PAGE = f"""
SELECT row_number() OVER (ORDER BY {_PAGE_ORDER}) AS match_no, *, count(*) OVER () AS total_records
FROM master_records
WHERE name LIKE '%ra%' AND email LIKE '%@postbox.%'
QUALIFY match_no BETWEEN 11 AND 1010
"""

FILTER_RECORDS = """
SELECT * FROM master_records
WHERE dob = '1900-01-01' AND name LIKE '%e_%' AND email LIKE '%@%.example%'
"""

COUNT_MATCHES = f"""
SELECT name_like, email_like, count(canonical_key) AS total_records
FROM ({FILTER_MATCHES}) GROUP BY ALL
"""

SEARCH_RESULT_PAGES = f"""
WITH searches AS (
        SELECT DISTINCT coalesce(name_like, '') AS name_like,
               coalesce(email_like, '') AS email_like,
               least(coalesce(page_limit, 100), 1000) AS page_limit,
               coalesce(page_offset, 0) AS page_offset
        FROM api_requests WHERE endpoint = '/query'
    ),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY name_like, email_like
                                     ORDER BY {_PAGE_ORDER}) AS place
        FROM ({FILTER_MATCHES}) WHERE canonical_key IS NOT NULL
    )
SELECT name_like, email_like, page_limit, page_offset, (place - page_offset)::INT AS row_no,
       canonical_key, ingest_timestamp
FROM searches JOIN ranked USING (name_like, email_like)
WHERE page_offset >= 0 AND place - page_offset BETWEEN 1 AND page_limit
"""

KEY_LOOKUP = f"""
SELECT canonical_key, m.canonical_key IS NOT NULL AS found, m.* EXCLUDE (canonical_key)
FROM (SELECT DISTINCT canonical_key FROM api_requests
      WHERE endpoint = '/record/{{canonical_key}}' AND canonical_key IS NOT NULL)
LEFT JOIN ({LATEST_RECORDS}) m USING (canonical_key)
"""

MASTER_COLUMN_PROFILE = """
SELECT ingest_timestamp, column_name, count(*) AS n_rows, count(*) FILTER (value = '') AS n_empty,
       count(DISTINCT nullif(value, '')) AS n_distinct, max(length(value))::INT AS max_length
FROM (UNPIVOT master_records ON COLUMNS(* EXCLUDE (ingest_timestamp))
      INTO NAME column_name VALUE value)
GROUP BY ALL
"""

SPLIT_IDENTITIES = """
SELECT name, email, phone, count(DISTINCT canonical_key) AS n_keys, min(canonical_key) AS first_key,
       count(DISTINCT dob) FILTER (dob != '') AS n_dobs, bool_or(dob = '') AS lacks_dob
FROM master_records WHERE name != '' AND email != ''
GROUP BY ALL HAVING n_keys >= 2
"""

# DuckDB's edit distance is byte-based, so first map each pair's code points to single bytes.
SIMILAR_NAME_PAIRS = r"""
WITH names AS (
    SELECT DISTINCT dob, name, string_split(name, '') AS letters FROM master_records
    WHERE name != '' AND regexp_full_match(dob, '\d{4}-\d\d-\d\d')
)
SELECT dob, name_a, name_b, distance
FROM (SELECT a.dob, a.name AS name_a, b.name AS name_b,
             list_distinct(a.letters || b.letters) AS alphabet,
             levenshtein(
                 array_to_string([chr(list_position(alphabet, c)) FOR c IN a.letters], ''),
                 array_to_string([chr(list_position(alphabet, c)) FOR c IN b.letters], '')
             )::INT AS distance
      FROM names a JOIN names b ON a.dob = b.dob AND a.name < b.name)
WHERE distance <= 2
"""
