"""DuckDB SQL for ``files``. Only the manifest is covered because SQL cannot parse the files."""

FILE_MANIFEST = r"""
SELECT file_name,
       CASE regexp_extract(lower(file_name), '\.([^.]*)$', 1)
           WHEN 'csv' THEN 'csv'
           WHEN 'json' THEN 'json' WHEN 'jsonl' THEN 'json'
           WHEN 'parquet' THEN 'parquet'
           WHEN 'xml' THEN 'xml'
           WHEN 'xlsx' THEN 'excel' WHEN 'xls' THEN 'excel'
           WHEN 'sql' THEN 'sql' WHEN 'dump' THEN 'sql'
       END AS format,
       octet_length(content) AS size_bytes
FROM raw_files
"""
