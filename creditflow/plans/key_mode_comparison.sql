-- The statement each application with a file matches under the short, suffix and content keys.
WITH parsed AS (
    SELECT
        l.file_name,
        NULLIF(regexp_extract(l.file_name, '[0-9a-f]{8}'), '') AS short_key,
        NULLIF(regexp_extract(l.file_name, '_([0-9a-f]{8})\.pdf$', 1), '') AS suffix_key,
        (SELECT sha256(s.content) FROM statement_files s
         WHERE regexp_replace(s.name, '^[^/]+/(.+)$', '\1', 's') = l.file_name) AS content_key,
        CAST(left(l.processed_at, 23) AS TIMESTAMP)
            - to_minutes((CASE WHEN substr(l.processed_at, 25, 1) = '-' THEN -1 ELSE 1 END)
                         * (CAST(substr(l.processed_at, 26, 2) AS BIGINT) * 60
                            + CAST(substr(l.processed_at, 28, 2) AS BIGINT))) AS processed_at
    FROM ocr_ledger l
    WHERE l.processing_status = 'PROCESSED'
),
by_short AS (
    SELECT short_key AS k, file_name FROM (SELECT *, row_number() OVER (PARTITION BY short_key
        ORDER BY processed_at DESC, file_name DESC) AS rn FROM parsed WHERE short_key IS NOT NULL) WHERE rn = 1
),
by_suffix AS (
    SELECT suffix_key AS k, file_name FROM (SELECT *, row_number() OVER (PARTITION BY suffix_key
        ORDER BY processed_at DESC, file_name DESC) AS rn FROM parsed WHERE suffix_key IS NOT NULL) WHERE rn = 1
),
by_content AS (
    SELECT content_key AS k, file_name FROM (SELECT *, row_number() OVER (PARTITION BY content_key
        ORDER BY processed_at DESC, file_name DESC) AS rn FROM parsed WHERE content_key IS NOT NULL) WHERE rn = 1
)
SELECT CAST(a.id AS VARCHAR) AS id, s.file_name AS first_hex_file, x.file_name AS suffix_file,
       c.file_name AS content_file,
       (s.file_name IS NOT DISTINCT FROM x.file_name) AND (x.file_name IS NOT DISTINCT FROM c.file_name) AS agree
FROM loan_applications a
LEFT JOIN by_short s ON s.k = left(a.file_hash, 8)
LEFT JOIN by_suffix x ON x.k = left(a.file_hash, 8)
LEFT JOIN by_content c ON c.k = a.file_hash
WHERE a.file_hash IS NOT NULL
