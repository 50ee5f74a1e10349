-- Staged files none of whose ledger rows match the staged size and listing time.
WITH staged AS (
    SELECT regexp_replace(name, '^[^/]+/(.+)$', '\1', 's') AS file_name, size, last_modified FROM statement_files
),
ledger AS (
    SELECT file_name, file_size, last_modified, reference_hash,
           CAST(left(processed_at, 23) AS TIMESTAMP)
               - to_minutes((CASE WHEN substr(processed_at, 25, 1) = '-' THEN -1 ELSE 1 END)
                            * (CAST(substr(processed_at, 26, 2) AS BIGINT) * 60
                               + CAST(substr(processed_at, 28, 2) AS BIGINT))) AS processed_at
    FROM ocr_ledger
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY processed_at DESC, reference_hash DESC) AS rn
        FROM ledger
    ) WHERE rn = 1
)
SELECT s.file_name, s.size AS staged_size, s.last_modified AS staged_modified,
       l.file_size AS ledger_size, l.last_modified AS ledger_modified
FROM staged s
JOIN latest l ON l.file_name = s.file_name
WHERE NOT EXISTS (SELECT 1 FROM ledger m WHERE m.file_name = s.file_name AND m.file_size = s.size
                                           AND m.last_modified = s.last_modified)
