-- Staged files with no successful extraction, with their most recent error when they failed before.
WITH staged AS (
    SELECT regexp_replace(name, '^[^/]+/(.+)$', '\1', 's') AS file_name, size, last_modified FROM statement_files
),
ledger AS (
    SELECT file_name, processing_status, extracted_layout,
           CAST(left(processed_at, 23) AS TIMESTAMP)
               - to_minutes((CASE WHEN substr(processed_at, 25, 1) = '-' THEN -1 ELSE 1 END)
                            * (CAST(substr(processed_at, 26, 2) AS BIGINT) * 60
                               + CAST(substr(processed_at, 28, 2) AS BIGINT))) AS processed_at
    FROM ocr_ledger
)
SELECT s.file_name, s.size, s.last_modified,
       EXISTS (SELECT 1 FROM ledger l WHERE l.file_name = s.file_name) AS previously_failed,
       (SELECT l.extracted_layout FROM ledger l
        WHERE l.file_name = s.file_name AND l.processing_status = 'FAILED'
        ORDER BY l.processed_at DESC, l.extracted_layout DESC LIMIT 1) AS last_error
FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.file_name = s.file_name AND l.processing_status = 'PROCESSED')
