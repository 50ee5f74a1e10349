-- Ledger attempts per staged file, split by outcome, zero when never attempted.
WITH staged AS (
    SELECT regexp_replace(name, '^[^/]+/(.+)$', '\1', 's') AS file_name FROM statement_files
)
SELECT s.file_name,
       count(l.file_name) AS attempts,
       count(l.file_name) FILTER (WHERE l.processing_status = 'PROCESSED') AS processed,
       count(l.file_name) FILTER (WHERE l.processing_status = 'FAILED') AS failed
FROM staged s
LEFT JOIN ocr_ledger l ON l.file_name = s.file_name
GROUP BY s.file_name
