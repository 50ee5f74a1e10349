-- Names on the stage or in the ledger, counted by their extraction state.
WITH staged AS (
    SELECT regexp_replace(name, '^[^/]+/(.+)$', '\1', 's') AS file_name, size FROM statement_files
),
names AS (
    SELECT file_name FROM staged UNION SELECT file_name FROM ocr_ledger
),
states AS (
    SELECT n.file_name,
           s.size,
           CASE WHEN s.file_name IS NULL THEN 'ledger_only'
                WHEN NOT EXISTS (SELECT 1 FROM ocr_ledger l WHERE l.file_name = n.file_name) THEN 'unseen'
                WHEN EXISTS (SELECT 1 FROM ocr_ledger l WHERE l.file_name = n.file_name
                                                       AND l.processing_status = 'PROCESSED') THEN 'processed'
                ELSE 'failed' END AS state
    FROM names n LEFT JOIN staged s ON s.file_name = n.file_name
)
SELECT state, count(*) AS files, CAST(sum(size) AS BIGINT) AS staged_bytes
FROM states GROUP BY state
