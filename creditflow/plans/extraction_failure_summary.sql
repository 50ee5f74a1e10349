-- Distinct failed attempts grouped by error text.
WITH failed AS (
    SELECT DISTINCT * FROM ocr_ledger WHERE processing_status = 'FAILED'
),
timed AS (
    SELECT extracted_layout, file_name,
           CAST(left(processed_at, 23) AS TIMESTAMP)
               - to_minutes((CASE WHEN substr(processed_at, 25, 1) = '-' THEN -1 ELSE 1 END)
                            * (CAST(substr(processed_at, 26, 2) AS BIGINT) * 60
                               + CAST(substr(processed_at, 28, 2) AS BIGINT))) AS processed_at
    FROM failed
)
SELECT extracted_layout AS error,
       count(*) AS attempts,
       count(DISTINCT file_name) AS files,
       min(processed_at) AS first_at,
       max(processed_at) AS last_at,
       count(DISTINCT file_name) FILTER (WHERE file_name NOT IN (
           SELECT file_name FROM ocr_ledger WHERE processing_status = 'PROCESSED')) AS still_unprocessed
FROM timed
GROUP BY extracted_layout
