-- Final hourly counts of extraction outcomes: every ledger row, by UTC hour of extraction and status.
WITH timed AS (
    SELECT processing_status, content_length,
           CAST(left(processed_at, 23) AS TIMESTAMP)
               - to_minutes((CASE WHEN substr(processed_at, 25, 1) = '-' THEN -1 ELSE 1 END)
                            * (CAST(substr(processed_at, 26, 2) AS BIGINT) * 60
                               + CAST(substr(processed_at, 28, 2) AS BIGINT))) AS processed_at
    FROM ocr_ledger
)
SELECT date_trunc('hour', processed_at) AS hour, processing_status, count(*) AS rows,
       CAST(sum(content_length) AS BIGINT) AS total_chars
FROM timed
GROUP BY 1, 2
