-- Newest successful extraction per first run of eight lower-case hex characters in the file name.
WITH parsed AS (
    SELECT
        NULLIF(regexp_extract(file_name, '[0-9a-f]{8}'), '') AS doc_key,
        file_name, file_url, reference_hash, extracted_layout,
        CAST(left(processed_at, 23) AS TIMESTAMP)
            - to_minutes((CASE WHEN substr(processed_at, 25, 1) = '-' THEN -1 ELSE 1 END)
                         * (CAST(substr(processed_at, 26, 2) AS BIGINT) * 60 + CAST(substr(processed_at, 28, 2) AS BIGINT)))
            AS processed_at,
        file_size, last_modified, content_length, processing_status
    FROM ocr_ledger
    WHERE processing_status = 'PROCESSED'
)
SELECT doc_key, file_name, file_url, reference_hash, extracted_layout, processed_at, file_size, last_modified,
       content_length, processing_status
FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY processed_at DESC, file_name DESC) AS rn
    FROM parsed
    WHERE doc_key IS NOT NULL
)
WHERE rn = 1
