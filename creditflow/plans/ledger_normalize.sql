-- Distinct ledger rows with UTC extraction and listing times.
SELECT
    file_name, file_url, reference_hash, extracted_layout,
    CAST(left(processed_at, 23) AS TIMESTAMP)
        - to_minutes((CASE WHEN substr(processed_at, 25, 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(substr(processed_at, 26, 2) AS BIGINT) * 60 + CAST(substr(processed_at, 28, 2) AS BIGINT)))
        AS processed_at,
    file_size, last_modified,
    strptime(last_modified, '%a, %d %b %Y %H:%M:%S GMT') AS modified_at,
    content_length, processing_status
FROM (SELECT DISTINCT * FROM ocr_ledger)
