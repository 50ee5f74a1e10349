-- Applications joined to the newest successful extraction of the key their hash starts with.
WITH parsed AS (
    SELECT
        NULLIF(regexp_extract(file_name, '[0-9a-f]{8}'), '') AS doc_key,
        file_name, extracted_layout,
        CAST(left(processed_at, 23) AS TIMESTAMP)
            - to_minutes((CASE WHEN substr(processed_at, 25, 1) = '-' THEN -1 ELSE 1 END)
                         * (CAST(substr(processed_at, 26, 2) AS BIGINT) * 60 + CAST(substr(processed_at, 28, 2) AS BIGINT)))
            AS processed_at
    FROM ocr_ledger
    WHERE processing_status = 'PROCESSED'
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY processed_at DESC, file_name DESC) AS rn
        FROM parsed WHERE doc_key IS NOT NULL
    ) WHERE rn = 1
)
SELECT
    CAST(a.id AS VARCHAR) AS id, a.company_name, a.business_name, a.business_type, a.industry,
    a.incorporation_date, a.business_address, a.contact_info AS phone_number, a.num_employees, a.key_customers,
    a.main_products,
    CASE WHEN regexp_full_match(
              regexp_replace(replace(replace(a.loan_amount, 'Rp ', ''), '.', ''), '^\s+|\s+$', '', 'g'),
              '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(replace(replace(a.loan_amount, 'Rp ', ''), '.', ''), '^\s+|\s+$', '', 'g')
                       AS DECIMAL(38, 0))
    END AS loan_amount_numeric,
    a.loan_purpose, a.file_hash, l.file_name, l.extracted_layout, l.processed_at
FROM loan_applications a
JOIN latest l ON left(a.file_hash, 8) = l.doc_key
