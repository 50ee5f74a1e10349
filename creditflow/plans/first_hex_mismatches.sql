-- Applications whose staged file name gives another short key than their content hash.
WITH named AS (
    SELECT id,
           CASE WHEN starts_with(financial_statement_path, '@loan_docs/')
                THEN substr(financial_statement_path, 12) ELSE financial_statement_path END AS file_name,
           file_hash
    FROM loan_applications
    WHERE financial_statement_path IS NOT NULL AND file_hash IS NOT NULL
)
SELECT id, file_name, NULLIF(regexp_extract(file_name, '[0-9a-f]{8}'), '') AS name_key, left(file_hash, 8) AS hash_key
FROM named
WHERE NULLIF(regexp_extract(file_name, '[0-9a-f]{8}'), '') IS NULL
   OR NULLIF(regexp_extract(file_name, '[0-9a-f]{8}'), '') <> left(file_hash, 8)
