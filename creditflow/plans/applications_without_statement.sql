-- The first reason each unmatched application has no statement attached.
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
),
joined AS (
    SELECT CAST(a.id AS VARCHAR) AS id, a.company_name, l.extracted_layout
    FROM loan_applications a
    JOIN latest l ON left(a.file_hash, 8) = l.doc_key
),
split_lines AS (
    SELECT id, unnest(parts) AS raw_line, unnest(range(1, len(parts) + 1)) AS pos
    FROM (SELECT id, string_split_regex(extracted_layout, '\r\n|\r|\n') AS parts FROM joined)
),
lines AS (
    SELECT id, pos, regexp_replace(raw_line, '^\s+|\s+$', '', 'g') AS line FROM split_lines
),
labelled AS (
    SELECT
        id, pos,
        CASE WHEN regexp_full_match(line, '\|[^|]*\|[^|]*\|')
                 THEN lower(regexp_replace(regexp_extract(line, '^\|([^|]*)\|', 1), '^\s+|\s+$', '', 'g'))
             WHEN strpos(line, ':') > 0
                 THEN lower(regexp_extract(line, '^([^:]*):', 1))
        END AS label,
        CASE WHEN regexp_full_match(line, '\|[^|]*\|[^|]*\|')
                 THEN regexp_extract(line, '^\|[^|]*\|([^|]*)\|$', 1)
             ELSE regexp_extract(line, '^[^:]*:(.*)$', 1)
        END AS amount_text
    FROM lines
),
first_lines AS (
    SELECT id, label, arg_min(amount_text, pos) AS amount_text
    FROM labelled
    WHERE label IN ('revenue', 'gross profit', 'operating expenses', 'operating income', 'net income',
                    'current assets', 'total assets', 'current liabilities', 'total liabilities', 'equity',
                    'operating cash flow', 'cash obligations')
    GROUP BY id, label
),
amounts AS (
    SELECT id, label,
           regexp_replace(replace(replace(amount_text, 'Rp ', ''), '.', ''), '^\s+|\s+$', '', 'g') AS t
    FROM first_lines
),
figures AS (
    SELECT id, label, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS DECIMAL(38, 0)) END AS v
    FROM amounts
),
items AS (
    SELECT
        j.id,
        max(f.v) FILTER (WHERE f.label = 'revenue') AS revenue,
        max(f.v) FILTER (WHERE f.label = 'gross profit') AS gross_profit,
        max(f.v) FILTER (WHERE f.label = 'operating expenses') AS operating_expenses,
        max(f.v) FILTER (WHERE f.label = 'operating income') AS operating_income,
        max(f.v) FILTER (WHERE f.label = 'net income') AS net_income,
        max(f.v) FILTER (WHERE f.label = 'current assets') AS current_assets,
        max(f.v) FILTER (WHERE f.label = 'total assets') AS total_assets,
        max(f.v) FILTER (WHERE f.label = 'current liabilities') AS current_liabilities,
        max(f.v) FILTER (WHERE f.label = 'total liabilities') AS total_liabilities,
        max(f.v) FILTER (WHERE f.label = 'equity') AS equity,
        max(f.v) FILTER (WHERE f.label = 'operating cash flow') AS operating_cash_flow,
        max(f.v) FILTER (WHERE f.label = 'cash obligations') AS cash_obligations
    FROM joined j
    LEFT JOIN figures f ON f.id = j.id
    GROUP BY j.id
)
,
named AS (
    SELECT id, company_name, file_hash,
           CASE WHEN starts_with(financial_statement_path, '@loan_docs/')
                THEN substr(financial_statement_path, 12) ELSE financial_statement_path END AS file_name
    FROM loan_applications
    WHERE CAST(id AS VARCHAR) NOT IN (SELECT id FROM joined)
)
SELECT id, company_name,
       CASE WHEN file_hash IS NULL THEN 'no_file'
            WHEN NULLIF(regexp_extract(file_name, '[0-9a-f]{8}'), '') IS NULL
                 OR NULLIF(regexp_extract(file_name, '[0-9a-f]{8}'), '') <> left(file_hash, 8) THEN 'key_mismatch'
            WHEN NOT EXISTS (SELECT 1 FROM ocr_ledger l WHERE l.file_name = named.file_name) THEN 'not_extracted'
            WHEN NOT EXISTS (SELECT 1 FROM ocr_ledger l WHERE l.file_name = named.file_name
                                                         AND l.processing_status = 'PROCESSED') THEN 'failed'
            ELSE 'other' END AS reason
FROM named
