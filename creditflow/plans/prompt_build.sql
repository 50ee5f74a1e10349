-- Summary and analysis prompts of every matched application with the default instructions.
WITH joined AS (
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
)
SELECT id,
       ('Read the financial statement below.  In at most five sentences, report its main figures and trends, then state on its own line whether they support granting credit.' || chr(10) || '') || extracted_layout AS summary_prompt,
       ('Score this company''s financial statement.  In each measure the first condition met gives its points.'
        || chr(10) || 'profitability: weight 25%, at most 50 points'
        || chr(10) || '- net income / revenue: >= 0.15: 30, >= 0.10: 25, >= 0.05: 20, >= 0.02: 15, >= 0: 10'
        || chr(10) || '- net income / total assets: >= 0.15: 20, >= 0.10: 16, >= 0.05: 12, >= 0.02: 8, >= 0: 4'
        || chr(10) || 'liquidity: weight 20%, at most 40 points'
        || chr(10) || '- current assets / current liabilities: >= 2.0: 40, >= 1.5: 32, >= 1.2: 24, >= 1.0: 16, >= 0.8: 8'
        || chr(10) || 'solvency: weight 20%, at most 60 points'
        || chr(10) || '- total liabilities / equity: <= 0.5: 40, <= 1.0: 32, <= 1.5: 24, <= 2.0: 16, <= 3.0: 8'
        || chr(10) || '- total liabilities / total assets: <= 0.30: 20, <= 0.50: 16, <= 0.60: 12, <= 0.70: 8, <= 0.80: 4'
        || chr(10) || 'cash flow: weight 15%, at most 60 points'
        || chr(10) || '- operating cash flow / current liabilities: >= 0.5: 30, >= 0.3: 24, >= 0.2: 18, >= 0.1: 12, >= 0: 6'
        || chr(10) || '- operating cash flow: > 0: 20'
        || chr(10) || '- operating cash flow / cash obligations: >= 1.0: 10, >= 0.8: 8, >= 0.6: 6, >= 0.4: 4'
        || chr(10) || 'growth: weight 10%, at most 55 points'
        || chr(10) || '- revenue: > 1000000000: 25, >= 500000000: 20, >= 200000000: 15, >= 100000000: 10, any value: 5'
        || chr(10) || '- net income: > 0: 15'
        || chr(10) || '- operating income: > 0: 10'
        || chr(10) || '- gross profit: > 0: 5'
        || chr(10) || 'efficiency: weight 10%, at most 100 points'
        || chr(10) || '- revenue / total assets: >= 1.5: 60, >= 1.2: 48, >= 1.0: 36, >= 0.8: 24, >= 0.5: 12'
        || chr(10) || '- operating expenses / revenue: <= 0.20: 40, <= 0.30: 32, <= 0.40: 24, <= 0.50: 16, <= 0.60: 8'
        || chr(10) || 'The credit score is the sum over areas of weight * points / most points.  Grades and terms:'
        || chr(10) || '- A from 85: interest 8%, loan to value 70%, 36 months'
        || chr(10) || '- B from 70: interest 12%, loan to value 50%, 24 months'
        || chr(10) || '- C from 55: interest 18%, loan to value 30%, 12 months'
        || chr(10) || '- D from 40: interest 24%, loan to value 20%, 6 months'
        || chr(10) || '- F from 0: no loan'
        || chr(10) || 'Give the points of each area with the reason, a line ''Credit Score: N'', the grade and its terms.  Amounts are in IDR.  Statement, employees, products, requested amount and purpose follow:'
        || chr(10) || '')
           || extracted_layout || CAST(num_employees AS VARCHAR) || main_products
           || CAST(loan_amount_numeric AS VARCHAR) || loan_purpose AS analysis_prompt
FROM joined
