-- Newest factsheet row per id as display text.
SELECT id, company_name,
       CASE WHEN loan_request IS NOT NULL THEN 'Rp ' || format('{:,}', CAST(loan_request AS HUGEINT)) END
           AS loan_request_text,
       replace(summary, '\n', chr(10)) AS summary_text,
       replace(result, '\n', chr(10)) AS result_text,
       score, classify_borrower
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY refreshed_at DESC) AS rn FROM factsheet_replies
)
WHERE rn = 1
