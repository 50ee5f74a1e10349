-- The factsheet row each company's lookup shows: highest numeric id, then newest refresh.
SELECT id, company_name, key_customers, main_products, loan_request, loan_purpose, summary, result, score,
       classify_borrower, refreshed_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY company_name
                                 ORDER BY TRY_CAST(id AS DECIMAL(38, 0)) DESC NULLS LAST, refreshed_at DESC) AS rn
    FROM factsheet_replies
    WHERE company_name IS NOT NULL
)
WHERE rn = 1
