-- The factsheet row the default company sees: highest numeric id, then newest refresh.
SELECT id, company_name, key_customers, main_products, loan_request, loan_purpose, summary, result, score,
       classify_borrower, refreshed_at
FROM factsheet_replies
WHERE company_name = 'PT Sinar Abadi Nusantara'
ORDER BY TRY_CAST(id AS DECIMAL(38, 0)) DESC NULLS LAST, refreshed_at DESC
LIMIT 1
