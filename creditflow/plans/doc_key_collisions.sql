-- Eight-character hash prefixes shared by different statements.
SELECT left(file_hash, 8) AS doc_key, count(DISTINCT file_hash) AS distinct_hashes, count(*) AS applications,
       count(DISTINCT company_name) AS companies
FROM loan_applications
WHERE file_hash IS NOT NULL
GROUP BY left(file_hash, 8)
HAVING count(DISTINCT file_hash) >= 2
