-- Statement hashes used under two or more company names (a NULL name counts as one of them).
SELECT file_hash,
       count(DISTINCT coalesce(company_name, chr(0) || 'null')) AS companies,
       count(*) AS applications,
       list_sort(list(DISTINCT company_name) FILTER (WHERE company_name IS NOT NULL)) AS company_names
FROM loan_applications
WHERE file_hash IS NOT NULL
GROUP BY file_hash
HAVING count(DISTINCT coalesce(company_name, chr(0) || 'null')) >= 2
