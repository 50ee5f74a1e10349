-- Company and statement pairs submitted more than once.
SELECT company_name, file_hash, count(*) AS applications, min(id) AS first_id, max(id) AS last_id,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM loan_applications
WHERE file_hash IS NOT NULL
GROUP BY company_name, file_hash
HAVING count(*) >= 2
