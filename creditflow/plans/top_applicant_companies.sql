-- The ten companies with most applications and their share of all applications.
WITH counts AS (
    SELECT company_name, count(*) AS applications FROM loan_applications
    WHERE company_name IS NOT NULL GROUP BY company_name
)
SELECT CAST(row_number() OVER (ORDER BY applications DESC, company_name COLLATE "binary" ASC) AS INTEGER) AS rank,
       company_name, applications,
       applications / (SELECT count(*) FROM loan_applications) AS share
FROM counts
ORDER BY applications DESC, company_name COLLATE "binary" ASC
LIMIT 10
