-- Whether each applying company (NULL names as one group) has any factsheet yet.
WITH apps AS (
    SELECT company_name, count(*) AS applications FROM loan_applications GROUP BY company_name
),
ready AS (
    SELECT company_name, max(refreshed_at) AS latest_refresh FROM factsheet_replies
    WHERE company_name IS NOT NULL GROUP BY company_name
)
SELECT a.company_name, a.applications, r.latest_refresh IS NOT NULL AS ready, r.latest_refresh
FROM apps a LEFT JOIN ready r ON r.company_name = a.company_name
