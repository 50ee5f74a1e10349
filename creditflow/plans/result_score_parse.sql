-- The number right after the first "credit score" in each analysis, past any '*', ':' and spaces.
SELECT id, refreshed_at,
       TRY_CAST(NULLIF(regexp_extract(substr(result, strpos(lower(result), 'credit score') + 12),
                                      '^[*: ]*([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(5, 2)) AS stated_score
FROM factsheet_replies
WHERE strpos(lower(result), 'credit score') > 0
UNION ALL
SELECT id, refreshed_at, CAST(NULL AS DECIMAL(5, 2)) FROM factsheet_replies
WHERE result IS NULL OR strpos(lower(result), 'credit score') = 0
