-- Each score reply as a number: the first number, or the first after "credit score" when mentioned.
SELECT id, refreshed_at, score AS score_text,
       TRY_CAST(NULLIF(
           CASE WHEN regexp_matches(lower(score), 'credit score')
                THEN regexp_extract(substr(score, strpos(lower(score), 'credit score') + 12), '[0-9]+(\.[0-9]+)?', 0)
                ELSE regexp_extract(score, '[0-9]+(\.[0-9]+)?', 0) END, '') AS DECIMAL(5, 2)) AS score_value
FROM factsheet_replies
