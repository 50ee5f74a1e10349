-- Normalised model labels checked against the label their own parsed score implies.
WITH base AS (SELECT 1)
,
replies AS (
    SELECT r.*,
        TRY_CAST(NULLIF(
            CASE WHEN regexp_matches(lower(r.score), 'credit score')
                 THEN regexp_extract(substr(r.score, strpos(lower(r.score), 'credit score') + 12), '[0-9]+(\.[0-9]+)?', 0)
                 ELSE regexp_extract(r.score, '[0-9]+(\.[0-9]+)?', 0) END, '') AS DECIMAL(5, 2)) AS score_value,
        CASE lower(regexp_replace(
                 CASE WHEN length(trim(r.classify_borrower)) >= 2 AND starts_with(trim(r.classify_borrower), '"')
                           AND ends_with(trim(r.classify_borrower), '"')
                      THEN substr(trim(r.classify_borrower), 2, length(trim(r.classify_borrower)) - 2)
                      ELSE trim(r.classify_borrower) END, '\.$', ''))
             WHEN 'good borrower' THEN 'Good Borrower' WHEN 'bad borrower' THEN 'Bad Borrower' END AS label
    FROM factsheet_replies r
),
checked AS (
    SELECT *,
        CASE WHEN score_value >= 50 THEN 'Good Borrower' WHEN score_value < 50 THEN 'Bad Borrower' END AS expected_label
    FROM replies
)
SELECT id, refreshed_at, label, expected_label, label = expected_label AS agrees FROM checked
