-- Applications created earlier than the latest creation time among smaller ids.
WITH running AS (
    SELECT id, created_at,
           max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max_at
    FROM loan_applications
)
SELECT id, created_at, previous_max_at,
       epoch_us(previous_max_at) / 1000000.0 - epoch_us(created_at) / 1000000.0 AS lag_seconds
FROM running
WHERE created_at < previous_max_at
