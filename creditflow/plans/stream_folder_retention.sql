-- Folders of stream tables, the batch their store's newest finished snapshot covers, and whether it replaces them.
WITH covered AS (
    SELECT store, max(batch_id) AS covered_by FROM stream_folders WHERE kind = 'snapshot' AND finished GROUP BY store
)
SELECT path, store, covered_by,
       coalesce(CASE kind WHEN 'batch' THEN batch_id <= covered_by WHEN 'snapshot' THEN batch_id < covered_by END, false)
           AS removable
FROM stream_folders LEFT JOIN covered USING (store)
