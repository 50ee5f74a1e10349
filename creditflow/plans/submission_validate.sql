-- First rejection reason of every distinct form post.
WITH posts AS (
    SELECT DISTINCT ON (post_id) * FROM submissions
),
checked AS (
    SELECT post_id,
           CASE WHEN business_type IS NULL OR business_type NOT IN ('CV', 'PT') THEN 'business_type'
                WHEN num_employees IS NULL OR num_employees < 1 THEN 'num_employees'
                WHEN content IS NULL THEN 'no_file'
                WHEN upload_name IS NULL OR NOT ends_with(lower(upload_name), '.pdf') THEN 'not_pdf'
                WHEN octet_length(content) = 0 THEN 'empty_file'
                WHEN left(replace(coalesce(company_name, ''), ' ', '_'), 1) IN ('_', '.')
                     OR coalesce(company_name, '') = '' THEN 'hidden_name'
           END AS reject_reason
    FROM posts
)
SELECT post_id, reject_reason, reject_reason IS NULL AS accepted FROM checked
