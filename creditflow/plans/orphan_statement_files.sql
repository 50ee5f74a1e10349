-- Staged files whose content hash no application carries.
SELECT regexp_replace(name, '^[^/]+/(.+)$', '\1', 's') AS file_name, size, last_modified
FROM statement_files f
WHERE NOT EXISTS (SELECT 1 FROM loan_applications a WHERE a.file_hash = sha256(f.content))
