-- Every staged file as the extraction job lists it.
SELECT
    regexp_replace(name, '^[^/]+/(.+)$', '\1', 's') AS file_name,
    size, last_modified,
    strptime(last_modified, '%a, %d %b %Y %H:%M:%S GMT') AS modified_at,
    sha256(regexp_replace(name, '^[^/]+/(.+)$', '\1', 's') || CAST(size AS VARCHAR) || last_modified) AS reference_hash,
    size = 0 AS empty,
    regexp_matches(regexp_extract(name, '([^/]*)$', 1), '^[_.]') AS hidden,
    sha256(content) AS content_hash
FROM statement_files
