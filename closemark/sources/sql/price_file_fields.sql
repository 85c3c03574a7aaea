-- The fields of every data line of the waiting price files and of the bulk download.
WITH files AS (
    SELECT 'window' AS kind, file_name AS path, content FROM price_files
    UNION ALL
    SELECT 'bulk', file_path, content FROM bulk_files WHERE ends_with(file_path, '.txt')
),
lines AS (
    SELECT kind, path, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT kind, path, regexp_split_to_array(content, '\r?\n') AS parts FROM files)
    WHERE NOT regexp_matches(path, '(^|/)[_.]')
)
SELECT
    kind,
    path,
    [nullif(trim(field, '"'), '') FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
FROM lines
WHERE regexp_matches(line, '\S')
QUALIFY row_number() OVER (PARTITION BY kind, path ORDER BY line_no) > 1
