SELECT
    regexp_extract(path, '^(.*)_\d{8}_\d{8}\.csv$', 1) AS ticker,
    try_strptime(fields[1], '%Y-%m-%d')::DATE AS date,
    try_cast(fields[2] AS DOUBLE) AS open,
    try_cast(fields[3] AS DOUBLE) AS high,
    try_cast(fields[4] AS DOUBLE) AS low,
    try_cast(fields[5] AS DOUBLE) AS close,
    CASE WHEN regexp_full_match(fields[6], '[+-]?\d+') THEN try_cast(fields[6] AS BIGINT) END AS volume,
    path AS _source_file
FROM price_file_fields
WHERE kind = 'window'
