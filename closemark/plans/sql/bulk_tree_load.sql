SELECT
    fields[1] AS ticker,
    CASE WHEN length(fields[3]) = 8 THEN try_strptime(fields[3], '%Y%m%d')::DATE END AS date,
    try_cast(fields[5] AS DOUBLE) AS open,
    try_cast(fields[6] AS DOUBLE) AS high,
    try_cast(fields[7] AS DOUBLE) AS low,
    try_cast(fields[8] AS DOUBLE) AS close,
    CASE WHEN regexp_full_match(fields[9], '[+-]?\d+') THEN try_cast(fields[9] AS BIGINT) END AS volume,
    path AS _source_file
FROM price_file_fields
WHERE kind = 'bulk'
