SELECT
    file_name,
    CASE WHEN file_name[1] IN ('_', '.') THEN 'hidden'
        WHEN NOT regexp_full_match(file_name, '.+_\d{8}_\d{8}\.csv') THEN 'misnamed'
        WHEN NOT regexp_matches(content, '\S') THEN 'empty_body'
        WHEN regexp_extract(content, '\S[^\r\n]*') NOT ILIKE '%date%' THEN 'not_csv'
        ELSE 'ok' END AS verdict,
    count(_source_file) AS data_rows,
    data_rows - count(date) FILTER (close IS NOT NULL) AS incomplete_rows,
    count(*) FILTER (
        ticker <> '' AND strftime(date, '%Y%m%d') NOT BETWEEN file_name[-21:-14] AND file_name[-12:-5]
    ) AS rows_outside_window,
    (
        SELECT count(*) FROM bronze_prices_load loaded
        WHERE loaded._source_file = file_name AND _ingested_at = TIMESTAMPTZ '2026-01-10 07:00:00+00'
    ) AS stored_rows
FROM price_files
LEFT JOIN price_files_parse ON _source_file = file_name
GROUP BY file_name, content
