WITH fields AS (
    SELECT *, regexp_extract(line_text, '^[\s\pZ]*(?:"((?:[^"]|"")*)"?)?([^,]*)', ['quoted', 'bare']) AS field
    FROM ticker_lines
),
symbols AS (
    SELECT
        *,
        upper(regexp_replace(replace(field.quoted, '""', '"') || field.bare, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
            AS symbol
    FROM fields
)
SELECT
    fetch_id, symbol, min(line_no) AS first_line, count(*) AS times_listed,
    (row_number() OVER (PARTITION BY fetch_id ORDER BY min(line_no)))::INTEGER AS list_position
FROM symbols
WHERE symbol <> '' AND NOT (line_no = 1 AND symbol = 'TICKER')
GROUP BY fetch_id, symbol
