SELECT
    load_date,
    rule_name,
    count(*) AS rows_checked,
    count(*) FILTER (contains(rejection_reason, rule_name)) AS failures,
    count(*) FILTER (rejection_reason = rule_name) AS sole_failures,
    failures / rows_checked AS failure_rate
FROM (
    SELECT load_date, rejection_reason, unnest([
        'null_or_empty_trade_id', 'null_version', 'non_numeric_qty', 'non_numeric_price', 'non_parseable_trade_ts',
        'non_positive_qty', 'non_positive_price', 'invalid_side', 'unknown_symbol'
    ]) AS rule_name
    FROM checked_trades
)
GROUP BY load_date, rule_name
