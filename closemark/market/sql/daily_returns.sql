SELECT symbol, date, daily_return
FROM price_features
WHERE daily_return IS NOT NULL
