"""Daily price downloads: ticker lists, date windows, throttled requests and response validation."""
