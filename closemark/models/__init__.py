"""Models fitted on trades and prices: tolerance bands, anomalies, correction risk, volume and volatility."""
