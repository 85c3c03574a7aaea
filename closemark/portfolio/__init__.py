"""Book analytics: P&L attribution, position history, realised gains, exposure and risk."""
