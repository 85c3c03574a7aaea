"""Price analytics: bars, trading calendars, returns and comovement."""
