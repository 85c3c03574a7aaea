"""Additional data quality tools: stricter validation rules, monitoring, load previews and fault injection."""
