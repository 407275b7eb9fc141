"""Public holiday cleaning, calendars, aggregations, data quality checks and name canonicalization."""
