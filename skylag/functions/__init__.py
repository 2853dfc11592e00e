"""Column expressions: clocks, calendar, buckets, categories and score transforms."""
