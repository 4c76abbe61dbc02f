"""Column expressions: text parsing, line formats, calendar buckets and exact modularity terms."""
