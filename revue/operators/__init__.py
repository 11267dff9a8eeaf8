"""DataFrame-level operators: filters, deduplication, joins and data checks."""
