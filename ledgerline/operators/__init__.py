"""DataFrame operators shared by the jobs: filters, joins, windows, aggregates."""
