"""DataFrame-to-DataFrame operators: conforming, loading, joins, marts and reports."""
