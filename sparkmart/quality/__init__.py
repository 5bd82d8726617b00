"""Read-only profiling, data quality checks and reconciliation for the feed and the warehouse."""
