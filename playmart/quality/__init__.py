"""Read-only data quality checks and profiling for the feed, its deliveries and the warehouse."""
