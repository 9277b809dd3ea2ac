"""End-to-end jobs: the warehouse load and backfill, the day-partitioned analytical store, model
views and tests, and the daily snapshot job."""
