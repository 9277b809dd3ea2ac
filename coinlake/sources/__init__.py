"""Sources and sinks: table readers, market page ingestion, lake zones, fetching and JDBC."""
