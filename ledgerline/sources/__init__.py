"""Sources and sinks: message topics (Kafka, or folders of Kafka-shaped
records), warehouse tables (JDBC, catalog or Parquet) and line archives."""
