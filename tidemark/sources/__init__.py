"""Sources: Parquet tables, raw text/CSV lines and topic (Kafka) records."""
