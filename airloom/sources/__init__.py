"""Data sources and sinks: tables, file system folders and Kafka."""
