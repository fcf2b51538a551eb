"""Output sinks: atomically updated Parquet directories and Kafka topics."""
