"""Change log sources: Parquet directories and Kafka topics."""
