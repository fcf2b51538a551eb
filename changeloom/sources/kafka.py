"""Read Kafka topics as encoded logs. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from changeloom.model import KEY, TOPIC, VALUE


@dataclass(frozen=True)
class KafkaCluster:
    """Connection settings and readers for a Kafka cluster.

    ``client`` holds Kafka client properties such as ``security.protocol``. Streams read at most
    ``max_records_per_batch`` records per micro-batch and defer the rest to the next one.
    """

    FORMAT: ClassVar[str] = "kafka"

    brokers: str
    client: Mapping[str, str] = field(default_factory=dict)
    max_records_per_batch: int | None = None

    def options(self) -> dict[str, str]:
        """Return the Spark options for connecting to the cluster."""
        settings = {"bootstrap.servers": self.brokers, **self.client}
        return {f"kafka.{name}": value for name, value in settings.items()}

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all records currently in the given topics as a batch."""
        return _to_log_schema(
            spark.read.format(self.FORMAT).options(**self._subscribe(topics)).load()
        )

    def follow(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream the given topics from their earliest offsets."""
        reader = spark.readStream.format(self.FORMAT).options(**self._subscribe(topics))
        if self.max_records_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.max_records_per_batch)
        return _to_log_schema(reader.load())

    def _subscribe(self, topics: Sequence[str]) -> dict[str, str]:
        return {
            **self.options(),
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
        }


def _to_log_schema(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.selectExpr(
        "`offset` AS log_offset",
        "`partition` AS log_partition",
        "`timestamp` AS logged_at",
        f"string(key) AS {KEY}",
        TOPIC,
        f"value AS {VALUE}",
    )
