"""Write keyed records to Kafka topics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from changeloom.model import KEY, TOPIC, VALUE
from changeloom.sources.kafka import KafkaCluster


def send(records: DataFrame, cluster: KafkaCluster, compression: str = "lz4") -> None:
    """Send each row's key and ``record_value`` to its ``topic``. A null value is a tombstone.

    Ordering is not guaranteed, so each key should appear at most once. A retried task resends its
    rows, which is idempotent for consumers that read the topic as a table.
    """
    options = {
        "kafka.compression.type": compression,
        "kafka.acks": "all",
        **cluster.options(),
    }
    messages = records.select(TOPIC, col(KEY).alias("key"), col(VALUE).alias("value"))
    messages.write.format(cluster.FORMAT).options(**options).mode("append").save()
