"""Kafka variants of the person document job, the anonymizer and the data generator.

Streaming jobs commit each batch to the ``destination`` directory before sending it to Kafka, so a
retry sends the same keys and values.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from changeloom.jobs.anonymize import stream_masked_topics
from changeloom.model import KEY, TOPIC
from changeloom.operators.lists import PAGE
from changeloom.operators.nesting import Nesting
from changeloom.operators.records import decode_records
from changeloom.plans import synthetic
from changeloom.plans.tenants import SourceNames, dynamic_documents
from changeloom.sinks.kafka import send
from changeloom.sources.kafka import KafkaCluster
from changeloom.streaming.application import StreamConfig, StreamRun
from changeloom.streaming.records import sync_decoded_nesting


def kafka_person_documents(
    spark: SparkSession,
    cluster: KafkaCluster,
    topics: SourceNames,
    target: str,
    destination: str,
    application: StreamConfig = StreamConfig(),
    page_size: int | None = None,
) -> None:
    """Consume the person, link and address topics and send each changed document to ``target``.

    The topics may hold real, masked or synthetic data. A deleted person is sent as a tombstone.
    Pages are keyed by ``<person>/<page>``.
    """

    def build_documents(decoded: DataFrame) -> Nesting:
        return dynamic_documents(decoded, [col(TOPIC) == topic for topic in topics])

    def send_batch(changes: DataFrame) -> None:
        key = col(KEY) if page_size is None else concat_ws("/", KEY, PAGE)
        messages = changes.withColumns({TOPIC: lit(target), KEY: key})
        send(messages, cluster, application.compression)

    with StreamRun(spark, destination, application) as run:
        decoded = decode_records(cluster.follow(spark, topics))
        sync_decoded_nesting(
            run, target, decoded, build_documents, page_size, send_batch
        )


def kafka_anonymize_topics(
    spark: SparkSession,
    cluster: KafkaCluster,
    targets: Mapping[str, str],
    destination: str,
    application: StreamConfig = StreamConfig(),
) -> None:
    """Consume each source topic in ``targets`` and send the masked records to its target topic."""
    send_batch = partial(send, cluster=cluster, compression=application.compression)
    with StreamRun(spark, destination, application) as run:
        stream_masked_topics(
            run, cluster.follow(spark, list(targets)), targets, send_batch
        )


def kafka_generate_change_logs(
    spark: SparkSession,
    cluster: KafkaCluster,
    persons: int = synthetic.DEFAULT_PERSON_COUNT,
) -> None:
    """Send synthetic logs to TESTPERSON, TESTPERSONADDRESS and TESTADDRESS for load testing."""
    send(synthetic.encode_topics(synthetic.generate_logs(spark, persons)), cluster)
