"""Tests for topic name resolution and topic-to-topic jobs, using a fake Kafka cluster."""

import json

import pytest
from pyspark import cloudpickle

from changeloom.functions.topics import internal_topic, replication_topic
from changeloom.jobs import kafka
from changeloom.plans.tenants import SourceNames
from changeloom.sources.deployment import Deployment
from changeloom.sources.files import TopicFiles, log_path
from changeloom.sources.kafka import KafkaCluster
from changeloom.streaming.application import StreamConfig, StreamRun
from tests.support import replay, stand_in_kafka
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows
from tests.support.logs import envelope
from tests.support.stand_in_kafka import (
    FakeKafkaCluster,
    StandInKafka,
    consume,
    produce,
)


@pytest.fixture
def cluster(spark, tmp_path):
    cloudpickle.register_pickle_by_value(stand_in_kafka)
    spark.dataSource.register(StandInKafka)
    return FakeKafkaCluster(brokers=str(tmp_path))


def sent(topic, key, value):
    return {"topic": topic, "key": key, "value": json.dumps(value).encode()}


def test_topic_names():
    assert (
        internal_topic("acme", "develop", "league-TEAM") == "acme-develop-league-TEAM"
    )
    assert (
        replication_topic("acme", "develop", "PERSON")
        == "REPLICATION-acme-develop-PERSON"
    )
    with pytest.raises(ValueError, match="hyphens"):
        internal_topic("ac-me", "develop", "PERSON")


def test_client_settings_map_to_connector_options():
    options = KafkaCluster("host:9092", {"security.protocol": "SSL"}).options()
    assert options == {
        "kafka.bootstrap.servers": "host:9092",
        "kafka.security.protocol": "SSL",
    }


@pytest.mark.parametrize(
    "kind, name, topic",
    [
        ("replication", "PERSON", "REPLICATION-acme-develop-PERSON"),
        ("internal", "TEAMVIEW", "acme-develop-TEAMVIEW"),
    ],
)
def test_deployment_reads_its_own_topics(
    spark, odd_logs, odd_dir, out, kind, name, topic
):
    def extract_headers(rows):
        return [
            {column: row[column] for column in ("record_key", "log_offset", "op")}
            for row in rows
        ]

    records = replay.decoded(
        row for row in odd_logs["topic_records"] if row["topic"] == topic
    )
    keyed_records = [row for row in records if row["record_key"] is not None]
    events = [
        row for row in keyed_records if not row["tombstone"] and row["op"] != "COMMIT"
    ]

    topics = TopicFiles(log_path(odd_dir, "topic_records"))
    deployment = Deployment(spark, topics, "acme", "develop")
    table_df, stream_df = (
        getattr(deployment, f"{kind}_{mode}")(name) for mode in ("table", "stream")
    )
    with StreamRun(spark, out, StreamConfig()) as run:
        read_output = run.append("events", stream_df)
    assert_same_rows(
        collect_rows(table_df), extract_headers(replay.table(records).values())
    )
    assert_same_rows(collect_rows(read_output()), extract_headers(events))


def test_deployment_reads_a_table_from_a_cluster(spark, cluster):
    topic = "acme-develop-TEAMVIEW"
    changes = [("a", "INSERT"), ("b", "INSERT"), ("a", "UPDATE"), ("b", "DELETE")]
    produce(cluster.brokers, [sent(topic, key, envelope(op)) for key, op in changes])
    table_df = Deployment(spark, cluster, "acme", "develop").internal_table("TEAMVIEW")
    assert collect_by_key(table_df, "op") == {"a": "UPDATE"}


def test_builds_documents_from_generated_topics_and_emits_tombstone_on_delete(
    spark, cluster, out
):
    topics = SourceNames("TESTPERSON", "TESTPERSONADDRESS", "TESTADDRESS")
    kafka.kafka_generate_change_logs(spark, cluster, persons=12)
    kafka.kafka_person_documents(spark, cluster, topics, "TESTJOINED", out)
    documents = consume(cluster.brokers, "TESTJOINED")
    address_counts = {
        row["key"]: len(json.loads(row["value"]).get("addresses", []))
        for row in documents
    }
    assert address_counts == {
        "PERSON0": 10,
        "PERSON1": 2,
        **{f"PERSON{i}": 0 for i in range(2, 12)},
    }
    assert {row["compression"] for row in documents} == {"lz4"}

    produce(cluster.brokers, [sent("TESTPERSON", "PERSON1", envelope("DELETE"))])
    kafka.kafka_person_documents(spark, cluster, topics, "TESTJOINED", out)
    (last_record,) = consume(cluster.brokers, "TESTJOINED")[12:]
    assert (last_record["key"], last_record["value"]) == ("PERSON1", None)


def test_pages_are_published_with_distinct_keys(spark, cluster, out):
    child_keys = [
        (topic, key) for topic in ("PERSONADDRESS", "ADDRESS") for key in "ABC"
    ]
    records = [
        sent(*topic_key, envelope(personid="P"))
        for topic_key in [("PERSON", "P"), *child_keys]
    ]
    produce(cluster.brokers, records)
    kafka.kafka_person_documents(
        spark, cluster, SourceNames(), "JOINED", out, page_size=2
    )
    assert sorted(row["key"] for row in consume(cluster.brokers, "JOINED")) == [
        "P/1",
        "P/2",
    ]


def test_anonymize_writes_masked_records_to_target_topic(spark, cluster, out):
    produce(
        cluster.brokers,
        [sent("people", "P", envelope(keys=["id"], id="P", name="Ann"))],
    )
    kafka.kafka_anonymize_topics(spark, cluster, {"people": "masked"}, out)
    (masked,) = consume(cluster.brokers, "masked")
    assert (
        json.loads(masked["value"])["Columns"]
        == envelope(id="P", name="xxx")["Columns"]
    )
