"""Jobs to decode, validate, inspect and compact raw topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from changeloom.functions.cells import CELLS, drop_null_cells
from changeloom.functions.topics import TOPIC_PARTS, is_valid_topic_name, parse_topic
from changeloom.model import KEY, POSITION, REASON, TOPIC, VALUE, is_upsert
from changeloom.operators.records import (
    decode_records,
    select_latest_and_invalid,
    validate,
)
from changeloom.operators.tables import deduplicate_records
from changeloom.plans import topics
from changeloom.sinks.destination import QUARANTINE, BatchRun, Destination
from changeloom.sources.files import read_log, read_encoded_log
from changeloom.streaming.application import StreamConfig, StreamRun
from changeloom.streaming.records import deduplicate_stream


def compact_topics(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the latest record per key, partitioned by topic, to speed up later replays.

    Records are not decoded, so tombstones, deletes, markers and corrupt payloads are treated like
    any other record.
    """
    compacted_df = topics.compact_log(read_log(spark, data_dir, "topic_records"))
    return Destination(spark, destination).publish("topics", compacted_df, [TOPIC])


def topic_tables(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write a snapshot with all columns of each replicated and internal topic.

    Corrupt records are quarantined, and topics that match neither naming convention are reported
    in ``misnamed_topics``. Returns the live keys by kind, tenant, deployment and name.
    """
    records_df = read_encoded_log(spark, data_dir)
    with BatchRun(spark, destination) as run:
        run.report("misnamed_topics", topics.misnamed_topics(records_df))
        decoded_df = decode_records(records_df.filter(is_valid_topic_name(col(TOPIC))))
        live_df = (
            run.quarantine(select_latest_and_invalid(decoded_df))
            .filter(is_upsert())
            .drop(VALUE, "tombstone")
        )
        snapshots_df = run.publish("tables", live_df, [TOPIC])
    return snapshots_df.withColumns(parse_topic(col(TOPIC))).select(
        *TOPIC_PARTS,
        KEY,
        *POSITION,
        "op",
        size(drop_null_cells(col(CELLS))).alias("column_count")
    )


def topic_event_streams(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Decode the raw feed into events partitioned by kind, tenant, deployment and name.

    Redeliveries are deduplicated no matter how late they arrive, using one bit of state per offset.
    Events are written under ``verdict=event`` and corrupt records under ``verdict=quarantine``.
    """
    with StreamRun(spark, destination, application) as run:
        records_df = topics.classify_events(*run.logs(data_dir, "topic_records"))
        read_output = run.append(
            "records", deduplicate_stream(records_df), ["verdict", *TOPIC_PARTS]
        )
    events_df = read_output().filter("verdict = 'event'")
    return events_df.select(*TOPIC_PARTS, *POSITION, KEY, "op", "changed_at")


def validate_change_records(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write valid and invalid records to separate directories and return the invalid records.

    The reason is the first failed check, in order: corrupt, null_key, no_primary_key,
    null_primary_key, key_mismatch. The last three don't apply to tombstones or transaction markers.
    """
    records_df = read_log(spark, data_dir, "topic_records")
    sink = Destination(spark, destination)
    validated_df = validate(decode_records(deduplicate_records(records_df))).select(
        *records_df.columns, REASON
    )
    sink.publish_sound("records", validated_df)
    return sink.table(QUARANTINE).read()


def topic_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each topic's columns and type tags from its records and report schema drift."""
    return topics.observed_schemas(read_log(spark, data_dir, "topic_records"))


def topic_partition_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the consumed offsets and the resume offset for each topic partition.

    Also counts redeliveries, tombstones, and keys that occur in more than one partition.
    """
    return topics.partition_offset_stats(read_log(spark, data_dir, "topic_records"))
