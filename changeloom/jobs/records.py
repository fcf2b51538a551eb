"""Jobs that decode, encode and flatten self-describing records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeloom.model import KEY, POSITION, TOPIC, VALUE
from changeloom.operators.records import (
    decode_records,
    decode_typed,
    encode_typed,
    select_latest_and_invalid,
)
from changeloom.operators.tables import deduplicate_records
from changeloom.plans import topics
from changeloom.sinks.destination import BatchRun, Destination
from changeloom.sources.files import read_log, read_encoded_log
from changeloom.sources.schemas import PERSON


def decode_record_columns(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write one row per column of each raw record, with its name, type tag and value as text.

    Corrupt records are quarantined in the same pass and produce no partial output.
    """
    columns = topics.explode_record_columns(
        read_log(spark, data_dir, "topic_records")
    ).drop("logged_at")
    return Destination(spark, destination).publish_sound(
        "columns", columns, without=[VALUE]
    )


def decode_typed_persons(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load the raw person topics into one typed change log and quarantine corrupt records.

    Values that do not match their declared type become null, and their columns are listed in
    ``bad_columns``. Columns that are not in the schema are listed in ``extra_columns``.
    """
    persons = topics.typed_persons(read_log(spark, data_dir, "topic_records"))
    log = Destination(spark, destination).publish_sound(
        "person_log", persons, without=[VALUE]
    )
    diagnostic_columns = ("bad_columns", "extra_columns")
    return log.select(
        TOPIC,
        *POSITION,
        KEY,
        "tombstone",
        "op",
        *topics.PERSON_PARSERS,
        *diagnostic_columns
    )


def encode_change_records(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the person log as keyed envelopes and return them with their round-tripped values."""
    encoded = encode_typed(deduplicate_records(read_log(spark, data_dir, "person_log")))
    published = Destination(spark, destination).publish("person_records", encoded)
    header_columns = ("column_types", "op", "changed_at", "primary_keys")
    data_columns = ("name", "birth_date", "balance_cents", "height_m", "remarks")
    return decode_typed(published, PERSON).select(
        *POSITION, KEY, VALUE, *header_columns, *data_columns
    )


def flatten_records_to_json(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the live records of every topic as plain, pretty-printed JSON documents.

    Sub-records stay nested to any depth and null columns are omitted. Corrupt records are
    quarantined.
    """
    with BatchRun(spark, destination) as run:
        latest = run.quarantine(
            select_latest_and_invalid(decode_records(read_encoded_log(spark, data_dir)))
        )
        documents = run.publish("documents", topics.flat_documents(latest))
    return documents.withColumn("document", col(VALUE).cast("string")).drop(VALUE)


def unnest_sub_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode nested records into one row per sub-record at any depth, with its path."""
    return topics.explode_sub_records(read_encoded_log(spark, data_dir))
