"""Jobs that pivot attribute rows into columns of the corresponding person record."""

from pyspark.sql import DataFrame, SparkSession

from changeloom.model import ACTION
from changeloom.operators.tables import drop_tombstones
from changeloom.plans import attributes
from changeloom.sinks.destination import REJECTED, BatchRun, Destination
from changeloom.sources.files import read_logs
from changeloom.streaming.application import StreamConfig, StreamRun
from changeloom.streaming.lists import sync_nesting

_SOURCES = ("person_log", "attribute_log")


def join_single_field(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Add one field to each person, using the name, type and value from its preference record.

    The field name is used verbatim. Preferences with no name are rejected.
    """
    persons, preferences = read_logs(spark, data_dir, "person_log", "preference_log")
    with BatchRun(spark, destination) as run:
        run.report(REJECTED, attributes.find_unnamed_preferences(preferences))
        return run.publish(
            "persons", attributes.with_preference(persons, preferences).rows()
        )


def fold_attributes(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Merge attributes into each person as fields with lowercase names, preserving type tags.

    For duplicate names, the most recently ingested row takes precedence. Rows missing a name or a
    person are rejected.
    """
    nesting = attributes.merge_attributes(*read_logs(spark, data_dir, *_SOURCES))
    with BatchRun(spark, destination) as run:
        return drop_tombstones(run.publish_nesting("persons", nesting))


def fold_attributes_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally merge attributes into persons; deleting one restores the value it overrode."""
    with StreamRun(spark, destination, application) as run:
        nesting = attributes.merge_attributes(*run.logs(data_dir, *_SOURCES))
        output = sync_nesting(run, "persons", nesting)
    return output.live().drop(ACTION)


def pivot_attributes(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write a wide person table with a typed column per known attribute, null on type mismatch."""
    pivoted = attributes.pivoted_attributes(*read_logs(spark, data_dir, *_SOURCES))
    return Destination(spark, destination).publish("persons", pivoted)
