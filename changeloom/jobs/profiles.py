"""Jobs that build denormalized documents from multiple change logs."""

from pyspark.sql import DataFrame, SparkSession

from changeloom.model import ACTION
from changeloom.operators.tables import drop_tombstones
from changeloom.plans import profiles
from changeloom.sinks.destination import BatchRun, Destination
from changeloom.sources.files import read_logs
from changeloom.sources.schemas import DOCUMENT_SOURCES
from changeloom.streaming.application import StreamConfig, StreamRun
from changeloom.streaming.lists import sync_nesting

_PROFILE_SOURCES = (*DOCUMENT_SOURCES, "geocode_log", "attribute_log", "document_log")


def person_profiles(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Publish one JSON profile per person, with geocoded addresses, documents and attributes.

    Deleted persons get tombstones. Child records with no owner and attributes with no name are
    rejected.
    """
    nesting = profiles.person_profiles(*read_logs(spark, data_dir, *_PROFILE_SOURCES))
    with BatchRun(spark, destination) as run:
        published = run.publish_nesting("profiles", nesting, page_size)
    return drop_tombstones(published).drop("document")


def person_profiles_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
    page_size: int | None = None,
) -> DataFrame:
    """Incrementally update profiles from six streams, republishing one when any part changes."""
    with StreamRun(spark, destination, application) as run:
        nesting = profiles.person_profiles(*run.logs(data_dir, *_PROFILE_SOURCES))
        output = sync_nesting(run, "profiles", nesting, page_size)
    return output.live().drop(ACTION, "document")


def address_documents(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Publish one JSON document per address, with its owner and attached documents."""
    sources = ("address_log", "person_address_log", "person_log", "document_log")
    documents = profiles.address_documents(
        *read_logs(spark, data_dir, *sources), page_size
    )
    return (
        Destination(spark, destination).publish("documents", documents).drop("document")
    )
