"""Jobs that analyze the change history of each key."""

from pyspark.sql import DataFrame, SparkSession

from changeloom.model import HEADER_COLUMNS
from changeloom.plans import history
from changeloom.plans.addresses import OWNER
from changeloom.sinks.destination import Destination
from changeloom.sources.files import read_log, read_encoded_log


def effective_address_changes(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Drop no-op changes from the address log to reduce the input to downstream joins.

    Replaying the filtered log yields the same live rows as replaying the full log.
    """
    changes = history.drop_noop_changes(read_log(spark, data_dir, "address_log"))
    published = Destination(spark, destination).publish("address_log", changes)
    return published.drop("logged_at", *HEADER_COLUMNS)


def person_version_history(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history with one row per person version and its validity interval.

    No-op writes do not create a version. The open-ended versions make up the live table.
    """
    versions = history.version_history(read_log(spark, data_dir, "person_log"))
    return Destination(spark, destination).publish("person_history", versions)


def column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns changed by each update, with old and new values as text, for any schema."""
    return history.column_changes(read_encoded_log(spark, data_dir))


def list_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the link log into per-owner additions and retractions for incremental aggregation.

    Summing an owner's signs gives its live link count.
    """
    links = read_log(spark, data_dir, "person_address_log")
    return history.retractions(links, OWNER, "address_type")


def link_owner_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every reassignment of an address from one person to another."""
    return history.find_owner_changes(
        read_log(spark, data_dir, "person_address_log"), OWNER
    )


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons with records out of event-time order, where stale rows may replace new ones."""
    return history.late_records(read_log(spark, data_dir, "person_log"))
