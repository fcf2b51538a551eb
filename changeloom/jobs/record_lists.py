"""Jobs that publish, read and compare record lists."""

from pyspark.sql import DataFrame, SparkSession

from changeloom.model import KEY, VALUE
from changeloom.operators.tables import drop_tombstones
from changeloom.plans import record_lists
from changeloom.sinks.destination import BatchRun, Destination
from changeloom.sources.files import read_log, read_encoded_log
from changeloom.sources.schemas import ATTRIBUTE

_LISTS_TABLE = "list_records"


def encode_record_lists(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Publish each person's attribute rows as one encoded list and return the decoded lists.

    Rows with no person are rejected.
    """
    log = read_log(spark, data_dir, "attribute_log")
    nesting = record_lists.encoded_lists(log, "personid", ATTRIBUTE)
    with BatchRun(spark, destination) as run:
        published = drop_tombstones(run.publish_nesting("lists", nesting, page_size))
    fields = [field for field in ATTRIBUTE if field.name != "personid"]
    return record_lists.typed_lists(published, fields).withColumnRenamed(
        KEY, "personid"
    )


def decode_record_lists(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Decode every published team list into typed members.

    A null value decodes to an empty list. If any part is corrupt, the entire list is quarantined.
    """
    members = record_lists.team_members(read_log(spark, data_dir, _LISTS_TABLE))
    return Destination(spark, destination).publish_sound(
        "lists", members, without=[VALUE]
    )


def concat_record_lists(
    spark: SparkSession,
    data_dir: str,
    left: str = "team_players",
    right: str = "team_staff",
) -> DataFrame:
    """Concatenate the latest lists of two topics by key, preserving order and duplicates."""
    return record_lists.concat_lists(
        read_encoded_log(spark, data_dir, _LISTS_TABLE), left, right
    )


def subtract_record_lists(
    spark: SparkSession,
    data_dir: str,
    left: str = "team_players",
    right: str = "team_suspended",
) -> DataFrame:
    """Remove all entries in the latest ``left`` list whose person is in the ``right`` list."""
    return record_lists.subtract_lists(
        read_encoded_log(spark, data_dir, _LISTS_TABLE), left, right
    )


def list_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive versions of each list to find added and removed members."""
    return record_lists.membership_changes(
        read_encoded_log(spark, data_dir, _LISTS_TABLE)
    )
