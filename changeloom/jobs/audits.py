"""Audit jobs that find rows missing from, or incorrectly included in, the documents."""

from pyspark.sql import DataFrame, SparkSession

from changeloom.model import KEY
from changeloom.plans import audits
from changeloom.plans.audits import LOG_NAME
from changeloom.sinks.destination import Destination
from changeloom.sources.files import read_log, read_logs
from changeloom.sources.schemas import DOCUMENT_SOURCES


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report links and addresses that appear in no person document, with the reason for each."""
    return audits.find_broken_references(*read_logs(spark, data_dir, *DOCUMENT_SOURCES))


def deleted_but_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deleted links and addresses that still appear in the person documents.

    Running the document job with ``apply_deletes`` would remove these pairs.
    """
    return audits.find_listed_deleted_pairs(
        *read_logs(spark, data_dir, *DOCUMENT_SOURCES)
    )


def commit_hidden_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows dropped only because the latest record for their key is a transaction marker."""
    logs = {name: read_log(spark, data_dir, name) for name in DOCUMENT_SOURCES}
    return audits.find_writes_superseded_by_markers(logs)


def cascade_person_deletes(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Find the orphaned child rows of deleted persons and write tombstones for them.

    ``tombstones`` is partitioned by child log, and its files can be appended to those logs as is.
    """
    child_logs = {
        name: read_log(spark, data_dir, name) for name in audits.PERSON_REFERENCES
    }
    orphan_rows = audits.find_orphaned_children(
        read_log(spark, data_dir, "person_log"), child_logs
    )
    sink = Destination(spark, destination)
    published = sink.publish("orphans", orphan_rows)
    sink.publish(
        "tombstones", audits.build_orphan_tombstones(published, child_logs), [LOG_NAME]
    )
    return published.select(LOG_NAME, KEY, "person_key")
