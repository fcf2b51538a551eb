"""Jobs that group documents by the object they are attached to."""

from pyspark.sql import DataFrame, SparkSession

from changeloom.operators.tables import drop_tombstones
from changeloom.plans import attachments
from changeloom.sinks.destination import BatchRun
from changeloom.sources.files import read_log
from changeloom.streaming.application import StreamConfig, StreamRun
from changeloom.streaming.lists import sync_nesting


def documents_of_type(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    object_type: str = "PERSON",
    page_size: int | None = None,
) -> DataFrame:
    """Publish a list of non-empty documents per object of ``object_type``, for downstream jobs.

    The lists are written to an intermediate table as JSON arrays of envelopes, then read back and
    returned. Documents with no parent object are rejected.
    """
    log = read_log(spark, data_dir, "document_log")
    table_name = attachments.list_table_name(object_type)
    nesting = attachments.encoded_attachments(log, object_type)
    with BatchRun(spark, destination) as run:
        published = run.publish_nesting(table_name, nesting, page_size)
    return attachments.decoded_attachments(drop_tombstones(published))


def documents_of_type_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
    object_type: str = "PERSON",
    page_size: int | None = None,
) -> DataFrame:
    """Incrementally update each object's document list.

    Handles edits, cleared content, type changes, owner changes and deletes. An empty list is
    published when an object's last document is removed.
    """
    with StreamRun(spark, destination, application) as run:
        nesting = attachments.encoded_attachments(
            *run.logs(data_dir, "document_log"), object_type
        )
        output = sync_nesting(
            run, attachments.list_table_name(object_type), nesting, page_size
        )
    return attachments.decoded_attachments(output.live())


def document_root_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each document's root owner by traversing its parent documents to any depth.

    ``status`` is ``resolved``, ``broken`` (the chain references a missing document) or ``cycle``.
    """
    return attachments.resolve_root_owners(read_log(spark, data_dir, "document_log"))
