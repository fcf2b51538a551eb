"""Batch and streaming variants of the main job, which builds a nested JSON document per person."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changeloom.jobs.tables import LAST_WEEK
from changeloom.model import ACTION
from changeloom.operators.joins import union_updates
from changeloom.operators.reuse import scratch_scope
from changeloom.operators.tables import logged_before, logged_since, drop_tombstones
from changeloom.plans import documents
from changeloom.plans.documents import DocumentOptions
from changeloom.sinks.destination import BatchRun, Destination
from changeloom.sinks.stored import StoredNesting
from changeloom.sinks.tables import KeyedTable
from changeloom.sources.files import log_path, read_logs, read_source
from changeloom.sources.schemas import DOCUMENT_SOURCES, LOG_SCHEMAS
from changeloom.streaming.application import StreamConfig, StreamRun
from changeloom.streaming.backfill import sync_nesting_with_backfill
from changeloom.streaming.lists import sync_nesting

OUTPUT = "documents"

HANDOVER_TIMESTAMP = datetime(2024, 6, 1, tzinfo=UTC)
MONTH_STARTS = tuple(datetime(2024, month, 1, tzinfo=UTC) for month in range(2, 8))


def publish_person_documents(
    spark: SparkSession,
    persons_path: str,
    links_path: str,
    addresses_path: str,
    destination: str | None = None,
    form: DocumentOptions = DocumentOptions(),
    page_size: int | None = None,
) -> DataFrame:
    """Publish one JSON document per person from the change logs at the given paths.

    Links and addresses are joined on the record key and nested under the person that the link
    references. A previously existing person who is deleted gets a null document. Pairs with no
    owner are rejected and counted. A rerun overwrites the output.
    """
    sources = zip((persons_path, links_path, addresses_path), DOCUMENT_SOURCES)
    logs = (read_source(spark, path, LOG_SCHEMAS[name]) for path, name in sources)
    with BatchRun(spark, destination) as run:
        return run.publish_nesting(
            OUTPUT, documents.person_documents(*logs, form), page_size
        )


def person_documents(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Publish one nested JSON document per person from the logs in ``data_dir``."""
    paths = _source_paths(data_dir)
    return publish_person_documents(spark, *paths, destination, page_size=page_size)


def follow_person_documents(
    spark: SparkSession,
    persons_path: str,
    links_path: str,
    addresses_path: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
    form: DocumentOptions = DocumentOptions(),
    page_size: int | None = None,
) -> DataFrame:
    """Incrementally update the person documents from the change streams at the given paths.

    A document is republished when its person, a link or an address changes, and a tombstone is
    emitted when its person is deleted. Child records may arrive before their person and remain
    after it is deleted. The address list is omitted from the JSON until the first pair arrives,
    and is empty once all pairs have been removed.
    """
    with StreamRun(spark, destination, application) as run:
        output = start_document_stream(
            run, OUTPUT, (persons_path, links_path, addresses_path), form, page_size
        )
    return output.live().drop(ACTION)


def person_documents_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
    page_size: int | None = None,
) -> DataFrame:
    """Incrementally update the person documents from the logs in ``data_dir``."""
    paths = _source_paths(data_dir)
    return follow_person_documents(
        spark, *paths, destination, application, page_size=page_size
    )


def person_documents_backfill_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
    handover: datetime = HANDOVER_TIMESTAMP,
    page_size: int | None = None,
) -> DataFrame:
    """Backfill documents and state in a single batch, then stream subsequent changes.

    The backfill covers records ingested before ``handover`` that are present on the first run.
    The stream processes the rest, including late-arriving files. Deletes apply to all three logs.
    """
    build_nesting = partial(
        documents.person_documents, form=DocumentOptions(apply_deletes=True)
    )
    with StreamRun(spark, destination, application) as run:
        output = sync_nesting_with_backfill(
            run, OUTPUT, build_nesting, data_dir, DOCUMENT_SOURCES, handover, page_size
        )
    return output.live().drop(ACTION, "document")


def person_documents_upsert(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    since: datetime = LAST_WEEK,
    page_size: int | None = None,
) -> DataFrame:
    """Upsert records ingested at or after ``since`` into the stored person documents.

    If the destination has no state, documents and state are first bootstrapped from the older
    records. Only inserted, updated and deleted documents are written and returned.
    """
    logs = read_logs(spark, data_dir, *DOCUMENT_SOURCES)
    incremental = documents.person_documents(
        *(logged_since(log, since) for log in logs)
    )
    sink = Destination(spark, destination)
    store = StoredNesting(incremental, f"{sink.path}/_state", sink, OUTPUT, page_size)
    if not store.has_state():
        historical = documents.person_documents(
            *(logged_before(log, since) for log in logs)
        )
        store.merge(union_updates(*historical.tables))
    store.merge(union_updates(*incremental.tables))
    return documents.change_summary(store.output.last_change())


def person_documents_update_feed(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish a change feed with one version per record that changes a person's document.

    Each version's ``document`` contains the full person and, under ``addresses``, the added or
    updated pair. The list is empty if the last pair was just removed or none remain. A deleted
    person gets a null document. Unchanged pairs are not resent, so the feed scales with the number
    of changes rather than with list size.

    Consumers can reconstruct the full list at any ``step`` from the latest ``address`` per
    ``address_key``, which is null for a removed pair. ``address_count`` is the length of that list,
    or null until the first pair arrives. Pairs can also be added or removed while their person does
    not exist; those steps have no ``version``.
    """
    with scratch_scope(spark):
        feed = documents.document_versions(
            *read_logs(spark, data_dir, *DOCUMENT_SOURCES)
        )
        return Destination(spark, destination).publish("document_versions", feed)


def person_documents_as_of(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    timestamps: Sequence[datetime] = MONTH_STARTS,
    page_size: int | None = None,
) -> DataFrame:
    """Write point-in-time snapshots of each person's address list, one partition per timestamp.

    A snapshot includes only records ingested before its timestamp, so later ones never change it.
    """
    snapshots = documents.snapshots(
        *read_logs(spark, data_dir, *DOCUMENT_SOURCES), timestamps
    )
    with BatchRun(spark, destination) as run:
        rows = drop_tombstones(run.assemble(snapshots, page_size))
        return run.publish("snapshots", rows, snapshots.scope)


def person_document_pages(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    page_size: int = 10,
) -> DataFrame:
    """Publish paginated person documents, for address lists too large for a single record.

    Each page is a document with the person's columns, and concatenating the pages' ``addresses``
    gives the full list. Deleted persons are published as tombstones but not returned.
    """
    return drop_tombstones(person_documents(spark, data_dir, destination, page_size))


def address_list_states(
    spark: SparkSession, data_dir: str, page_size: int | None = None
) -> DataFrame:
    """Classify each person's address list as populated, emptied or never populated.

    An empty list counts as emptied if any version of a link referenced the person and the matching
    address was also written.
    """
    return documents.list_states(
        *read_logs(spark, data_dir, *DOCUMENT_SOURCES), page_size
    )


def start_document_stream(
    run: StreamRun,
    name: str,
    paths: Sequence[str],
    form: DocumentOptions,
    page_size: int | None,
) -> KeyedTable:
    """Start a stream that updates the output ``name`` from the person, link and address logs."""
    logs = (
        run.source(path, log) for path, log in zip(paths, DOCUMENT_SOURCES, strict=True)
    )
    return sync_nesting(run, name, documents.person_documents(*logs, form), page_size)


def _source_paths(data_dir: str) -> list[str]:
    return [log_path(data_dir, name) for name in DOCUMENT_SOURCES]
