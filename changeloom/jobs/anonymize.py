"""Jobs that create shareable, masked copies of the logs. See ``operators.masking`` for the rules.

Only the position, key and reason of a rejected record are quarantined, so its payload never appears
in any output.
"""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from changeloom.jobs.documents import start_document_stream
from changeloom.model import ACTION, TOPIC
from changeloom.operators import masking
from changeloom.operators.faults import with_error_details
from changeloom.operators.records import select_latest_and_invalid
from changeloom.operators.tables import select_invalid, filter_valid, drop_tombstones
from changeloom.plans import anonymize
from changeloom.plans.documents import DocumentOptions, person_documents
from changeloom.sinks.destination import QUARANTINE, BatchRun, Destination
from changeloom.sinks.tables import KeyedTable
from changeloom.sources.files import log_path, read_log, read_logs, read_encoded_log
from changeloom.sources.schemas import DOCUMENT_SOURCES
from changeloom.streaming.application import StreamConfig, StreamRun
from changeloom.streaming.records import sync_latest
from changeloom.streaming.tables import sync_table

PERSON_TARGET = "ANONPERSON"
ADDRESS_TARGET = "ANONADDRESS"
DOCUMENT_TARGET = "ANONJOINED"

_TARGETS = MappingProxyType({"PERSON": PERSON_TARGET, "ADDRESS": ADDRESS_TARGET})
_DOCUMENT_FORM = DocumentOptions(
    ("name", "email"), ("address_type", "street", "zipcode", "city")
)


def anonymize_persons(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write each person's latest record to ANONPERSON, masking all but its first primary key.

    Tombstones pass through. All other records, including DELETEs, become UPDATEs stamped with the
    run timestamp.
    """
    with BatchRun(spark, destination) as run:
        masked = _mask_log(run, read_log(spark, data_dir, "person_log"), PERSON_TARGET)
    return anonymize.with_primary_key(masked.result())


def anonymize_addresses_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally update ANONADDRESS, a masked address table, from the address change stream."""
    with StreamRun(spark, destination, application) as run:
        validated = masking.screen(*run.logs(data_dir, "address_log"))
        run.append(QUARANTINE, select_invalid(validated))
        target = sync_table(run, ADDRESS_TARGET, anonymize.masked_stream(validated))
    return anonymize.with_primary_key(target.live()).drop("changed_at")


def anonymized_person_documents(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Mask persons and addresses, then publish the resulting person documents to ANONJOINED.

    Links are left unmasked because masking would break the foreign keys to their owners.
    """
    persons, links, addresses = read_logs(spark, data_dir, *DOCUMENT_SOURCES)
    with BatchRun(spark, destination) as run:
        masked_persons = _mask_log(run, persons, PERSON_TARGET)
        masked_addresses = _mask_log(run, addresses, ADDRESS_TARGET)
        nesting = person_documents(
            masked_persons.result(), links, masked_addresses.result(), _DOCUMENT_FORM
        )
        return drop_tombstones(run.publish_nesting(DOCUMENT_TARGET, nesting, page_size))


def anonymized_person_documents_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
    page_size: int | None = None,
) -> DataFrame:
    """Chain two streaming jobs: the anonymizer writes masked logs and the document job reads them.

    The document job reads only complete batches of ANONPERSON and ANONADDRESS and joins them with
    the unmasked links to update ANONJOINED. Each job has its own checkpoint.
    """
    with StreamRun(spark, destination, application) as run:
        logs = run.logs(data_dir, "person_log", "address_log")
        for validated, target in zip(
            map(masking.screen, logs), (PERSON_TARGET, ADDRESS_TARGET)
        ):
            run.append(f"{QUARANTINE}/{target}", select_invalid(validated))
            run.append(
                target,
                masking.mask_typed(filter_valid(validated), anonymize.run_time()),
            )
        run.catch_up()
        links_path = log_path(data_dir, "person_address_log")
        paths = (
            run.appended_path(PERSON_TARGET),
            links_path,
            run.appended_path(ADDRESS_TARGET),
        )
        output = start_document_stream(
            run, DOCUMENT_TARGET, paths, _DOCUMENT_FORM, page_size
        )
    return output.live().drop(ACTION)


def anonymize_topics(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    targets: Mapping[str, str] = _TARGETS,
) -> DataFrame:
    """Mask the latest raw record per key and write it, re-encoded, to one topic per source.

    ``targets`` maps each source to its target. An entry either uses full topic names or maps a
    replicated table name to an internal one, in which case it covers every tenant and deployment.
    """
    sources = anonymize.validate_sources(read_encoded_log(spark, data_dir), targets)
    with BatchRun(spark, destination) as run:
        latest = run.quarantine(select_latest_and_invalid(sources), evidence=())
        published = run.publish("topics", anonymize.masked_snapshot(latest), [TOPIC])
    return anonymize.snapshot_summary(published)


def anonymize_topics_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
    targets: Mapping[str, str] = _TARGETS,
) -> DataFrame:
    """Run the streaming equivalent of ``anonymize_topics`` and return the latest masked records.

    The result has one row per source topic and key. Stale or redelivered records produce no output.
    """
    with StreamRun(spark, destination, application) as run:
        output = stream_masked_topics(
            run, *run.logs(data_dir, "topic_records"), targets
        )
    return anonymize.snapshot_summary(output.read())


def unmasked_columns(
    spark: SparkSession, data_dir: str, targets: Mapping[str, str] = _TARGETS
) -> DataFrame:
    """Report the columns that ``anonymize_topics`` leaves unmasked, for review before sharing.

    Each record retains its first primary key, which may be PII such as an email address.
    ``beyond_key`` counts the unmasked values that reveal more than the record key does.
    """
    sources = anonymize.validate_sources(read_encoded_log(spark, data_dir), targets)
    return anonymize.profile_unmasked_columns(sources)


def anonymize_history_keep_keys(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    also_keep: Sequence[str] = ("personid",),
) -> DataFrame:
    """Write a masked copy of all replicated topics that yields the same live keys on replay.

    Each record's position, key, header, primary keys and ``also_keep`` columns are preserved.
    """
    masked = anonymize.masked_history(
        read_log(spark, data_dir, "topic_records"), also_keep
    )
    published = Destination(spark, destination).publish_sound(
        "topics", masked, [TOPIC], evidence=()
    )
    return anonymize.history_summary(published, also_keep)


def stream_masked_topics(
    run: StreamRun,
    records: DataFrame,
    targets: Mapping[str, str],
    on_batch: Callable[[DataFrame], None] | None = None,
) -> KeyedTable:
    """Incrementally update the masked topics, calling ``on_batch`` with each batch's new records.

    Records are masked first so that the streaming state contains no PII.
    """
    validated = with_error_details(
        anonymize.validate_sources(records, targets), evidence=()
    )
    masked = anonymize.masked_snapshot(validated)
    return sync_latest(run, "topics", masked, anonymize.SOURCE, on_batch)


def _mask_log(run: BatchRun, log: DataFrame, target: str) -> Future[DataFrame]:
    validated = masking.screen(log)
    run.report(f"{QUARANTINE}/{target}", select_invalid(validated).distinct())
    return run.report(target, anonymize.masked_table(validated))
