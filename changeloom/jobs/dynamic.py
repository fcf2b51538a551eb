"""Schema-agnostic jobs that group, merge and nest raw records, preserving their sub-records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeloom.functions.topics import is_internal
from changeloom.model import KEY, TOPIC, VALUE
from changeloom.operators.records import (
    decode_lists,
    decode_records,
    select_latest_and_invalid,
)
from changeloom.operators.tables import drop_tombstones
from changeloom.plans import dynamic
from changeloom.plans.dynamic import FieldMergeSpec, RecordSelection
from changeloom.plans.tenants import decoded_sources, readable_documents
from changeloom.sinks.destination import BatchRun
from changeloom.sources.files import read_encoded_log
from changeloom.streaming.application import StreamConfig, StreamRun
from changeloom.streaming.records import sync_shared_join


def dynamic_lists_of_type(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    selection: RecordSelection = RecordSelection(),
    page_size: int | None = None,
) -> DataFrame:
    """Publish the latest raw records of one type as an encoded list per owner, for downstream jobs.

    The lists contain full envelopes and are partitioned by source topic, then read back and
    returned. Corrupt records are quarantined and records with no owner are rejected.
    """
    decoded = decoded_sources(read_encoded_log(spark, data_dir), [selection.table])
    with BatchRun(spark, destination) as run:
        nesting = dynamic.lists_of_type(
            run.quarantine(select_latest_and_invalid(decoded)), selection
        )
        published = drop_tombstones(run.publish_nesting("lists", nesting, page_size))
    return dynamic.with_decoded_members(published).withColumnRenamed(
        KEY, selection.owner_column
    )


def fold_dynamic_fields(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    spec: FieldMergeSpec = FieldMergeSpec(),
) -> DataFrame:
    """Merge raw child records into their raw parent as columns, preserving type tags.

    By default, each person gets one start date column per team role. Merged records are written as
    envelopes with the parent's sub-records. Corrupt records are quarantined, and child records
    missing an owner or a name are rejected.
    """
    decoded = decoded_sources(
        read_encoded_log(spark, data_dir), [spec.parents, spec.children]
    )
    with BatchRun(spark, destination) as run:
        nesting = dynamic.merge_child_records(
            run.quarantine(select_latest_and_invalid(decoded)), spec
        )
        return drop_tombstones(run.publish_nesting("records", nesting)).drop(VALUE)


def tenant_membership_documents(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Publish one JSON document per person with nested memberships, each containing its team.

    Sub-records are preserved. The output is partitioned by tenant and deployment and includes
    tombstones for deleted persons. Corrupt records are quarantined, and memberships with no person
    are rejected.
    """
    records = read_encoded_log(spark, data_dir).filter(
        dynamic.is_membership_source(col(TOPIC))
    )
    with BatchRun(spark, destination) as run:
        latest = run.quarantine(
            select_latest_and_invalid(decode_records(records), last_writes=True)
        )
        nesting = dynamic.membership_documents(latest)
        published = run.publish_nesting("documents", nesting, page_size)
    return readable_documents(published)


def team_documents_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally update each team's JSON document, nesting the lists published by upstream jobs.

    The lists are shared across tenants. An emptied list is an empty array, and a list that was
    never published is omitted. Corrupt records and lists are quarantined without stopping the job.
    """
    with StreamRun(spark, destination, application) as run:
        (records, lists), topic = run.logs(
            data_dir, "topic_records", "list_records"
        ), col(TOPIC)
        teams = decode_records(records.filter(is_internal(topic, dynamic.TEAMS)))
        lists = decode_lists(lists.filter(topic.isin(*dynamic.TEAM_LISTS.values())))
        sources = (teams, dynamic.team_row()), (lists, dynamic.team_list_row())
        output = sync_shared_join(
            run, "documents", *sources, dynamic.team_document_columns()
        )
    return readable_documents(output.read())
