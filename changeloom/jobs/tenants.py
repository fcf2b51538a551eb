"""Schema-agnostic jobs that build documents from raw bytes for every tenant and deployment."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeloom.functions.topics import scoped_topic
from changeloom.model import TOPIC, VALUE
from changeloom.operators.records import decode_records, select_latest_and_invalid
from changeloom.plans import tenants
from changeloom.plans.dynamic import is_membership_source
from changeloom.plans.tenants import SourceNames
from changeloom.sinks.destination import BatchRun
from changeloom.sources.files import read_encoded_log
from changeloom.streaming.application import StreamConfig, StreamRun
from changeloom.streaming.records import sync_decoded_nesting

OUTPUT = "documents"


def tenant_person_documents(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    names: SourceNames = SourceNames(),
    page_size: int | None = None,
) -> DataFrame:
    """Decode each tenant's replicated topics and publish nested person documents as JSON bytes.

    Each tenant and deployment gets its own directory, with tombstones for deleted persons. Corrupt
    records are quarantined, and orphaned pairs are routed separately.
    """
    decoded_df = tenants.decoded_sources(read_encoded_log(spark, data_dir), names)
    build_documents = partial(tenants.tenant_documents, names=names)
    with BatchRun(spark, destination) as run:
        published_df = run.publish_decoded_nesting(
            OUTPUT, decoded_df, build_documents, page_size
        )
    return tenants.readable_documents(published_df)


def tenant_person_documents_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
    names: SourceNames = SourceNames(),
    page_size: int | None = None,
) -> DataFrame:
    """Stream the replicated topics of all tenants and keep their person documents up to date.

    New tenants and columns are picked up without a restart. Corrupt records are quarantined
    without failing the stream.
    """
    with StreamRun(spark, destination, application) as run:
        decoded_df = tenants.decoded_sources(
            *run.logs(data_dir, "topic_records"), names
        )
        build_documents = partial(tenants.tenant_documents, names=names)
        output = sync_decoded_nesting(
            run, OUTPUT, decoded_df, build_documents, page_size
        )
    return tenants.readable_documents(output.read())


def merge_dynamic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw link and address records by column, showing which values the link overwrites."""
    return tenants.merged_cells(read_encoded_log(spark, data_dir))


def team_rosters(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Build a nested roster of members and their names for each team.

    Rosters are published to each tenant's internal TEAMROSTER topic as envelopes with sub-records.
    Corrupt records are quarantined.
    """
    records_df = read_encoded_log(spark, data_dir).filter(
        is_membership_source(col(TOPIC))
    )
    with BatchRun(spark, destination) as run:
        latest_df = run.quarantine(
            select_latest_and_invalid(decode_records(records_df))
        )
        rosters_df = tenants.team_rosters(latest_df, page_size)
        routed_df = rosters_df.withColumn(TOPIC, scoped_topic("TEAMROSTER"))
        return run.publish("topics", routed_df, [TOPIC]).drop(TOPIC, VALUE)


def deployment_differences(
    spark: SparkSession,
    data_dir: str,
    first: str = "production",
    second: str = "develop",
) -> DataFrame:
    """Compare each tenant's tables across two deployments at row and column level."""
    return tenants.diff_deployments(read_encoded_log(spark, data_dir), first, second)
