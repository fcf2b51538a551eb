"""Read a single change log as a table or an event feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from changeloom.model import ACTION, KEY, POSITION, change_action, payload_columns
from changeloom.operators.joins import table_from_log
from changeloom.operators.tables import (
    change_events,
    live_rows,
    logged_before,
    logged_since,
)
from changeloom.sinks.destination import Destination
from changeloom.sinks.stored import StoredTables
from changeloom.sources.files import read_log
from changeloom.streaming.application import StreamConfig, StreamRun
from changeloom.streaming.tables import sync_table

LAST_WEEK = datetime(2024, 6, 24, tzinfo=UTC)


def live_person_table(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write a snapshot with the current row for each person.

    The latest record is used as is; nulls are never filled from older records.
    """
    log_df = read_log(spark, data_dir, "person_log")
    snapshot_df = live_rows(
        log_df, *POSITION, "op", "changed_at", *payload_columns(log_df)
    )
    return Destination(spark, destination).publish("persons", snapshot_df)


def live_person_table_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Sync the person change stream to a keyed table.

    Each micro-batch publishes at most one change per key, with tombstones for deleted persons.
    """
    with StreamRun(spark, destination, application) as run:
        (log_df,) = run.logs(data_dir, "person_log")
        person_table = table_from_log(
            log_df, "person", [*POSITION, *payload_columns(log_df)]
        )
        target_table = sync_table(run, "persons", person_table)
    return target_table.live()


def address_table_upsert(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    since: datetime = LAST_WEEK,
) -> DataFrame:
    """Upsert records logged at or after ``since`` into the stored address snapshot.

    If the destination has no snapshot, bootstrap it from the older records. Returns every key that
    is live before or after the merge, with its action: insert, update, delete or keep.
    """
    log_df = read_log(spark, data_dir, "address_log")
    address_table = table_from_log(logged_since(log_df, since), "address")
    snapshot = StoredTables(
        [address_table], f"{Destination(spark, destination).path}/addresses"
    )
    if not snapshot.store.exists():
        snapshot.merge(
            table_from_log(logged_before(log_df, since), address_table.name).updates
        )
    snapshot.merge(address_table.updates)

    action = change_action(
        col("before.address").isNotNull(), col("after.address").isNotNull()
    )
    actions_df = snapshot.last_changes().select(KEY, action.alias(ACTION))
    return (
        snapshot.rows()
        .join(actions_df, KEY, "left")
        .filter(address_table.present | col(ACTION).isNotNull())
        .select(KEY, coalesce(ACTION, lit("keep")).alias(ACTION), "address.*")
    )


def change_event_feed(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Append person change events to a directory, including deletes but not markers or tombstones.

    The filter is stateless, so older versions are kept and redelivered rows are not deduplicated.
    """
    with StreamRun(spark, destination, application) as run:
        (log_df,) = run.logs(data_dir, "person_log")
        columns = [*POSITION, KEY, "op", "changed_at", *payload_columns(log_df)]
        read_output = run.append("events", change_events(log_df).select(columns))
    return read_output()
