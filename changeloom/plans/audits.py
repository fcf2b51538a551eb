"""Audits for referential integrity and for rows that the delete rules handle incorrectly."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from changeloom.model import (
    COMMIT,
    DELETE,
    KEY,
    POSITION,
    has_op,
    is_event,
    is_upsert,
    position,
)
from changeloom.operators.joins import (
    inner_join,
    join_tables,
    table_from_log,
    union_all,
)
from changeloom.operators.lookups import salted_join
from changeloom.operators.ordered import (
    count_before,
    chunk_by_offset,
    with_window_columns,
)
from changeloom.operators.tables import drop_null_keys, latest_records, live_rows
from changeloom.plans.addresses import OWNER

LOG_NAME = "log_name"

# SQL expression for the person foreign key in each child log.
PERSON_REFERENCES = {
    "person_address_log": "personid",
    "attribute_log": "personid",
    "preference_log": KEY,
    "document_log": "if(objecttype = 'PERSON', objectid, null)",
}


def find_broken_references(
    persons: DataFrame, links: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return one row per violation that excludes a live link or address from person documents."""
    link = table_from_log(links, "link", [OWNER])
    address = table_from_log(addresses, "address", [])
    joined = join_tables(link, address).select(
        KEY,
        link[OWNER],
        link.present.alias("has_link"),
        address.present.alias("has_address"),
    )
    live_owners = _live_owners(persons).withColumn("has_person", lit(True))
    has_link = col("has_link")
    has_address = col("has_address")
    owner = col(OWNER)
    problems = array(
        when(has_link & ~has_address, "link_without_address"),
        when(has_address & ~has_link, "address_without_link"),
        when(has_link & owner.isNull(), "null_personid"),
        when(owner.isNotNull() & col("has_person").isNull(), "link_without_person"),
    )
    return (
        salted_join(joined, live_owners, [OWNER], [KEY], "left")
        .select(explode(problems).alias("problem"), KEY, OWNER)
        .filter(col("problem").isNotNull())
    )


def find_listed_deleted_pairs(
    persons: DataFrame, links: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return pairs in a live person's document whose latest link or address event is a DELETE."""
    link = table_from_log(
        links, "link", [OWNER, has_op(DELETE).alias("link_deleted")], is_event()
    )
    address_columns = [has_op(DELETE).alias("address_deleted"), "street", "city"]
    pairs = inner_join(
        link, table_from_log(addresses, "address", address_columns, is_event())
    ).rows()
    stale_pairs = pairs.filter("link_deleted or address_deleted")
    return salted_join(stale_pairs, _live_owners(persons), [OWNER], [KEY]).select(
        pairs.columns
    )


def find_writes_superseded_by_markers(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return upserts followed only by transaction markers, with the marker count."""
    keys = [KEY, LOG_NAME]
    records = drop_null_keys(_union_logs(logs))
    upsert = when(is_upsert(), struct(position().alias("position"), "changed_at"))
    latest_upserts = (
        records.filter(~has_op(COMMIT))
        .groupBy(keys)
        .agg(max_by(upsert, position()).alias("write"))
        .filter(col("write").isNotNull())
    )
    markers = records.filter(has_op(COMMIT)).select(*keys, *POSITION).distinct()
    return (
        salted_join(markers, latest_upserts, keys, POSITION)
        .filter(position() > col("write.position"))
        .select(*keys, "write.position.*", "write.changed_at")
        .groupBy(LOG_NAME, KEY, *POSITION, "changed_at")
        .agg(count("*").alias("marker_count"))
    )


def find_orphaned_children(
    persons: DataFrame, child_logs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return live child rows, with positions, whose person's latest record is a DELETE or tombstone."""
    is_deleted = (col("tombstone") | has_op(DELETE)).alias("gone")
    deleted_persons = latest_records(persons.select(KEY, *POSITION, is_deleted)).filter(
        "gone"
    )
    child_rows = union_all(
        [
            live_rows(
                log, *POSITION, expr(PERSON_REFERENCES[name]).alias("person_key")
            ).withColumn(LOG_NAME, lit(name))
            for name, log in child_logs.items()
        ]
    )
    person_keys = deleted_persons.select(col(KEY).alias("person_key"))
    return salted_join(child_rows, person_keys, ["person_key"], [KEY])


def build_orphan_tombstones(
    orphans: DataFrame, child_logs: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one tombstone per orphan, at the next available offsets in its key's log partition."""
    partition_keys = [LOG_NAME, "log_partition"]
    end_offsets = (
        _union_logs(child_logs)
        .groupBy(partition_keys)
        .agg(F.max("log_offset").alias("end_offset"))
    )
    ranked = with_window_columns(
        chunk_by_offset(orphans, partition_keys), partition_keys, earlier=count_before()
    )
    # There is only one row per log partition, so the end offsets are small enough to broadcast.
    return ranked.join(broadcast(end_offsets), partition_keys).select(
        *partition_keys,
        (col("end_offset") + col("earlier") + 1).alias("log_offset"),
        current_timestamp().alias("logged_at"),
        KEY,
        lit(True).alias("tombstone"),
    )


def _union_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union all logs without their payload columns, tagging each record with its log name."""
    common_columns = [KEY, *POSITION, "tombstone", "op", "changed_at"]
    tagged_logs = [
        log.select(lit(name).alias(LOG_NAME), *common_columns)
        for name, log in logs.items()
    ]
    return union_all(tagged_logs)


def _live_owners(persons: DataFrame) -> DataFrame:
    return live_rows(persons).withColumnRenamed(KEY, OWNER)
