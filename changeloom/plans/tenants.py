"""Joins and nested outputs over decoded topics, across all tenants and deployments.

No schema is declared, so new source columns pass through unchanged.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from changeloom.functions.arrays import bind, select_fields
from changeloom.functions.cells import (
    CELLS,
    diff_column_names,
    merge_cells,
    value_text,
    to_value_map,
)
from changeloom.functions.encoding import encode_cells
from changeloom.functions.flattening import (
    build_document,
    merge_members,
    record_members,
    resolved,
)
from changeloom.functions.json_text import json_array
from changeloom.functions.topics import (
    REPLICATION,
    SCOPE,
    is_internal,
    is_replica_of,
    is_valid_topic_name,
    parse_topic,
)
from changeloom.model import (
    ACTION,
    DELETED,
    KEY,
    TOPIC,
    UPDATE,
    VALUE,
    is_event,
    is_upsert,
)
from changeloom.operators.joins import KeyJoin, LogTable, join_tables, table_from_log
from changeloom.operators.lists import MEMBER, PAGE_COLUMNS, nest_lists
from changeloom.operators.lookups import KeySet, salted_join
from changeloom.operators.nesting import ChildList, Nesting, list_or_empty_if_cleared
from changeloom.operators.records import decode_records
from changeloom.operators.reuse import materialize
from changeloom.operators.tables import filter_valid, drop_tombstones
from changeloom.plans.addresses import OWNER
from changeloom.plans.documents import ADDRESSES
from changeloom.plans.dynamic import TEAM_MEMBERS, TEAMS

_LISTED_FIELDS = ("address_type", "house_number", "city", "modified_by")


class SourceNames(NamedTuple):
    """Names of the three source tables used to build a person document."""

    persons: str = "PERSON"
    links: str = "PERSONADDRESS"
    addresses: str = "ADDRESS"


def dynamic_documents(
    decoded: DataFrame, source_filters: Sequence[Column], scope: Sequence[str] = ()
) -> Nesting:
    """Build a nesting that outputs person documents as JSON bytes.

    Documents include all columns and sub-records of persons and their link/address pairs.
    ``source_filters`` holds the predicates that select person, link and address records, in that
    order. A DELETE only takes effect on persons.
    """
    is_person, is_link, is_address = source_filters
    # Sort the entries so that a different column order does not count as a change.
    entries = sort_array(map_entries(CELLS)).alias("entries")
    person = table_from_log(
        decoded, "person", [entries, "nested"], scope=scope, only=is_person
    )
    link = table_from_log(
        decoded, "link", [CELLS, "nested"], is_event(), scope, is_link
    )
    address = table_from_log(
        decoded, "address", [CELLS, "nested"], is_event(), scope, is_address
    )

    def coalesce_value(name: str) -> Column:
        return coalesce(link[CELLS][name], address[CELLS][name])["value"]

    side_members = transform(
        array(link.name, address.name),
        lambda side: record_members(side[CELLS], side["nested"]),
    )
    pair_columns = {
        KEY: col(KEY),
        **{name: coalesce_value(name) for name in _LISTED_FIELDS},
        "json": build_document(
            bind(side_members, lambda sides: merge_members(sides[0], sides[1]))
        ),
    }
    cells = map_from_entries(person["entries"])
    addresses_json = json_array(list_or_empty_if_cleared(ADDRESSES)["json"])
    document = build_document(
        record_members(cells, person["nested"]), addresses=addresses_json
    )
    columns = {
        "name": value_text(cells, "name"),
        ADDRESSES: select_fields(col(ADDRESSES), [KEY, *_LISTED_FIELDS]),
        VALUE: resolved(document).cast("binary"),
    }
    pairs = ChildList(
        ADDRESSES, KeyJoin([link, address], [], pair_columns), coalesce_value(OWNER)
    )
    return Nesting(person, [pairs], columns)


def tenant_documents(decoded: DataFrame, names: SourceNames = SourceNames()) -> Nesting:
    """Build ``dynamic_documents`` scoped by tenant and deployment."""
    topic = col(TOPIC)
    source_filters = [is_replica_of(topic, name) for name in names]
    return dynamic_documents(
        decoded.withColumns(parse_topic(topic)), source_filters, SCOPE
    )


def decoded_sources(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Decode the records from every tenant's replicas of the given tables."""
    return decode_records(records.filter(is_replica_of(col(TOPIC), *names)))


def readable_documents(published: DataFrame) -> DataFrame:
    """Drop tombstones from published ``dynamic_documents`` and cast their JSON to a string."""
    text = col(VALUE).cast("string")
    return drop_tombstones(published).withColumn("document", text).drop(VALUE, ACTION)


def merged_cells(records: DataFrame, names: SourceNames = SourceNames()) -> DataFrame:
    """Return one row per column of each live link/address pair, with the column's source side."""
    decoded = filter_valid(decode_records(records))
    link = table_from_log(
        _select_replicas(decoded, names.links), "link", [CELLS], scope=SCOPE
    )
    address = table_from_log(
        _select_replicas(decoded, names.addresses), "address", [CELLS], scope=SCOPE
    )
    left = link[CELLS][col("column_name")]
    right = address[CELLS][col("column_name")]
    conflict = (
        left.isNotNull() & right.isNotNull() & ~left["value"].eqNullSafe(right["value"])
    )
    return (
        join_tables(link, address)
        .filter(link.present & address.present)
        .select(
            "*",
            explode(merge_cells(link[CELLS], address[CELLS])).alias(
                "column_name", "cell"
            ),
        )
        .select(
            *SCOPE,
            KEY,
            "column_name",
            when(left.isNotNull(), "link").otherwise("address").alias("origin"),
            col("cell.type").alias("column_type"),
            col("cell.value").alias("value_text"),
            conflict.alias("conflict"),
        )
    )


def diff_deployments(records: DataFrame, first: str, second: str) -> DataFrame:
    """Return the keys whose rows differ between two deployments of a tenant's replicated table.

    Tables that are not replicated in both deployments are filtered out before decoding.
    """
    topic = col(TOPIC)
    table_keys = ["tenant", "name"]
    replicas = (
        records.filter(is_valid_topic_name(topic))
        .withColumns(parse_topic(topic))
        .filter((col("kind") == REPLICATION) & col("deployment").isin(first, second))
    )
    counts = replicas.groupBy(table_keys).agg(
        count_distinct("deployment").alias("sides")
    )
    common_tables = KeySet(materialize(counts.filter("sides = 2").select(table_keys)))
    decoded = filter_valid(
        decode_records(
            common_tables.restrict(replicas, ["log_partition", "log_offset"])
        )
    )

    def build_table(name: str, deployment: str) -> LogTable:
        log = decoded.filter(col("deployment") == deployment)
        return table_from_log(
            log, name, [to_value_map(col(CELLS)).alias("texts")], scope=table_keys
        )

    left = build_table("first", first)
    right = build_table("second", second)
    changed_columns = diff_column_names(left["texts"], right["texts"])
    status = (
        when(left.present & ~right.present, f"only_{first}")
        .when(right.present & ~left.present, f"only_{second}")
        .when(size(changed_columns) > 0, "changed")
    )
    return (
        join_tables(left, right)
        .select(
            *table_keys,
            KEY,
            status.alias("status"),
            changed_columns.alias("changed_columns"),
        )
        .filter(col("status").isNotNull())
    )


def team_rosters(latest: DataFrame, page_size: int | None = None) -> DataFrame:
    """Return each team with its members, both as typed columns and as an encoded envelope.

    Members with no matching person are excluded.
    """
    live = latest.filter(is_upsert())
    cells = col(CELLS)
    header = struct("changed_at", lit(UPDATE).alias("op"), "primary_keys")
    persons = _select_replicas(live, SourceNames().persons).select(
        *SCOPE,
        col(KEY).alias(OWNER),
        map_filter(cells, lambda name, _: name == "name").alias("person"),
    )
    id_columns = (value_text(cells, name).alias(name) for name in ("teamid", OWNER))
    memberships = _select_replicas(live, TEAM_MEMBERS).select(
        *SCOPE, KEY, *id_columns, "changed_at", "primary_keys", CELLS
    )
    member = struct(
        KEY,
        OWNER,
        value_text(cells, "role").alias("role"),
        value_text(col("person"), "name").alias("name"),
        encode_cells(header, merge_cells(col("person"), cells)).alias("envelope"),
    )
    matched = salted_join(
        memberships.dropna(subset="teamid"), persons, [OWNER, *SCOPE], [KEY]
    )
    members = matched.select(*SCOPE, col("teamid").alias(KEY), member.alias(MEMBER))
    teams = live.filter(is_internal(col(TOPIC), TEAMS)).withColumns(
        {**parse_topic(col(TOPIC)), DELETED: lit(False)}
    )
    roster = encode_cells(header, cells, members=col("members.envelope"))
    return nest_lists(teams, {"members": members}, [KEY, *SCOPE], page_size).select(
        *SCOPE,
        KEY,
        *(() if page_size is None else PAGE_COLUMNS),
        value_text(cells, "name").alias("name"),
        select_fields(col("members"), [KEY, OWNER, "role", "name"]).alias("members"),
        roster.cast("binary").alias(VALUE),
    )


def _select_replicas(records: DataFrame, name: str) -> DataFrame:
    return records.filter(is_replica_of(col(TOPIC), name)).withColumns(
        parse_topic(col(TOPIC))
    )
