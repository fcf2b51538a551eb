"""Build lists, merged fields and nested records from decoded topics of any schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, size, sort_array, struct, transform, when

from changeloom.functions.arrays import select_fields
from changeloom.functions.cells import (
    CELLS,
    cells_from_fields,
    sorted_cells,
    value_text,
)
from changeloom.functions.columns import named
from changeloom.functions.decoding import all_sub_records
from changeloom.functions.encoding import encode_cells
from changeloom.functions.flattening import build_document, record_members, resolved
from changeloom.functions.json_text import json_array
from changeloom.functions.topics import SCOPE, is_internal, is_replica_of, parse_topic
from changeloom.model import KEY, REASON, TOPIC, VALUE, is_upsert, position
from changeloom.operators.fields import fields_by_owner, merge_child_fields
from changeloom.operators.joins import KeyJoin, single_table, table_from_log
from changeloom.operators.lookups import salted_join
from changeloom.operators.nesting import ChildList, Nesting, group_children_by
from changeloom.operators.records import decode_lists

# Maps each list nested in a team document to its source topic.
TEAM_LISTS = {
    "players": "team_players",
    "staff": "team_staff",
    "suspended": "team_suspended",
}
PERSONS = "PERSON"
TEAM_MEMBERS = "league-TEAMMEMBER"
TEAMS = "TEAMVIEW"

_RECORD_COLUMNS = ("changed_at", "op", "primary_keys", CELLS, "nested")


@dataclass(frozen=True)
class RecordSelection:
    """Selects records of one type with non-null data from a replicated ``table``, grouped by owner."""

    table: str = "PERSONADDRESS"
    of_type: str = "HOME"
    type_column: str = "address_type"
    data_column: str = "addressid"
    owner_column: str = "personid"


@dataclass(frozen=True)
class FieldMergeSpec:
    """Replicated parent and child tables, and the child's foreign key, field name and value columns."""

    parents: str = PERSONS
    children: str = TEAM_MEMBERS
    owner_column: str = "personid"
    name_column: str = "role"
    value_column: str = "since"


def lists_of_type(decoded: DataFrame, selection: RecordSelection) -> Nesting:
    """Encode the selected live records as one pretty-printed envelope array per topic and owner."""
    cells = col(CELLS)
    is_selected = (
        is_upsert()
        & (value_text(cells, selection.type_column) == selection.of_type)
        & value_text(cells, selection.data_column).isNotNull()
    )
    record = table_from_log(decoded, "record", _RECORD_COLUMNS, is_selected, [TOPIC])
    envelope = encode_cells(col(record.name), record[CELLS], record["nested"], depth=1)
    source = KeyJoin([record], [], {KEY: col(KEY), "envelope": envelope})
    child_list = ChildList(
        "records", source, value_text(record[CELLS], selection.owner_column)
    )
    value = json_array(col("records.envelope"), lit(0)).cast("binary")
    return Nesting(None, [child_list], {VALUE: value})


def with_decoded_members(lists: DataFrame) -> DataFrame:
    """Decode each list and add ``member_count`` and each member's ``op`` and ``cells``."""

    def build_member(element: Column) -> Column:
        cells = sorted_cells(element[CELLS], "type", "value")
        return struct(element["op"].alias("op"), cells.alias(CELLS))

    columns = {
        "member_count": size("elements"),
        "members": transform("elements", build_member),
    }
    return decode_lists(lists).withColumns(columns).drop("elements", REASON)


def merge_child_records(decoded: DataFrame, spec: FieldMergeSpec) -> Nesting:
    """Merge one field per child into each live parent, returning ``fields`` and an envelope.

    Children are deduplicated by lowercased field name, keeping the one with the highest position.
    """
    records = decoded.withColumns(parse_topic(col(TOPIC)))
    topic = col(TOPIC)
    is_parent, is_child = (
        is_replica_of(topic, table) for table in (spec.parents, spec.children)
    )
    parent = table_from_log(
        records, "parent", _RECORD_COLUMNS, scope=SCOPE, only=is_parent
    )
    child_columns = [CELLS, position().alias("at")]
    child = table_from_log(records, "child", child_columns, scope=SCOPE, only=is_child)
    cell_attrs = ("type", "value", "bare")
    child_fields = fields_by_owner(
        "children",
        child,
        owner=value_text(child[CELLS], spec.owner_column),
        name=value_text(child[CELLS], spec.name_column),
        rank=child["at"],
        **{attr: child[CELLS][spec.value_column][attr] for attr in cell_attrs},
    )
    fields = merge_child_fields(
        parent, sorted_cells(parent[CELLS], *cell_attrs), child_fields
    ).columns["fields"]
    envelope = encode_cells(
        col(parent.name), cells_from_fields(fields), parent["nested"]
    )
    columns = {
        "fields": select_fields(fields, ["name", "type", "value"]),
        VALUE: envelope.cast("binary"),
    }
    return Nesting(parent, [child_fields], columns)


def is_membership_source(topic: Column) -> Column:
    """Check whether a topic contains persons, teams or the memberships that link them."""
    return is_internal(topic, TEAMS) | is_replica_of(topic, TEAM_MEMBERS, PERSONS)


def membership_documents(latest_records: DataFrame) -> Nesting:
    """Build person documents from the latest records, nesting each membership and its team."""
    topic, cells = col(TOPIC), col(CELLS)
    records = latest_records.withColumns(parse_topic(topic))
    person = table_from_log(
        records,
        "person",
        _document_columns(),
        scope=SCOPE,
        only=is_replica_of(topic, PERSONS),
    )
    team = table_from_log(
        records, "team", [team_row()], scope=SCOPE, only=is_internal(topic, TEAMS)
    )
    teams = single_table(team).rows().toDF(*SCOPE, "teamid", "team")
    memberships = records.filter(is_replica_of(topic, TEAM_MEMBERS))
    memberships = memberships.withColumn("teamid", value_text(cells, "teamid"))
    memberships = salted_join(memberships, teams, ["teamid", *SCOPE], [KEY], "left")

    output_columns = {
        "teamid": col("teamid"),
        "role": value_text(cells, "role"),
        "team_name": col("team.name"),
        "team_nested_count": col("team.nested_count"),
    }
    nested_team = build_document(col("team.members"))
    internal_columns = {
        "personid": value_text(cells, "personid"),
        "json": build_document(record_members(cells, col("nested")), team=nested_team),
    }
    membership = table_from_log(
        memberships, "membership", named(output_columns | internal_columns), scope=SCOPE
    )
    child_list = group_children_by("memberships", single_table(membership), "personid")
    document = build_document(
        person["members"], memberships=json_array(col("memberships.json"))
    )
    columns = {
        "name": person["name"],
        "memberships": select_fields(col(child_list.name), [KEY, *output_columns]),
        VALUE: resolved(document).cast("binary"),
    }
    return Nesting(person, [child_list], columns)


def _document_columns() -> list[Column]:
    """Return columns for a decoded record's ``name`` and its sorted document ``members``."""
    members = sort_array(record_members(col(CELLS), col("nested")))
    return [value_text(col(CELLS), "name").alias("name"), members.alias("members")]


def team_row() -> Column:
    """Return a decoded team's ``name``, ``members`` and ``nested_count``, or null for a delete."""
    nested_count = size(all_sub_records(col("nested"))).alias("nested_count")
    return when(is_upsert(), struct(*_document_columns(), nested_count))


def team_list_row() -> Column:
    """Return a decoded list's person IDs as ``persons`` and its full elements as ``json``."""
    person_ids = transform(
        "elements", lambda element: value_text(element[CELLS], "personid")
    )
    members = transform(
        "elements", lambda element: record_members(element[CELLS], element["nested"])
    )
    documents = transform(
        members, lambda element_members: build_document(element_members)
    )
    return struct(person_ids.alias("persons"), json_array(documents).alias("json"))


def team_document_columns() -> dict[str, Column]:
    """Build document columns from the ``team_row`` in ``row`` and each ``team_list_row`` in ``shared``."""
    lists = {name: col("shared")[topic] for name, topic in TEAM_LISTS.items()}
    json_lists = {name: team_list["json"] for name, team_list in lists.items()}
    document = build_document(col("row.members"), **json_lists)
    return {
        "name": col("row.name"),
        **{name: team_list["persons"] for name, team_list in lists.items()},
        "nested_count": col("row.nested_count"),
        VALUE: resolved(document).cast("binary"),
    }
