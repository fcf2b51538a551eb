"""Encode, decode and compare record lists published as single values for downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    col,
    lit,
    size,
    struct,
    transform,
)
from pyspark.sql.types import StructField

from changeloom.functions import typed
from changeloom.functions.arrays import (
    concat_arrays,
    evaluate_once,
    empty_if_null,
    remove_all,
)
from changeloom.functions.cells import CELLS, value_text
from changeloom.functions.parsing import parse_int
from changeloom.model import KEY, POSITION, REASON, TOPIC, VALUE
from changeloom.operators.joins import KeyJoin, join_tables, table_from_log
from changeloom.operators.nesting import ChildList, Nesting
from changeloom.operators.ordered import CHUNK, chunk_by_offset, with_previous
from changeloom.operators.records import decode_lists, quarantined_bytes
from changeloom.operators.tables import (
    deduplicate_records,
    drop_null_keys,
    filter_valid,
)


def encoded_lists(
    log: DataFrame,
    owner_column: str,
    fields: Sequence[StructField],
    is_live: Column | None = None,
) -> Nesting:
    """Encode each owner's live rows as one JSON array of envelopes, sorted by key.

    Rows are encoded before grouping, so the task for a large owner only has to concatenate strings.
    """
    columns = ["changed_at", "op", "primary_keys", *(field.name for field in fields)]
    table = table_from_log(log, "record", columns, is_live)
    envelope = typed.encode_element(col(table.name), fields)
    source = KeyJoin([table], [], {KEY: col(KEY), "envelope": envelope})
    value = typed.encode_list(empty_if_null(col("records.envelope")))
    return Nesting(
        None, [ChildList("records", source, table[owner_column])], {VALUE: value}
    )


def typed_lists(lists: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Add ``member_count`` and ``members`` by parsing the value produced by ``encoded_lists``."""
    members = evaluate_once(typed.parse_envelope_list(col(VALUE), fields))
    return lists.withColumn("members", members).select(
        *lists.columns, size("members").alias("member_count"), "members"
    )


def team_members(lists: DataFrame) -> DataFrame:
    """Parse every version of each team list into typed members, with an error reason if corrupt."""

    def parse_member(element: Column) -> Column:
        return struct(
            element["changed_at"].alias("changed_at"),
            *_text_columns(element, "personid", "role"),
            parse_int(value_text(element[CELLS], "shirt_number")).alias("shirt_number"),
        )

    return decode_lists(deduplicate_records(lists.drop("logged_at"))).select(
        TOPIC,
        *POSITION,
        KEY,
        array_size("elements").alias("member_count"),
        transform("elements", parse_member).alias("members"),
        REASON,
        quarantined_bytes(),
    )


def concat_lists(lists: DataFrame, first_topic: str, second_topic: str) -> DataFrame:
    """Concatenate each key's current lists from ``first_topic`` and ``second_topic``, in that order."""
    members = concat_arrays(col("first.members"), col("second.members"))
    return _join_current_lists(lists, first_topic, second_topic).select(
        KEY, size(members).alias("member_count"), members.alias("members")
    )


def subtract_lists(lists: DataFrame, first_topic: str, second_topic: str) -> DataFrame:
    """Return each key's current ``first_topic`` list, excluding persons in its ``second_topic`` list."""
    first_members = empty_if_null(col("first.members"))
    remaining = remove_all(
        first_members, col("second.members"), lambda member: member["personid"]
    )
    return (
        _join_current_lists(lists, first_topic, second_topic)
        .withColumn("members", remaining)
        .select(
            KEY,
            (size(first_members) - size("members")).alias("removed_count"),
            "members",
        )
    )


def membership_changes(lists: DataFrame) -> DataFrame:
    """Return the person IDs added and removed between consecutive versions of each list."""
    keys = [KEY, TOPIC]
    versions = filter_valid(decode_lists(chunk_by_offset(drop_null_keys(lists), keys)))
    person_ids = transform(
        "elements", lambda element: value_text(element[CELLS], "personid")
    )
    memberships = versions.select(*keys, CHUNK, *POSITION, person_ids.alias("persons"))
    current_ids = col("persons")
    previous_ids = col("previous")
    has_changed = size(array_union(current_ids, empty_if_null(previous_ids))) > size(
        array_intersect(current_ids, empty_if_null(previous_ids))
    )
    return (
        with_previous(memberships, keys, current_ids)
        .filter(has_changed)
        .select(
            TOPIC,
            *POSITION,
            KEY,
            remove_all(current_ids, previous_ids).alias("added"),
            remove_all(previous_ids, current_ids).alias("removed"),
        )
    )


def _text_columns(element: Column, *names: str) -> list[Column]:
    return [value_text(element[CELLS], name).alias(name) for name in names]


def _join_current_lists(
    lists: DataFrame, first_topic: str, second_topic: str
) -> DataFrame:
    members = transform(
        "elements", lambda element: struct(_text_columns(element, "personid", "role"))
    )
    tables = (
        table_from_log(
            filter_valid(decode_lists(lists.filter(col(TOPIC) == topic))),
            name,
            [members.alias("members")],
            live=lit(True),
        )
        for name, topic in (("first", first_topic), ("second", second_topic))
    )
    return join_tables(*tables)
