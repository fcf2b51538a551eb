"""Build the main output: one nested document per person, from persons, links and addresses."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    struct,
    transform,
    when,
)

from changeloom.functions.arrays import select_fields
from changeloom.functions.columns import named
from changeloom.functions.json_text import to_json
from changeloom.model import ACTION, DELETED, KEY, is_upsert
from changeloom.operators.joins import LogTable, table_from_log
from changeloom.operators.lists import MEMBER, PAGE
from changeloom.operators.lookups import salted_join
from changeloom.operators.nesting import (
    CHILD_KEY,
    Nesting,
    group_children_by,
    list_or_empty_if_cleared,
)
from changeloom.operators.tables import drop_null_keys
from changeloom.operators.versions import build_version_history
from changeloom.plans.addresses import (
    LISTED_FIELDS,
    OWNER,
    SHORT_FIELDS,
    join_links_to_addresses,
)

ADDRESSES = "addresses"


@dataclass(frozen=True)
class DocumentOptions:
    """Options for building person documents.

    The JSON always contains every payload column. ``person_fields`` and ``address_fields`` are also
    published as typed columns so they can be queried without parsing. By default, DELETEs apply
    only to persons; ``apply_deletes`` also applies them to links and addresses.
    """

    person_fields: Sequence[str] = ("name",)
    address_fields: Sequence[str] = LISTED_FIELDS
    apply_deletes: bool = False
    pretty: bool = False


def parent_json(
    parent: LogTable, pretty: bool = False, **nested_columns: Column
) -> Column:
    """Serialize the parent and nested columns as one JSON object, omitting null fields."""
    return to_json(struct(*named(parent.columns | nested_columns)), pretty)


def person_documents(
    persons: DataFrame,
    links: DataFrame,
    addresses: DataFrame,
    form: DocumentOptions = DocumentOptions(),
) -> Nesting:
    """Nest the joined link-address pairs under the person they reference.

    A person without pairs has a null list. In streaming JSON output, the list is empty instead
    once all of the person's pairs have been removed.
    """
    person = table_from_log(persons, "person")
    pairs = join_links_to_addresses(links, addresses, apply_deletes=form.apply_deletes)
    payloads = transform(
        list_or_empty_if_cleared(ADDRESSES), lambda pair: pair.dropFields(KEY)
    )
    columns = {
        **{field: person[field] for field in form.person_fields},
        ADDRESSES: select_fields(col(ADDRESSES), [KEY, *form.address_fields]),
        "document": parent_json(person, form.pretty, addresses=payloads),
    }
    return Nesting(person, [group_children_by(ADDRESSES, pairs, OWNER)], columns)


def document_versions(
    persons: DataFrame, links: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Build the version history of person documents, with the person and changed pair as JSON."""
    nesting = person_documents(persons, links, addresses)
    person = nesting.parent
    pair = col(MEMBER).dropFields(KEY)
    address_count = col("member_count")
    changed_pairs = when(
        pair.isNotNull() | (address_count == 0), array_compact(array(pair))
    )
    return build_version_history(person, *nesting.lists).select(
        KEY,
        "step",
        "version",
        "published_at",
        DELETED,
        ACTION,
        col(CHILD_KEY).alias("address_key"),
        to_json(pair).alias("address"),
        address_count.alias("address_count"),
        when(person.present, parent_json(person, addresses=changed_pairs)).alias(
            "document"
        ),
    )


def change_summary(changes: DataFrame) -> DataFrame:
    """Summarize a document change set as action, name and address keys."""
    address_keys = when(~col(DELETED), coalesce(col(ADDRESSES)[KEY], array()))
    return changes.withColumn("address_keys", address_keys).drop(
        DELETED, ADDRESSES, "document"
    )


def snapshots(
    persons: DataFrame,
    links: DataFrame,
    addresses: DataFrame,
    timestamps: Sequence[datetime],
) -> Nesting:
    """Build a point-in-time snapshot of each person's name and addresses for each timestamp.

    Each log is read once; a record contributes to every snapshot strictly after its ``logged_at``.
    """
    as_of = explode(array(*map(lit, sorted(set(timestamps)))))
    persons, links, addresses = (
        log.withColumn("as_of", as_of).filter("logged_at < as_of")
        for log in (persons, links, addresses)
    )
    person = table_from_log(persons, "person", ["name"], scope=["as_of"])
    pairs = join_links_to_addresses(links, addresses, SHORT_FIELDS, scope=["as_of"])
    columns = {"name": person["name"], ADDRESSES: col(ADDRESSES)}
    return Nesting(
        person, [group_children_by(ADDRESSES, pairs, OWNER, SHORT_FIELDS)], columns
    )


def list_states(
    persons: DataFrame,
    links: DataFrame,
    addresses: DataFrame,
    page_size: int | None = None,
) -> DataFrame:
    """Classify each person's address list as filled, emptied or absent (never populated)."""
    pairs = group_children_by(
        ADDRESSES,
        join_links_to_addresses(links, addresses, fields=()),
        OWNER,
        fields=(),
    )
    person = table_from_log(persons, "person", [KEY])
    current_lists = Nesting(person, [pairs], {"listed": col(ADDRESSES)[KEY]}).rows(
        page_size
    )

    historical_links = (
        drop_null_keys(links).filter(is_upsert()).select(KEY, OWNER).dropna().distinct()
    )
    historical_addresses = (
        drop_null_keys(addresses).filter(is_upsert()).select(KEY).distinct()
    )
    historical_owners = salted_join(
        historical_links, historical_addresses, [KEY], [OWNER]
    )
    historical_owners = historical_owners.selectExpr(
        f"{OWNER} AS {KEY}", "true AS had_any"
    ).distinct()

    address_keys = col("listed")
    had_addresses = col("had_any")
    state = (
        when(address_keys.isNotNull(), "filled")
        .when(had_addresses, "emptied")
        .otherwise("absent")
    )
    columns = {
        "state": state,
        "address_keys": coalesce(address_keys, when(had_addresses, array())),
    }
    # Only page 1 can be empty, so a large owner's later pages need not shuffle to the same partition.
    join_keys = [KEY] if page_size is None else [KEY, PAGE]
    historical_owners = historical_owners.withColumn(PAGE, lit(1)).select(
        *join_keys, had_addresses
    )
    return (
        current_lists.join(historical_owners, join_keys, "left")
        .withColumns(columns)
        .drop("listed", "had_any")
    )
