"""Build documents from multiple logs: full person profiles and addresses with their owners."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from changeloom.functions.json_text import to_json
from changeloom.model import DELETED, KEY
from changeloom.operators.joins import KeyJoin, left_join, table_from_log
from changeloom.operators.lists import PAGE_COLUMNS, nest_lists
from changeloom.operators.lookups import salted_join
from changeloom.operators.nesting import (
    Nesting,
    group_children_by,
    list_or_empty_if_cleared,
)
from changeloom.operators.tables import live_rows, filter_valid
from changeloom.plans.addresses import OWNER, SHORT_FIELDS, join_links_to_addresses
from changeloom.plans.attachments import attachment_list
from changeloom.plans.attributes import attribute_list
from changeloom.plans.documents import parent_json


def person_profiles(
    persons: DataFrame,
    links: DataFrame,
    addresses: DataFrame,
    geocodes: DataFrame,
    attributes: DataFrame,
    documents: DataFrame,
) -> Nesting:
    """Build a profile for each person with geocoded addresses, documents and attributes.

    Each child list is aggregated separately before the join to the person, to avoid fan-out.
    """
    person = table_from_log(persons, "person")
    pairs = join_links_to_addresses(links, addresses, SHORT_FIELDS)
    geocode = table_from_log(geocodes, "geocode", ["latitude", "longitude"])
    geocoded_pairs = KeyJoin(
        pairs.required, [geocode], {**pairs.columns, "geocode": col(geocode.name)}
    )
    child_lists = [
        group_children_by(
            "addresses", geocoded_pairs, OWNER, [*SHORT_FIELDS, "geocode"]
        ),
        attachment_list(documents, "PERSON", ["title"]),
        attribute_list(attributes, value="attr_value"),
    ]
    nested_columns = {
        child_list.name: col(child_list.name) for child_list in child_lists
    }
    document = parent_json(
        person, **{name: list_or_empty_if_cleared(name) for name in nested_columns}
    )
    columns = {"name": person["name"], **nested_columns, "document": document}
    return Nesting(person, child_lists, columns)


def address_documents(
    addresses: DataFrame,
    links: DataFrame,
    persons: DataFrame,
    documents: DataFrame,
    page_size: int | None = None,
) -> DataFrame:
    """Return each address with its owner struct and document list, as both columns and JSON."""
    linked_addresses = left_join(
        table_from_log(addresses, "address", ["street", "city"]),
        table_from_log(links, "link", ["address_type", OWNER]),
    ).rows()
    owners = live_rows(persons, "name", "email").select(
        col(KEY).alias(OWNER), struct(KEY, "name", "email").alias("owner")
    )
    attachments = {
        "documents": filter_valid(
            attachment_list(documents, "ADDRESS", ["title"]).children()
        )
    }
    nested = nest_lists(
        linked_addresses.withColumn(DELETED, lit(False)), attachments, [KEY], page_size
    )
    page_columns = () if page_size is None else PAGE_COLUMNS
    output_columns = [
        KEY,
        *page_columns,
        "street",
        "city",
        "address_type",
        "owner",
        *attachments,
    ]
    return salted_join(nested, owners, [OWNER], [KEY, *page_columns], "left").select(
        *output_columns, to_json(struct(output_columns)).alias("document")
    )
