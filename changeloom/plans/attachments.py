"""Plans for documents attached to a person, an address, a team or another document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, zeroifnull

from changeloom.model import KEY, VALUE, is_upsert
from changeloom.operators.chains import resolve_chains
from changeloom.operators.joins import single_table, table_from_log
from changeloom.operators.lookups import salted_join
from changeloom.operators.nesting import ChildList, Nesting, group_children_by
from changeloom.operators.reuse import materialize
from changeloom.operators.tables import live_rows
from changeloom.plans.record_lists import encoded_lists, typed_lists
from changeloom.sources.schemas import DOCUMENT, LOG_SCHEMAS

_SCHEMA = LOG_SCHEMAS["document_log"]


def is_attached_to(object_type: str) -> Column:
    """Check whether a record upserts a document with non-null data attached to ``object_type``."""
    return is_upsert() & (col("objecttype") == object_type) & col("data").isNotNull()


def attachment_list(
    documents: DataFrame, object_type: str, fields: Sequence[str]
) -> ChildList:
    """Group the documents attached to ``object_type`` by object ID."""
    table = table_from_log(
        documents, "document", ["objectid", *fields], is_attached_to(object_type)
    )
    return group_children_by("documents", single_table(table), "objectid", fields)


def list_table_name(object_type: str) -> str:
    """Return the name of the intermediate table from which other jobs read this type's lists."""
    return f"_document_{object_type}_merge_{object_type}"


def encoded_attachments(documents: DataFrame, object_type: str) -> Nesting:
    """Encode each object's documents as one list; each element includes its record key."""
    payload = [_SCHEMA[KEY], *DOCUMENT]
    return encoded_lists(documents, "objectid", payload, is_attached_to(object_type))


def decoded_attachments(published_df: DataFrame) -> DataFrame:
    """Decode the non-empty lists in the published output of ``encoded_attachments``."""
    lists_df = typed_lists(
        published_df, [_SCHEMA[name] for name in (KEY, "title", "data")]
    )
    column_mapping = {
        KEY: "objectid",
        "member_count": "document_count",
        "members": "documents",
    }
    return (
        lists_df.filter("member_count > 0")
        .withColumn("member_count", col("member_count").cast("bigint"))
        .drop(VALUE)
        .withColumnsRenamed(column_mapping)
    )


def resolve_root_owners(documents: DataFrame) -> DataFrame:
    """Resolve each document's root: the first in its chain not attached to another document."""
    live_df = materialize(live_rows(documents, "objecttype", "objectid"))
    has_parent_document = col("objecttype").eqNullSafe("DOCUMENT")
    root_expr = f"struct({KEY} AS root_key, objecttype AS owner_type, objectid AS owner_id) AS root"
    roots_df = live_df.filter(~has_parent_document).selectExpr(KEY, root_expr)
    chains_df = resolve_chains(
        live_df.filter(has_parent_document).selectExpr(KEY, "objectid AS target")
    )
    joined_df = salted_join(
        chains_df, roots_df.withColumnRenamed(KEY, "target"), ["target"], [KEY], "left"
    )

    is_resolved = col("root").isNotNull()
    status = (
        when(is_resolved, "resolved").when(col("ended"), "broken").otherwise("cycle")
    )
    depth = when(is_resolved, zeroifnull("steps").cast("int"))
    return joined_df.unionByName(roots_df, allowMissingColumns=True).select(
        KEY, status.alias("status"), "root.*", depth.alias("depth")
    )
