"""Dynamic columns whose names come from the data: a person's preference and custom attributes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, max_by, struct, when

from changeloom.functions import parsing
from changeloom.model import KEY, REASON
from changeloom.operators.fields import (
    field,
    fields_by_owner,
    merge_child_fields,
    join_field,
    string_fields,
)
from changeloom.operators.joins import KeyJoin, table_from_log
from changeloom.operators.nesting import ChildList, Nesting
from changeloom.operators.tables import live_rows

PERSON_FIELDS = ("personid", "name", "gender", "email")

KNOWN_ATTRIBUTES = {
    "shirtsize": parsing.parse_string,
    "shirtnumber": parsing.parse_int,
    "licence": parsing.parse_long,
    "joinedon": parsing.parse_instant,
    "rating": parsing.parse_decimal,
    "volunteer": parsing.parse_boolean,
}


def with_preference(persons: DataFrame, preferences: DataFrame) -> KeyJoin:
    """Add each person's preference to their fields, preserving the case of its name."""
    person = table_from_log(persons, "person", PERSON_FIELDS)
    preference = table_from_log(
        preferences, "preference", ["attr_name", "attr_type", "attr_value"]
    )
    preference_field = field(
        preference["attr_name"], preference["attr_type"], preference["attr_value"]
    )
    return join_field(
        person, string_fields(person.columns), preference, preference_field
    )


def find_unnamed_preferences(preferences: DataFrame) -> DataFrame:
    """Return the live preferences that cannot become fields because their name is null."""
    live_df = live_rows(preferences, "attr_name", "attr_type", "attr_value")
    unnamed_df = live_df.filter(col("attr_name").isNull()).drop("attr_name")
    return unnamed_df.withColumn(REASON, lit("null_name"))


def attribute_list(attributes: DataFrame, **fields: str) -> ChildList:
    """List the most recently logged entry for each person and lowercased attribute name.

    ``fields`` maps the entry's additional fields to log columns.
    """
    columns = ["personid", "attr_name", "logged_at", *fields.values()]
    attribute = table_from_log(attributes, "attribute", columns)
    return fields_by_owner(
        "attributes",
        attribute,
        owner=attribute["personid"],
        name=attribute["attr_name"],
        rank=struct(attribute["logged_at"].alias("logged_at"), KEY),
        **{field_name: attribute[column] for field_name, column in fields.items()},
    )


def merge_attributes(persons: DataFrame, attributes: DataFrame) -> Nesting:
    """Merge each person's attributes into their fields, overwriting fields of the same name."""
    person = table_from_log(persons, "person", PERSON_FIELDS)
    child_list = attribute_list(attributes, type="attr_type", value="attr_value")
    return merge_child_fields(person, string_fields(person.columns), child_list)


def pivoted_attributes(
    persons: DataFrame,
    attributes: DataFrame,
    parsers: Mapping[str, parsing.Parser] = KNOWN_ATTRIBUTES,
) -> DataFrame:
    """Return each person's name with the known attributes pivoted into typed columns."""

    def get_latest_value(name: str) -> Column:
        sort_key = when(col("attribute") == name, struct("logged_at", KEY))
        return max_by("attr_value", sort_key).alias(name)

    pivoted_df = (
        live_rows(attributes, "personid", "attr_name", "attr_value", "logged_at")
        .withColumn("attribute", lower("attr_name"))
        .filter(col("attribute").isin(*parsers))
        .groupBy("personid")
        .agg(*map(get_latest_value, parsers))
        .withColumnRenamed("personid", KEY)
    )
    typed_columns = (parse(col(name)).alias(name) for name, parse in parsers.items())
    return (
        live_rows(persons, "name")
        .join(pivoted_df, KEY, "left")
        .select(KEY, "name", *typed_columns)
    )
