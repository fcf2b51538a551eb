"""Build masked copies of typed and encoded logs, and audit views of what remains unmasked."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    date_trunc,
    lit,
    map_filter,
    map_keys,
    when,
)

from changeloom.functions.cells import (
    CELLS,
    drop_null_cells,
    sorted_cells,
    sorted_names,
    value_text,
)
from changeloom.functions.topics import (
    REPLICATION_PREFIX,
    is_replica_of,
    scoped_topic,
    parse_topic,
)
from changeloom.model import KEY, POSITION, REASON, TOPIC, VALUE, payload_columns
from changeloom.operators import masking
from changeloom.operators.joins import LogTable, table_from_log
from changeloom.operators.records import decode_records, with_encoded_value
from changeloom.operators.tables import (
    deduplicate_records,
    latest_records,
    filter_valid,
)

SOURCE = "source"


def run_time() -> Column:
    """Return the query or batch start time, truncated to the envelope's millisecond precision."""
    return date_trunc("millisecond", current_timestamp())


def masked_table(validated_df: DataFrame) -> DataFrame:
    """Mask the latest valid record for each key of a typed log."""
    return masking.mask_typed(latest_records(filter_valid(validated_df)), run_time())


def masked_stream(validated_df: DataFrame) -> LogTable:
    """Build a streaming ``masked_table``, masking first to keep PII out of the state store."""
    masked_df = masking.mask_typed(filter_valid(validated_df), run_time())
    columns = [name for name in masked_df.columns if name != KEY]
    return table_from_log(masked_df, "record", columns, live=lit(True))


def with_primary_key(masked_df: DataFrame) -> DataFrame:
    """Return the rows of a masked typed log with the name of the unmasked primary key column."""
    primary_key = masking.first_primary_key().alias("primary_key")
    return masked_df.select(
        KEY, "tombstone", "op", "changed_at", primary_key, *payload_columns(masked_df)
    )


def validate_sources(records: DataFrame, topic_mapping: Mapping[str, str]) -> DataFrame:
    """Decode and validate records from the source topics, adding each record's ``target`` topic.

    A source and its target are either full topic names, or the names of a replicated table and an
    internal table, in which case the mapping applies to every tenant and deployment.
    """
    topic = col(TOPIC)
    routes = (
        when(topic == source, target).when(
            is_replica_of(topic, source), scoped_topic(target)
        )
        for source, target in topic_mapping.items()
    )
    routed_df = records.withColumns(parse_topic(topic)).withColumn(
        "target", coalesce(*routes)
    )
    source_df = routed_df.select(*records.columns, "target").filter(
        "target IS NOT NULL"
    )
    return masking.screen(decode_records(source_df))


def masked_snapshot(latest_df: DataFrame) -> DataFrame:
    """Mask all but the first primary key and encode as UPDATE records for the target topic."""
    masked_df = masking.mask_cells(
        latest_df, array(masking.first_primary_key()), run_time()
    )
    encoded_df = with_encoded_value(masking.reset_headers(masked_df, run_time()))
    return encoded_df.withColumnRenamed(TOPIC, SOURCE).withColumnRenamed(
        "target", TOPIC
    )


def snapshot_summary(masked_df: DataFrame) -> DataFrame:
    """Report a ``masked_snapshot``'s unmasked, masked and null columns per source topic and key."""
    cells = col(CELLS)
    primary_key = masking.first_primary_key()
    return masked_df.select(
        col(SOURCE).alias(TOPIC),
        KEY,
        "tombstone",
        "op",
        primary_key.alias("primary_key"),
        value_text(cells, primary_key).alias("kept_value"),
        _masked_strings("primary_keys"),
        array_except(sorted_names(cells), map_keys(drop_null_cells(cells))).alias(
            "null_columns"
        ),
        VALUE,
    )


def profile_unmasked_columns(source_df: DataFrame) -> DataFrame:
    """Count the values that ``masked_snapshot`` would leave unmasked, per topic and column."""
    primary_key = masking.first_primary_key()
    differs_from_key = value_text(col(CELLS), primary_key) != col(KEY)
    unmasked_df = filter_valid(source_df).select(
        TOPIC,
        KEY,
        *POSITION,
        primary_key.alias("column_name"),
        differs_from_key.alias("beyond_key"),
    )
    return (
        latest_records(unmasked_df)
        .filter("beyond_key IS NOT NULL")
        .groupBy(TOPIC, "column_name")
        .agg(
            count("*").alias("kept_values"), count_if("beyond_key").alias("beyond_key")
        )
    )


def masked_history(records: DataFrame, exempt_columns: Sequence[str]) -> DataFrame:
    """Mask and encode every replicated record, preserving primary keys and ``exempt_columns``.

    A record that cannot be masked gets a rejection reason and a null payload.
    """
    replicated_df = deduplicate_records(
        records.filter(col(TOPIC).startswith(REPLICATION_PREFIX))
    )
    validated_df = masking.screen(decode_records(replicated_df), need_primary_key=False)
    redacted_df = validated_df.withColumn(CELLS, when(col(REASON).isNull(), col(CELLS)))
    unmasked_names = masking.primary_keys_and(exempt_columns)
    return with_encoded_value(
        masking.mask_cells(redacted_df, unmasked_names, run_time())
    )


def history_summary(masked_df: DataFrame, exempt_columns: Sequence[str]) -> DataFrame:
    """Report the unmasked and masked values of each record in a ``masked_history``."""
    unmasked_cells = map_filter(
        drop_null_cells(col(CELLS)), lambda name, _: _is_in("kept_names", name)
    )
    return masked_df.withColumn(
        "kept_names", masking.primary_keys_and(exempt_columns)
    ).select(
        TOPIC,
        *POSITION,
        KEY,
        "tombstone",
        "op",
        sorted_cells(unmasked_cells, "value").alias("kept"),
        _masked_strings("kept_names"),
        VALUE,
    )


def _is_in(names: str, name: Column) -> Column:
    return array_contains(names, name).eqNullSafe(True)


def _masked_strings(unmasked_names_column: str) -> Column:
    string_cells = map_filter(
        drop_null_cells(col(CELLS)),
        lambda name, cell: (cell["type"] == "string")
        & ~_is_in(unmasked_names_column, name),
    )
    return sorted_cells(string_cells, "value").alias("masked_strings")
