"""Schema-agnostic views of encoded topics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    inline,
    octet_length,
    size,
    when,
    zeroifnull,
)

from changeloom.functions import parsing
from changeloom.functions.cells import CELLS, sorted_cells
from changeloom.functions.decoding import (
    all_sub_records,
    direct_sub_records,
    may_have_sub_records,
)
from changeloom.functions.flattening import flatten_record, member_names
from changeloom.functions.topics import is_replica_of, is_valid_topic_name, parse_topic
from changeloom.model import (
    HEADER_COLUMNS,
    KEY,
    LOG_COLUMNS,
    POSITION,
    REASON,
    TOPIC,
    VALUE,
    is_event,
    is_upsert,
)
from changeloom.operators.lookups import KeySet
from changeloom.operators.records import (
    decode_records,
    parse_columns,
    quarantined_bytes,
)
from changeloom.operators.reuse import materialize
from changeloom.operators.tables import (
    deduplicate_records,
    drop_null_keys,
    latest_records,
    live_rows,
    filter_valid,
)

PERSON_PARSERS = {
    "personid": parsing.parse_string,
    "name": parsing.parse_string,
    "gender": parsing.parse_string,
    "birth_date": parsing.parse_instant,
    "email": parsing.parse_string,
    "login_count": parsing.parse_int,
    "balance_cents": parsing.parse_long,
    "height_m": parsing.parse_number,
    "active": parsing.parse_boolean,
    "remarks": parsing.parse_string,
}


def compact_log(records: DataFrame) -> DataFrame:
    """Return the latest raw record per topic and key, with the number of records it supersedes.

    The count uses only log positions, so computing it does not shuffle superseded values.
    """
    superseded = (count_distinct(*POSITION) - 1).alias("superseded")
    counts = drop_null_keys(records).groupBy(KEY, TOPIC).agg(superseded)
    latest = latest_records(records).join(counts, [KEY, TOPIC])
    return latest.select(TOPIC, KEY, *POSITION, "logged_at", VALUE, "superseded")


def partition_offset_stats(records: DataFrame) -> DataFrame:
    """Return the offset range and record statistics for each topic partition."""
    offsets = records.groupBy(TOPIC, KEY, *POSITION).agg(
        count("*").alias("deliveries"), F.max(octet_length(VALUE)).alias("bytes")
    )
    per_key = offsets.groupBy(TOPIC, KEY, "log_partition").agg(
        count("*").alias("records"),
        F.sum(col("deliveries") - 1).alias("redelivered"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        count_if(col("bytes").isNull()).alias("tombstones"),
        F.sum(zeroifnull("bytes")).alias("value_bytes"),
    )
    # Each key now has one row per topic partition, which bounds the window size.
    key_stats = per_key.withColumn(
        "homes", count(KEY).over(Window.partitionBy(TOPIC, KEY))
    )
    return key_stats.groupBy(TOPIC, "log_partition").agg(
        F.sum("records").alias("records"),
        F.sum("redelivered").alias("redelivered"),
        F.min("first_offset").alias("first_offset"),
        (F.max("last_offset") + 1).alias("next_offset"),
        F.sum(when(col(KEY).isNull(), col("records")).otherwise(0)).alias("null_keys"),
        F.sum("tombstones").alias("tombstones"),
        F.sum("value_bytes").alias("value_bytes"),
        count_if(col("homes") > 1).alias("split_keys"),
    )


def misnamed_topics(records: DataFrame) -> DataFrame:
    """Return the topics that match neither naming convention, with their row counts."""
    counts = records.groupBy(TOPIC).agg(count("*").alias("row_count"))
    return counts.filter(~is_valid_topic_name(col(TOPIC)))


def explode_record_columns(records: DataFrame) -> DataFrame:
    """Deduplicate records and explode them into one row per column.

    A corrupt record yields a single row with its error reason.
    """
    name, cell = col("column_name"), col("cell")
    return (
        decode_records(deduplicate_records(records))
        .withColumn(VALUE, quarantined_bytes())
        .select("*", explode_outer(CELLS).alias("column_name", "cell"))
        .filter(name.isNotNull() | col(REASON).isNotNull())
        .select(
            TOPIC,
            *POSITION,
            name,
            KEY,
            "op",
            "changed_at",
            cell["type"].alias("column_type"),
            cell["value"].alias("value_text"),
            array_contains("primary_keys", name).eqNullSafe(True).alias("is_primary"),
            "logged_at",
            REASON,
            VALUE,
        )
    )


def observed_schemas(records: DataFrame) -> DataFrame:
    """Return usage counts and first/last seen times per topic, column and type tag."""
    usage = (
        filter_valid(explode_record_columns(records))
        .groupBy(TOPIC, "column_name", "column_type")
        .agg(
            count("*").alias("records"),
            count_if(col("value_text").isNull()).alias("null_values"),
            count_if("is_primary").alias("primary_records"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )
    type_count = count("*").over(Window.partitionBy(TOPIC, "column_name"))
    return usage.withColumn("drifting", type_count > 1)


def typed_persons(records: DataFrame) -> DataFrame:
    """Parse the person topics into one typed change log, with error reasons on corrupt records."""
    persons = deduplicate_records(records.filter(is_replica_of(col(TOPIC), "PERSON")))
    return parse_columns(decode_records(persons), PERSON_PARSERS).select(
        TOPIC,
        *LOG_COLUMNS,
        *HEADER_COLUMNS,
        *PERSON_PARSERS,
        "bad_columns",
        "extra_columns",
        REASON,
        quarantined_bytes(),
    )


def classify_events(records: DataFrame) -> DataFrame:
    """Return data change events and corrupt records, with their parsed topic name fields.

    ``verdict`` is "event" or "quarantine". The transform is stateless, so it also runs on a stream.
    """
    topic = col(TOPIC)
    is_corrupt = col(REASON).isNotNull()
    return (
        decode_records(
            records.filter(is_valid_topic_name(topic) & col(VALUE).isNotNull())
        )
        .filter(is_corrupt | col(KEY).isNotNull() & is_event())
        .withColumns(parse_topic(topic))
        .withColumn("verdict", when(is_corrupt, "quarantine").otherwise("event"))
        .withColumn(VALUE, quarantined_bytes())
    )


def flat_documents(latest: DataFrame) -> DataFrame:
    """Flatten the latest decoded record of each live key into pretty-printed JSON bytes."""
    cells, nested = col(CELLS), col("nested")
    return (
        latest.filter(is_upsert())
        .withColumn("flat", flatten_record(cells, nested))
        .select(
            TOPIC,
            KEY,
            member_names(cells, nested).alias("member_names"),
            "flat.nested_count",
            col("flat.document").cast("binary").alias(VALUE),
        )
    )


def explode_sub_records(records: DataFrame) -> DataFrame:
    """Return one row per sub-record, at any depth, for each live key.

    Most keys never have a sub-record, so their records are filtered out before decoding.
    """
    candidate_keys = (
        records.filter(may_have_sub_records(col(VALUE))).select(KEY, TOPIC).distinct()
    )
    candidates = KeySet(materialize(candidate_keys)).restrict(records, POSITION)
    live = live_rows(filter_valid(decode_records(candidates)), "nested")
    return live.select(TOPIC, KEY, inline(all_sub_records(col("nested")))).select(
        TOPIC,
        KEY,
        "path",
        "depth",
        sorted_cells(col("record.cells"), "type", "value").alias(CELLS),
        size(direct_sub_records(col("record.nested"))).alias("child_count"),
    )
