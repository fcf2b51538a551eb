"""Generate person, address and link logs with known join cardinality, for load tests.

For n persons there are 10n + 1 addresses and n links. Link i assigns address i to person i div 10,
so a tenth of the persons have ten addresses each and the others have none.
"""

import random
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    current_timestamp,
    expr,
    get,
    lit,
    pmod,
)
from pyspark.sql.types import StringType, StructField

from changeloom.model import KEY, TOPIC, UPDATE, payload_fields
from changeloom.operators.joins import union_all
from changeloom.operators.records import decode_typed, encode_typed

PERSON_TOPIC = "TESTPERSON"
LINK_TOPIC = "TESTPERSONADDRESS"
ADDRESS_TOPIC = "TESTADDRESS"

DEFAULT_PERSON_COUNT = 9000
ADDRESSES_PER_PERSON = 10
RANDOM_FIELDS = tuple(f"randomField{index}" for index in range(20))
RANDOM_LENGTH = 30

_LOG_PARTITIONS = 16
_ROWS_PER_TASK = 250_000


def estimate_person_count(addresses: DataFrame) -> int:
    """Estimate the person count needed to generate as many address keys as ``addresses`` has."""
    return addresses.agg(count_distinct(KEY)).first()[0] // ADDRESSES_PER_PERSON


def generate_logs(
    spark: SparkSession, num_persons: int, seed: int | None = None
) -> dict[str, DataFrame]:
    """Generate typed person, link and address logs by topic, with sequential offsets from 0."""
    rng, row_id = random.Random(seed), col("id")
    max_address_id = num_persons * ADDRESSES_PER_PERSON
    descending_id = max_address_id - row_id
    owner_id = expr(f"id div {ADDRESSES_PER_PERSON}")
    person = _numbered_columns(row_id, personid="PERSON", name="name", gender="gender")
    link = _numbered_columns(row_id, addressid="ADDRESS", other="other")
    address = _numbered_columns(
        descending_id, addressid="ADDRESS", street="street", city="city"
    )
    return {
        PERSON_TOPIC: _generate_log(spark, num_persons, rng, person),
        LINK_TOPIC: _generate_log(
            spark,
            num_persons,
            rng,
            link | _numbered_columns(owner_id, personid="PERSON"),
        ),
        ADDRESS_TOPIC: _generate_log(spark, max_address_id + 1, rng, address),
    }


def encode_topics(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Encode typed logs and union them into one log with a topic column."""
    encoded = [
        encode_typed(log).withColumn(TOPIC, lit(topic)) for topic, log in logs.items()
    ]
    return union_all(encoded)


def decode_topics(encoded: DataFrame, logs: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Decode the saved output of ``encode_topics(logs)`` back into typed logs."""
    return [
        decode_typed(encoded.filter(col(TOPIC) == topic), payload_fields(log)).select(
            log.columns
        )
        for topic, log in logs.items()
    ]


def generated_records(encoded: DataFrame) -> DataFrame:
    """The records of all three encoded topics side by side, with the random columns as a list."""
    column_names = (
        "personid",
        "name",
        "gender",
        "addressid",
        "street",
        "city",
        "other",
    )
    fields = [
        StructField(name, StringType()) for name in (*column_names, *RANDOM_FIELDS)
    ]
    return decode_typed(encoded, fields).select(
        TOPIC,
        KEY,
        col("log_offset").alias("seq"),
        "op",
        get("primary_keys", 0).alias("primary_key"),
        *column_names,
        array(*RANDOM_FIELDS).alias("random_fields"),
    )


def _numbered_columns(number: Column, **prefixes: str) -> dict[str, Column]:
    suffix = number.cast("string")
    return {name: concat(lit(prefix), suffix) for name, prefix in prefixes.items()}


def _generate_log(
    spark: SparkSession,
    num_rows: int,
    rng: random.Random,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Generate ``num_rows`` UPDATE records keyed by the first column, padded with random columns."""
    primary_key, key = next(iter(columns.items()))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    padding = (
        expr(f"randstr({RANDOM_LENGTH}, {rng.getrandbits(62)}L) as {name}")
        for name in RANDOM_FIELDS
    )
    return spark.range(num_rows, numPartitions=num_partitions).select(
        col("id").alias("log_offset"),
        pmod(F.hash(key), lit(_LOG_PARTITIONS)).alias("log_partition"),
        current_timestamp().alias("logged_at"),
        key.alias(KEY),
        lit(False).alias("tombstone"),
        lit(UPDATE).alias("op"),
        current_timestamp().alias("changed_at"),
        array(lit(primary_key)).alias("primary_keys"),
        *(value.alias(name) for name, value in columns.items()),
        *padding,
    )
