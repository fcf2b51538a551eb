"""Built-in expressions and joins that several operators share."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    translate,
    when,
)

_ROWS_PER_SALT = 100_000
_BROADCAST_BYTES, _ROW_BYTES = 32 << 20, 64


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are."""
    by_character = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(by_character)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Stored rows of numbers and strings, marked for a broadcast if their measured size allows."""
    strings = [name for name, kind in rows.dtypes if kind == "string"]
    (size,) = rows.agg(
        F.sum(octet_length(concat_ws("", *strings)) + _ROW_BYTES)
    ).first()
    return broadcast(rows) if (size or 0) <= _BROADCAST_BYTES else rows


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    uses: str,
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a stored table that has one row per key, however many rows share a key.

    The table's column ``uses`` says how many rows have that key. A key gets one salt for every
    100,000 of them, so only the rows of much used keys are copied.
    """
    salts = greatest(ceil(col(uses) / _ROWS_PER_SALT), lit(1))
    crowded = table.select(key, salts.alias("_salts")).filter("_salts > 1")
    if crowded.isEmpty():
        return rows.join(table, key, how)
    salted = rows.join(broadcast_if_small(crowded), key, "left")
    salted = salted.withColumn("_salt", coalesce(pmod(spread_by, "_salts"), lit(0)))
    copies = table.withColumn("_salt", explode(sequence(lit(0), salts - 1)))
    return salted.join(copies, [key, "_salt"], how).drop("_salt", "_salts")
