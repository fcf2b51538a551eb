"""Many-to-one joins on payload columns whose values may be heavily skewed."""

from collections.abc import Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from changeloom.operators.reuse import shared

NUM_SALT_BUCKETS = 4096
BROADCAST_LIMIT_BYTES = 64 * 2**20
SKEW_THRESHOLD_CONF = "spark.changeloom.crowdedKeyRows"

_DEFAULT_SKEW_THRESHOLD = 2**15
_MAX_SKEWED_KEYS = 10_000
_ROW_OVERHEAD_BYTES = 64


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that is unique on ``join_keys``, salting to avoid skew.

    The salt is a hash of ``salt_columns``, which should distinguish rows that share a join key.
    Each lookup row is replicated once per salt in use for its key, so there are never more replicas
    than input rows and no list of hot keys is needed.
    """
    salted_df = shared(
        df.withColumn("_salt", pmod(xxhash64(*salt_columns), lit(NUM_SALT_BUCKETS)))
    )
    replicated_df = lookup_df.join(
        salted_df.select(*join_keys, "_salt").distinct(), list(join_keys)
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks. It never affects results."""
    return int(spark.conf.get(SKEW_THRESHOLD_CONF, str(_DEFAULT_SKEW_THRESHOLD)))


def collect_top_skewed_keys(counts_df: DataFrame, skew_threshold: int) -> pa.Table:
    """Eagerly collect the rows whose ``count`` exceeds ``skew_threshold``, in a single pass.

    At most the top 10,000 are returned, so any key cut by that limit has at most 1/10,000 of the
    rows. The selected keys only affect how work is partitioned, never the results.
    """
    return (
        counts_df.filter(f"count > {skew_threshold}")
        .orderBy(desc("count"))
        .limit(_MAX_SKEWED_KEYS)
        .toArrow()
    )


def crowded_keys(
    df: DataFrame, keys: Sequence[str], skew_threshold: int | None = None
) -> DataFrame | None:
    """Return the keys from ``collect_top_skewed_keys`` with a broadcast hint, or None if empty."""
    spark = df.sparkSession
    skewed_keys = collect_top_skewed_keys(
        df.groupBy(*keys).count(), skew_threshold or get_skew_threshold(spark)
    )
    return (
        broadcast(spark.createDataFrame(skewed_keys.select(keys)))
        if len(skewed_keys)
        else None
    )


def find_unmatched_skewed_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    skew_threshold: int | None = None,
) -> DataFrame | None:
    """Return the skewed keys of ``df`` missing from ``lookup_df``, or None if no key is skewed."""
    if (skewed_keys_df := crowded_keys(df, join_keys, skew_threshold)) is None:
        return None
    matched_df = lookup_df.select(*join_keys).join(
        skewed_keys_df, list(join_keys), "left_semi"
    )
    return broadcast(
        skewed_keys_df.join(broadcast(matched_df), list(join_keys), "left_anti")
    )


class KeySet:
    """Distinct keys used to filter a much larger table.

    Their size is estimated once. Within the limit they are broadcast to avoid shuffling the large
    table; above it a shuffle join is used. Build it from a cached or materialized DataFrame.
    """

    def __init__(self, keys: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES):
        key_bytes = zeroifnull(F.sum(octet_length(concat_ws("", *keys.columns))))
        self.keys = keys
        self.count, size_bytes = keys.agg(count("*"), key_bytes).first()
        self._is_small = size_bytes + self.count * _ROW_OVERHEAD_BYTES <= limit_bytes

    def restrict(self, df: DataFrame, salt_columns: Sequence[str] = ()) -> DataFrame:
        """Filter ``df`` to these keys. Pass ``salt_columns`` if many rows can share a key."""
        join_keys = self.keys.columns
        if self._is_small:
            return df.join(broadcast(self.keys), join_keys, "left_semi")
        if salt_columns:
            return salted_join(df, self.keys, join_keys, salt_columns)
        return df.join(self.keys, join_keys, "left_semi")
