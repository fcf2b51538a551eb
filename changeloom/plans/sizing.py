"""Capacity planning estimates computed from bounded-size sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    unix_micros,
    xxhash64,
)

from changeloom.model import KEY, TOPIC
from changeloom.operators.joins import union_all
from changeloom.operators.tables import drop_null_keys, live_rows

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of percentile_approx is at most 1 / accuracy.
_RANK_ACCURACY = 10_000
# Pre-aggregate sketches into this many groups so that no task merges one from every input split.
_MERGE_GROUPS = 256
_MICROS_PER_DAY = 86_400_000_000


def find_heavy_hitters(sources: Mapping[str, DataFrame], min_share: float) -> DataFrame:
    """Find the most frequent values in each named single-column DataFrame.

    Every value in at least ``min_share`` of the rows is reported, and none in less than half that.
    A frequent-items sketch with m counters has a maximum error of 3.5/m of the rows. It is sized
    for an error of ``min_share`` / 8, and the threshold is midway between the two bounds.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("the share must lie between 0.0001 and 1")
    num_counters = int(3.5 * 8 / min_share)
    top_k = int(2 / min_share)
    values = union_all(
        [
            df.toDF("value").dropna().withColumn("source", lit(source))
            for source, df in sources.items()
        ]
    )
    partial_sketches = values.groupBy(
        "source", spark_partition_id() % _MERGE_GROUPS
    ).agg(
        count("*").alias("total_rows"),
        expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("source").agg(
        F.sum("total_rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    frequent_items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        merged_sketches.select(
            "source", "total_rows", frequent_items.alias("hot_value", "estimated_rows")
        )
        .filter(col("estimated_rows") >= col("total_rows") * (0.75 * min_share))
        .select("source", "hot_value", "total_rows", "estimated_rows")
    )


def key_growth(records: DataFrame) -> DataFrame:
    """Count rows and estimate monthly and cumulative distinct keys per topic and UTC month."""
    utc_day = date_from_unix_date(floor(unix_micros("logged_at") / _MICROS_PER_DAY))
    monthly = (
        drop_null_keys(records)
        .groupBy(TOPIC, trunc(utc_day, "month").alias("month"))
        .agg(
            count("*").alias("row_count"),
            # Hash keys first so the empty string is counted; the sketch would otherwise skip it.
            hll_sketch_agg(xxhash64(KEY), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy(TOPIC).orderBy("month")
    )
    return monthly.select(
        TOPIC,
        date_format("month", "yyyy-MM").alias("month"),
        "row_count",
        hll_sketch_estimate("sketch").alias("active_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("total_keys"),
    )


def list_sizes(log: DataFrame, owner_column: str) -> DataFrame:
    """Return the number of live rows per owner as ``size``."""
    return (
        live_rows(log, owner_column)
        .dropna()
        .groupBy(owner_column)
        .count()
        .selectExpr("count AS size")
    )


def size_quantiles(
    sizes_by_log: Mapping[str, DataFrame], per_mille: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles, count and maximum for each named ``list_sizes`` result."""
    all_sizes = union_all(
        [df.withColumn("log_name", lit(name)) for name, df in sizes_by_log.items()]
    )
    fractions = [quantile / 1000 for quantile in per_mille]
    summary = all_sizes.groupBy("log_name").agg(
        count("*").alias("lists"),
        F.max("size").alias("max_size"),
        percentile_approx("size", fractions, _RANK_ACCURACY).alias("list_size"),
    )
    quantiles = inline(arrays_zip(lit(list(per_mille)).alias("per_mille"), "list_size"))
    return summary.select("log_name", "lists", "max_size", quantiles).select(
        "log_name", "per_mille", "lists", "max_size", "list_size"
    )
