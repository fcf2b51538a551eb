"""Estimate state size, list sizes and key skew for capacity planning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changeloom.plans import sizing
from changeloom.sources.files import read_log

_SHUFFLE_KEYS = {
    "person_log": "record_key",
    "person_address_log": "personid",
    "address_log": "zipcode",
}
_PARENT_KEYS = {
    "person_address_log": "personid",
    "attribute_log": "personid",
    "document_log": "objectid",
}


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find person, parent and zip code keys that account for at least ``share`` of a log's rows.

    The result is approximate and may include keys with a frequency as low as ``share / 2``.
    """
    key_dfs = {
        f"{name}.{column}": read_log(spark, data_dir, name).select(column)
        for name, column in _SHUFFLE_KEYS.items()
    }
    return sizing.find_heavy_hitters(key_dfs, share)


def approx_key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distinct key count per topic and month, for state sizing."""
    return sizing.key_growth(read_log(spark, data_dir, "topic_records"))


def approx_list_size_quantiles(
    spark: SparkSession, data_dir: str, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate quantiles of children per parent in each child table, to choose page sizes."""
    size_dfs = {
        name: sizing.list_sizes(read_log(spark, data_dir, name), parent_key)
        for name, parent_key in _PARENT_KEYS.items()
    }
    return sizing.size_quantiles(size_dfs, per_mille)
