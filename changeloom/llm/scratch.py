"""Parquet table I/O, and intermediate tables in shared storage that survive executor loss."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from changeloom.operators.reuse import new_scratch_path
from changeloom.session import default_settings

# Once a step's output is materialized, its shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}
# For multi-megabyte rows: by default Parquet buffers 100 rows before checking their size.
LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write rows as Parquet to a new path, clean up their shuffle files and read them back."""
    spark = rows.sparkSession
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**{**_PARQUET_OPTIONS, **options}).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def keep(rows: DataFrame) -> DataFrame:
    """Truncate lineage by materializing the rows to a table that outlives the operator."""
    return write_table(rows, new_scratch_path(rows.sparkSession))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class ScratchSpace:
    """Context manager for temporary tables. Deletes only the directories it created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release(*(table for table, _ in self._made))

    def table(self, rows: DataFrame, **options: str) -> DataFrame:
        """Eagerly materialize the rows to a temporary table and return it."""
        path = new_scratch_path(self._spark)
        table = write_table(rows, path, **options)
        self._made.append((table, path))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete temporary tables early. DataFrames not created by this context are ignored."""
        released_paths = {
            path for df, path in self._made if any(df is table for table in tables)
        }
        self._made = [
            (df, path) for df, path in self._made if path not in released_paths
        ]
        for path in released_paths:
            fs, hadoop_path = resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
