"""Batch and streaming readers for Parquet change logs, always using the declared schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from changeloom.model import TOPIC
from changeloom.sinks.folders import Folder
from changeloom.sinks.tables import Table
from changeloom.sources.schemas import ENCODED_LOG, LOG_SCHEMAS


def log_path(data_dir: str, name: str) -> str:
    """Return the path of a log in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the log at ``path``, either plain Parquet or another job's output table."""
    table = Table(spark, path)
    if table.exists():
        return table.read().to(schema)
    return spark.read.schema(schema).parquet(path)


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named log from ``data_dir``."""
    return read_source(spark, log_path(data_dir, name), LOG_SCHEMAS[name])


def read_logs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named logs from ``data_dir``."""
    return [read_log(spark, data_dir, name) for name in names]


def read_encoded_log(
    spark: SparkSession, data_dir: str, name: str = "topic_records"
) -> DataFrame:
    """Read an encoded log, repartitioning it if its input splits would leave most cores idle.

    JSON compresses so well that a split can be fast to read but slow to decode. Jobs that shuffle
    before decoding do not need this.
    """
    log_df = read_log(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        log_df
        if 2 * log_df.rdd.getNumPartitions() > parallelism
        else log_df.repartition(parallelism)
    )


def stream_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the log at ``path`` from its earliest record.

    If another streaming query appends to the directory, only its committed batches are read.
    """
    folder = Folder(spark, path)
    if not folder.has("."):
        raise FileNotFoundError(f"there is no log at {path}")
    if Table(spark, path).exists():
        raise ValueError(
            f"{path} is a table whose content is replaced, not a log that grows"
        )
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default Spark skips files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if folder.has("_spark_metadata"):
        return reader.parquet(path)
    # The file source requires a directory unless given a glob, which can also match a single file.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


@dataclass(frozen=True)
class TopicFiles:
    """Topics stored in one encoded Parquet log, with the read interface of ``KafkaCluster``."""

    path: str

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all records currently in the given topics as a batch."""
        return read_source(spark, self.path, ENCODED_LOG).filter(
            col(TOPIC).isin(*topics)
        )

    def follow(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream the given topics from their earliest record."""
        return stream_source(spark, self.path, ENCODED_LOG).filter(
            col(TOPIC).isin(*topics)
        )
