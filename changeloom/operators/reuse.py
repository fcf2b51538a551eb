"""Reuse intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline

from changeloom.functions.columns import struct_from_columns
from changeloom.session import default_settings

# Without this, a small cached result keeps all shuffle partitions and writes a tiny file for each.
_CACHE_AQE_CONF = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared(rows: DataFrame, keeping: Sequence[str] = ()) -> DataFrame:
    """Block predicate pushdown so that branches of one plan can reuse the upstream shuffles.

    Spark reuses a shuffle only if the branches are identical up to it, which a filter pushed into
    one branch prevents. Nothing is pushed down through a generator's columns. The columns in
    ``keeping`` stay outside the generator so that Spark retains their partitioning information.
    """
    other_columns = (name for name in rows.columns if name not in keeping)
    return rows.select(*keeping, inline(array(struct_from_columns(other_columns))))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows within a ``with`` block, keeping lineage so lost partitions can be recomputed.

    The data may be a whole table and is read only a few times, so it is persisted to disk, leaving
    executor memory for the surrounding sorts.
    """
    with default_settings(rows.sparkSession, _CACHE_AQE_CONF):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def new_scratch_path(spark: SparkSession) -> str:
    """A new path under the shared folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] not in ("local", "local-cluster"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="changeloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/changeloom-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing the rows to shared storage and reading them back."""
    path = new_scratch_path(rows.sparkSession)
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote within the ``with`` block."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
