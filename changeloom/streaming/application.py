"""Streaming job configuration and query lifecycle management."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changeloom.operators.reuse import scratch_scope
from changeloom.session import default_settings
from changeloom.sinks.destination import Destination
from changeloom.sinks.folders import Folder
from changeloom.sinks.tables import parquet_codec
from changeloom.sources.files import log_path, stream_source
from changeloom.sources.schemas import LOG_SCHEMAS

# Table state has a row for every key ever seen, so store it on disk rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This check guards against dropped late rows and double counting after an update-mode
    # aggregation. Here there is no watermark, and downstream operators overwrite state per key.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
_KEY_GROUPS_PER_STORE = 16


@dataclass(frozen=True)
class StreamConfig:
    """Configuration for a streaming job.

    Offsets and state are stored in ``<state_folder>/<name>``. Reusing a name resumes from its
    checkpoint; a new name rebuilds everything from the earliest record. ``state_folder`` defaults
    to ``_state`` in the destination. With a trigger ``interval`` such as ``"1 minute"``, the job
    runs until stopped; without one, it processes all available data and exits.
    """

    name: str = "changeloom"
    state_folder: str | None = None
    interval: str | None = None
    max_files_per_batch: int | None = None
    compression: str = "lz4"


class MicroBatch(NamedTuple):
    """One micro-batch of a query. Its idempotency token repeats only when the batch is retried."""

    rows: DataFrame
    token: str
    is_first: bool


class StreamRun(Destination):
    """One run of an application. Exiting the ``with`` block awaits the queries started in it."""

    def __init__(
        self, spark: SparkSession, destination: str | None, application: StreamConfig
    ):
        super().__init__(spark, destination, application.compression)
        self.application = application
        self._queries: list[StreamingQuery] = []
        self._when_done: list[Callable[[], None]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            if exc_type is None:
                self._await_queries()
        finally:
            for query in self._queries:
                query.stop()

    def state_path(self, subpath: str) -> str:
        """Return a path under this application's state directory."""
        state_dir = self.application.state_folder or f"{self.path}/_state"
        return f"{state_dir}/{self.application.name}/{subpath}"

    def resumes(self, name: str) -> bool:
        """Return whether this application already has a checkpoint for the named query."""
        return Folder(self.spark, self.state_path(name)).has("checkpoint")

    def key_groups(self, name: str) -> int:
        """Return the query's key bucket count. Like its state store count, it never changes."""
        folder = Folder(self.spark, self.state_path(name))
        if not folder.has("key_groups"):
            num_stores = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            folder.create("key_groups", str(_KEY_GROUPS_PER_STORE * num_stores))
        return int(folder.read("key_groups"))

    def source(self, path: str, name: str) -> DataFrame:
        """Stream the log at ``path`` using the schema declared for ``name``."""
        max_files = self.application.max_files_per_batch
        return stream_source(self.spark, path, LOG_SCHEMAS[name], max_files)

    def logs(self, data_dir: str, *names: str) -> list[DataFrame]:
        """Stream the named logs from ``data_dir``."""
        return [self.source(log_path(data_dir, name), name) for name in names]

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        handler: Callable[[MicroBatch], None],
        mode: str = "append",
    ) -> None:
        """Pass each micro-batch to ``handler``, which must write the output table ``name``."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(self.spark):
                handler(
                    MicroBatch(
                        batch_df, f"{query_id}/{batch_id}", is_first=batch_id == 0
                    )
                )

        def ensure_output() -> None:
            # Spark does not trigger any batches while the sources are empty.
            if not self.table(name).exists():
                empty_df = self.spark.read.schema(stream_df.schema).parquet()
                handler(MicroBatch(empty_df, "no records yet", is_first=True))

        self._start(
            name, stream_df.writeStream.outputMode(mode).foreachBatch(run_batch)
        )
        self._when_done.append(ensure_output)

    def append(
        self, name: str, stream_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Callable[[], DataFrame]:
        """Start an exactly-once Parquet sink and return a function that reads its committed rows.

        Spark ties a file sink to one checkpoint, so each application gets its own directory.
        """
        path = self.appended_path(name)
        writer = stream_df.writeStream.format("parquet").partitionBy(*partition_by)
        codec = parquet_codec(self.application.compression)
        self._start(name, writer.options(path=path, compression=codec))
        return (
            lambda: self.spark.read.schema(stream_df.schema)
            .parquet(path)
            .select(stream_df.columns)
        )

    def appended_path(self, name: str) -> str:
        """Return the output directory of ``append``, which another stream can read as a log."""
        return f"{self.path}/{name}/{self.application.name}"

    def catch_up(self) -> None:
        """Await any ``availableNow`` queries started so far, so later ones see all their output."""
        if not self.application.interval:
            self._await_queries()

    def _await_queries(self) -> None:
        """Poll the queries round-robin until they finish, so any failure is raised promptly."""
        active_queries = self._queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
        for callback in self._when_done:
            callback()

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        interval = self.application.interval
        checkpoint = self.state_path(f"{name}/checkpoint")
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = writer.trigger(**trigger).option("checkpointLocation", checkpoint)
        # A query copies the session configuration at startup.
        with default_settings(self.spark, _STATE_STORE_DEFAULTS):
            query = writer.queryName(
                f"{self.application.name}: {self.path}/{name}"
            ).start()
        self._queries.append(query)
