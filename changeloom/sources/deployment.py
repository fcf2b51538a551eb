"""Read the tables and event streams of a tenant's deployment by short name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from changeloom.functions.cells import CELLS
from changeloom.functions.topics import internal_topic, replication_topic
from changeloom.model import POSITION, VALUE
from changeloom.operators.records import decode_records
from changeloom.operators.tables import change_events, live_rows, filter_valid
from changeloom.sources.files import TopicFiles
from changeloom.sources.kafka import KafkaCluster


@dataclass(frozen=True)
class Deployment:
    """Reads and decodes the topics of a tenant's deployment, dropping corrupt and keyless records.

    Tables contain the latest row for each non-deleted key. Streams contain every data change from
    the earliest record, including deletes. They are stateless, so redelivered records are not
    deduplicated.
    """

    spark: SparkSession
    topics: KafkaCluster | TopicFiles
    tenant: str
    deployment: str

    def replication_table(self, name: str) -> DataFrame:
        """Read a table replicated from the tenant's database."""
        return self._table(replication_topic(self.tenant, self.deployment, name))

    def replication_stream(self, name: str) -> DataFrame:
        """Stream the change events of a replicated table."""
        return self._stream(replication_topic(self.tenant, self.deployment, name))

    def internal_table(self, name: str) -> DataFrame:
        """Read a derived table produced by a job."""
        return self._table(internal_topic(self.tenant, self.deployment, name))

    def internal_stream(self, name: str) -> DataFrame:
        """Stream the change events of a derived table."""
        return self._stream(internal_topic(self.tenant, self.deployment, name))

    def _table(self, topic: str) -> DataFrame:
        valid_df = filter_valid(decode_records(self.topics.read(self.spark, [topic])))
        return live_rows(
            valid_df, *POSITION, "op", "changed_at", "primary_keys", CELLS, "nested"
        )

    def _stream(self, topic: str) -> DataFrame:
        valid_df = filter_valid(decode_records(self.topics.follow(self.spark, [topic])))
        return change_events(valid_df).drop(VALUE)
