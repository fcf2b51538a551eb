"""A file-backed fake data source with the options and columns of Spark's Kafka connector.

The directory is passed as the bootstrap servers option. Each write adds one file, and a record's
offset is its index across all records in file order.
"""

import time
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from changeloom.sources.kafka import KafkaCluster

_MESSAGE_SCHEMA = pa.schema(
    {
        "topic": pa.string(),
        "key": pa.string(),
        "value": pa.binary(),
        "compression": pa.string(),
    }
)


def produce(log_dir, records):
    """Append records, given as dictionaries with a topic, a key and a value."""
    pq.write_table(
        pa.Table.from_pylist(records, _MESSAGE_SCHEMA),
        Path(log_dir, f"{time.time_ns()}.sent"),
    )


def consume(log_dir, *topics):
    """Return the records of the given topics in order, with their offsets."""
    files = sorted(Path(log_dir).glob("*.sent"))
    records = enumerate(
        record for file in files for record in pq.read_table(file).to_pylist()
    )
    return [
        {**record, "offset": offset}
        for offset, record in records
        if record["topic"] in topics
    ]


def _read_rows(options):
    assert options["startingOffsets"] == "earliest"
    records = consume(
        options["kafka.bootstrap.servers"], *options["subscribe"].split(",")
    )
    now = datetime.now(UTC)
    return [
        (r["key"].encode(), r["value"], r["topic"], 0, r["offset"], now)
        for r in records
    ]


class _OptionsMixin:
    def __init__(self, options):
        self.options = options


class _Reader(_OptionsMixin, DataSourceReader):
    def read(self, partition):
        return iter(_read_rows(self.options))


class _StreamReader(_OptionsMixin, SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"rows": 0}

    def read(self, start):
        rows = _read_rows(self.options)
        return iter(rows[start["rows"] :]), {"rows": len(rows)}

    def readBetweenOffsets(self, start, end):
        return iter(_read_rows(self.options)[start["rows"] : end["rows"]])


class _Writer(_OptionsMixin, DataSourceWriter):
    def write(self, iterator):
        compression = self.options["kafka.compression.type"]
        records = [{**row.asDict(), "compression": compression} for row in iterator]
        produce(self.options["kafka.bootstrap.servers"], records)
        return WriterCommitMessage()


class FakeKafkaCluster(KafkaCluster):
    FORMAT = "StandInKafka"


class StandInKafka(DataSource):
    def schema(self):
        metadata_schema = (
            "topic string, partition int, offset long, timestamp timestamp"
        )
        return f"key binary, value binary, {metadata_schema}"

    def reader(self, schema):
        return _Reader(self.options)

    def simpleStreamReader(self, schema):
        return _StreamReader(self.options)

    def writer(self, schema, overwrite):
        return _Writer(self.options)
