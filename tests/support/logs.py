"""Build change records as dictionaries and write them as Parquet logs in a data directory."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from changeloom.sources.schemas import LOG_SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)

_TAGS = {
    str: "string",
    int: "long",
    float: "double",
    bool: "boolean",
    type(None): "string",
}


def record(offset, key, op="UPDATE", **columns):
    """Build a typed log record. ``logged_at`` defaults to ``offset % 365`` days after ``START``."""
    return {
        "log_offset": offset,
        "log_partition": 0,
        "logged_at": START + timedelta(days=offset % 365),
        "record_key": key,
        "tombstone": False,
        "op": op,
        **columns,
    }


def tombstone(offset, key, **columns):
    return record(offset, key, op=None, tombstone=True, **columns)


def envelope(op="UPDATE", keys=(), **values):
    """Build a CDC envelope with type tags inferred from the values."""
    columns = {
        name: {"Type": _TAGS[type(value)], "Value": value}
        for name, value in values.items()
    }
    return {"Operation": op, "PrimaryKeys": list(keys), "Columns": columns}


def raw_record(offset, topic, key, value):
    """Build an encoded log record. Values other than bytes or None are serialized as JSON."""
    encoded = (
        value
        if value is None or isinstance(value, bytes)
        else json.dumps(value).encode()
    )
    return record(offset, key, topic=topic, record_value=encoded)


def to_table(name, records):
    return pa.Table.from_pylist(records, to_arrow_schema(LOG_SCHEMAS[name]))


def to_frame(spark, name, records):
    return spark.createDataFrame(to_table(name, records), LOG_SCHEMAS[name])


def write_logs(data_dir, **logs):
    """Append one Parquet file to each named log and return the data directory."""
    for name, records in logs.items():
        log_dir = Path(data_dir, f"{name}.parquet")
        log_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(to_table(name, records), log_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_records(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
