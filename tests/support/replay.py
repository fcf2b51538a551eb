"""Brute-force reference implementation of the tables and documents in plain Python."""

import json
import math
from datetime import datetime
from functools import partial

from changeloom.sources.schemas import ADDRESS, LINK, PERSON


def latest(records):
    """Return the latest record for each non-null key, by log partition and offset."""
    ordered = sorted(
        records, key=lambda record: (record["log_partition"], record["log_offset"])
    )
    return {
        record["record_key"]: record
        for record in ordered
        if record["record_key"] is not None
    }


def table(records, removing=("COMMIT", "DELETE")):
    """Return each key's latest record, unless it is a tombstone or its op is in ``removing``."""
    return {
        key: record
        for key, record in latest(records).items()
        if not record["tombstone"] and record["op"] not in removing
    }


def pairs(links, addresses):
    """Join links to addresses and merge their payloads in key order, keeping DELETE records."""
    addresses_by_key = table(addresses, removing=["COMMIT"])
    return {
        key: _payload(addresses_by_key[key], ADDRESS) | _payload(link, LINK)
        for key, link in sorted(table(links, removing=["COMMIT"]).items())
        if key in addresses_by_key
    }


def documents(persons, links, addresses):
    """Return each live person's payload, with its link-address pairs by key under ``addresses``."""
    docs = {
        key: {**_payload(row, PERSON), "addresses": {}}
        for key, row in table(persons).items()
    }
    for key, pair in pairs(links, addresses).items():
        if pair.get("personid") in docs:
            docs[pair["personid"]]["addresses"][key] = pair
    return docs


def to_published_document(document, keep_empty_list=False):
    """Convert a typed document to its JSON form, omitting nulls and, by default, an empty list."""
    pairs = [_without_nulls(pair) for pair in document["addresses"].values()]
    return _without_nulls(
        {**document, "addresses": pairs if pairs or keep_empty_list else None}
    )


def decoded(records):
    """Return the valid records of an encoded log, with the parsed ``envelope`` and its header."""
    valid_records = []
    for record in records:
        value = record["record_value"]
        try:
            envelope = {"Columns": {}} if value is None else json.loads(value.decode())
        except ValueError:
            continue
        if isinstance(envelope, dict) and "Columns" in envelope:
            header = {"tombstone": value is None, "op": envelope.get("Operation")}
            valid_records.append({**record, **header, "envelope": envelope})
    return valid_records


def envelope_values(envelope):
    return {name: column["Value"] for name, column in envelope["Columns"].items()}


def flattened(envelope, keep_nulls=True):
    """Recursively flatten an envelope into a plain document."""
    flatten = partial(flattened, keep_nulls=keep_nulls)
    columns = {
        n: v
        for n, v in envelope_values(envelope).items()
        if keep_nulls or v is not None
    }
    objects = {
        name: flatten(sub) for name, sub in envelope.get("SubMessage", {}).items()
    }
    arrays = {
        name: [*map(flatten, subs)]
        for name, subs in envelope.get("SubMessages", {}).items()
    }
    return columns | objects | arrays


def _payload(record, fields):
    if "envelope" in record:
        return envelope_values(record["envelope"])
    return {field.name: _json_value(record.get(field.name)) for field in fields}


def _json_value(value):
    if isinstance(value, datetime):
        return value.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return (
        json.dumps(value)
        if isinstance(value, float) and not math.isfinite(value)
        else value
    )


def _without_nulls(fields):
    return {name: value for name, value in fields.items() if value is not None}
