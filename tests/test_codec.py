"""Tests for decoding, encoding and flattening self-describing records."""

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import ArrayType, IntegerType

from changeloom.functions.typed import type_tag
from changeloom.jobs import record_lists, records, topics
from changeloom.model import payload_fields
from changeloom.operators.records import (
    decode_lists,
    decode_records,
    decode_typed,
    encode_typed,
    with_encoded_value,
)
from changeloom.sources.files import read_log
from tests.support import replay
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    output,
    collect_rows,
    reference_rows,
)
from tests.support.logs import envelope, raw_record, read_records, to_frame, write_logs
from tests.support.odd_logs import MALFORMED_TOPICS

# Synthetic, intentionally corrupt record values.
CORRUPT_VALUES = {
    "empty": b"",
    "cut off": b'{"Columns":{"a":{"Type":"long","Value":1}}',
    "not UTF-8": b'{"Columns":{"a":{"Type":"string","Value":"\xff"}}}',
    "no columns": b'{"Operation":"UPDATE"}',
    "JSON null": b"null",
    "a list": b'[{"Columns":{}}]',
    "trailing text": b'{"Columns":{}} and more',
    "two records": b'{"Columns":{}}{"Columns":{}}',
    "a member after the end": b'{"Columns":{}},"x":1',
    "an end and a new start": b'{"Columns":{}}},"members":{"x":{"Columns":{}}',
    "a sub-record in a string": rb'{"Columns":{},"SubMessage":{"a":"{\"Columns\":{}}"}}',
    "single quotes": b"{'Columns':{}}",
    "columns as a list": b'{"Columns":[]}',
    "a column without a cell": b'{"Columns":{"a":1}}',
    "a column twice": b'{"Columns":{"a":{"Type":"t","Value":1},"a":{"Type":"t","Value":2}}}',
    "an object as value": b'{"Columns":{"a":{"Type":"t","Value":{"b":1}}}}',
    "a list as value": b'{"Columns":{"a":{"Type":"t","Value":[1]}}}',
    "a leading zero": b'{"Columns":{"a":{"Type":"t","Value":01}}}',
    "a bad sub-record": b'{"Columns":{},"SubMessage":{"a":{"Columns":{},"SubMessage":{"b":1}}}}',
}
# Maps the JSON literal in a Value field to its expected decoded text.
VALUE_TEXTS = {
    "1.50": "1.50",
    "2.0": "2.0",
    "-0": "-0",
    "1e-05": "1e-05",
    "9" * 45: "9" * 45,
    "true": "true",
    '"true"': "true",
    "null": None,
    '""': "",
    '"[1]"': "[1]",
    '"#b1"': "#b1",
    r'"\u0023s"': "#s",
    r'"\u007b\"Value\": 1}"': '{"Value": 1}',
    r'"\ud83d\ude00\n\\"': "😀\n\\",
}


def encoded_log(spark, values):
    rows = [
        raw_record(offset, "t", key, value)
        for offset, (key, value) in enumerate(values.items())
    ]
    return to_frame(spark, "topic_records", rows)


def objects_in(value):
    if isinstance(value, dict):
        return 1 + sum(map(objects_in, value.values()))
    return sum(map(objects_in, value)) if isinstance(value, list) else 0


def test_invalid_envelopes_are_flagged_as_corrupt(spark):
    values = {
        **CORRUPT_VALUES,
        "tombstone": None,
        "least": b' {"Columns": {}, "Other": [1]}\n',
    }
    reasons = collect_by_key(decode_records(encoded_log(spark, values)), "reason")
    assert reasons == {
        **dict.fromkeys(CORRUPT_VALUES, "corrupt"),
        "tombstone": None,
        "least": None,
    }


@pytest.mark.parametrize("member", ['"Value":', '"Value" \n:\t', r'"V\u0061lue":'])
def test_round_trip_preserves_value_text_and_json_type(spark, member):
    values = {
        literal: f'{{"Columns":{{"Value":{{{member}{literal},"Type":"t"}}}}}}'.encode()
        for literal in VALUE_TEXTS
    }
    decoded_df = decode_records(encoded_log(spark, values))
    for row in collect_rows(with_encoded_value(decoded_df)):
        literal = row["record_key"]
        assert dict(row["cells"])["Value"]["value"] == VALUE_TEXTS[literal]
        actual, expected = (
            json.loads(value, parse_float=list, parse_int=list)
            for value in (row["record_value"], values[literal])
        )
        assert actual == expected


def test_null_list_is_empty_and_list_with_invalid_element_is_corrupt(spark):
    values = {
        "null": None,
        "two": [envelope()] * 2,
        "mixed": [envelope(), 1],
        "one": envelope(),
    }
    values["trailing"] = b'[],"x":1'
    lists_df = decode_lists(encoded_log(spark, values)).selectExpr(
        "*", "array_size(elements) AS size"
    )
    assert collect_by_key(lists_df, "size") == {
        **dict.fromkeys(values),
        "null": 0,
        "two": 2,
    }


def test_round_trip_preserves_typed_rows(spark):
    timestamp = datetime(1901, 2, 3, 4, 5, 6, 7000, tzinfo=UTC)
    header_schema = (
        "tombstone boolean, op string, changed_at timestamp, primary_keys array<string>"
    )
    payload_schema = "`a.b` string, n long, x double, at timestamp, bytes binary, price decimal(30, 2)"
    values = (
        '"\n😀',
        2**63 - 1,
        float("nan"),
        timestamp,
        b"\x00\xff",
        Decimal("9" * 25 + ".10"),
    )
    rows = [
        (False, "DELETE", timestamp, ["n"], *values),
        (False, *[None] * 9),
        (True, *[None] * 9),
    ]
    log_df = spark.createDataFrame(rows, f"{header_schema}, {payload_schema}")
    assert_same_rows(
        collect_rows(decode_typed(encode_typed(log_df), payload_fields(log_df))),
        collect_rows(log_df),
    )


def test_type_tag_rejects_nested_types():
    with pytest.raises(ValueError, match="array<int>"):
        type_tag(ArrayType(IntegerType()))


def test_encoded_records_are_envelopes_without_null_columns(spark, odd_dir):
    for row in collect_rows(records.encode_change_records(spark, odd_dir)):
        if row["column_types"] is None:
            assert row["record_value"] is None
            continue
        parsed = json.loads(row["record_value"])
        values = replay.envelope_values(parsed)
        assert None not in (*parsed.values(), *values.values())
        assert (parsed.get("Operation"), values.get("name")) == (row["op"], row["name"])
        assert values.get("balance_cents") == row["balance_cents"]


def test_encoded_lists_are_pretty_printed_arrays_with_all_columns(spark, odd_dir):
    for row in collect_rows(record_lists.encode_record_lists(spark, odd_dir)):
        assert row["record_value"].startswith(b'[\n  {\n    "')
        actual = [
            replay.envelope_values(element)
            for element in json.loads(row["record_value"])
        ]
        assert actual == [
            {"personid": row["personid"], **member} for member in row["members"]
        ]


def test_flattened_documents_match_recursive_reference(spark, data_dir):
    valid_records = replay.decoded(read_records(data_dir, "topic_records"))
    expected = []
    for topic in {row["topic"] for row in valid_records}:
        for key, row in replay.table(
            [row for row in valid_records if row["topic"] == topic]
        ).items():
            document = replay.flattened(row["envelope"], keep_nulls=False)
            metadata = {
                "member_names": sorted(document),
                "nested_count": objects_in(document) - 1,
            }
            expected.append(
                {"topic": topic, "record_key": key, "document": document, **metadata}
            )

    actual = collect_rows(records.flatten_records_to_json(spark, data_dir))
    assert_same_rows(
        [{**row, "document": json.loads(row["document"])} for row in actual], expected
    )


def test_unknown_column_fields_do_not_change_json_type(spark, tmp_path):
    columns = {
        "text": {"Type": "t", "Value": "a b", "#bare": True},
        "number": {"Type": "t", "Value": 1, "#bare": "note"},
        "#bare": {"Type": "t", "Value": "#b}"},
    }
    data_dir = write_logs(
        tmp_path, topic_records=[raw_record(1, "t", "k", {"Columns": columns})]
    )
    (row,) = collect_rows(records.flatten_records_to_json(spark, data_dir))
    assert json.loads(row["document"]) == {"text": "a b", "number": 1, "#bare": "#b}"}


def test_sub_records_have_no_depth_limit(spark, tmp_path):
    leaf_json = json.dumps(envelope(text='"}]\\', number=0.5))
    nesting_prefix = (
        '{"Columns":{},"SubMessages":{"in":[{"Columns":{},"SubMessage":{"on":'
    )
    value = nesting_prefix * 500 + leaf_json + '}}],"none":[]}}' * 500
    data_dir = write_logs(
        tmp_path, topic_records=[raw_record(1, "t", "k", value.encode())]
    )

    (row,) = collect_rows(records.flatten_records_to_json(spark, data_dir))
    expected = (
        '{"in":[{"on":' * 500
        + r'{"text":"\"}]\\","number":0.5}'
        + '}],"none":[]}' * 500
    )
    assert ("".join(row["document"].split()), row["nested_count"]) == (expected, 1000)
    paths = dict(
        records.unnest_sub_records(spark, data_dir).select("depth", "path").collect()
    )
    assert paths == {
        depth: "/".join((["in[0]", "on"] * 500)[:depth]) for depth in range(1, 1001)
    }


def test_sub_records_are_found_under_an_escaped_json_key(spark, tmp_path):
    escaped = rb'{"Columns":{},"Sub\u004dessage":{"a":{"Columns":{}}}}'
    data_dir = write_logs(tmp_path, topic_records=[raw_record(1, "t", "k", escaped)])
    assert collect_by_key(records.unnest_sub_records(spark, data_dir), "path") == {
        "k": "a"
    }


def test_every_record_is_either_valid_or_quarantined(spark, odd_dir, out):
    topics.validate_change_records(spark, odd_dir, out)
    output_rows = collect_rows(output(spark, out, "records")) + collect_rows(
        output(spark, out, "quarantine")
    )
    distinct_df = read_log(spark, odd_dir, "topic_records").drop("logged_at").distinct()
    assert_same_rows(output_rows, collect_rows(distinct_df))


def test_decoding_quarantines_corrupt_records_with_raw_bytes(spark, odd_dir, out):
    records.decode_record_columns(spark, odd_dir, out)
    invalid_rows = reference_rows("validate_change_records", odd_dir)
    corrupt_rows = [row for row in invalid_rows if row["reason"] == "corrupt"]
    assert_same_rows(collect_rows(output(spark, out, "quarantine")), corrupt_rows)


def test_malformed_topic_names_are_reported(spark, odd_dir, out):
    topics.topic_tables(spark, odd_dir, out)
    reported = collect_rows(output(spark, out, "misnamed_topics"))
    assert {row["topic"] for row in reported} == set(MALFORMED_TOPICS)
