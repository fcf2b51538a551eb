"""Tests for masking that a reference query cannot cover: random values, timestamps and writes."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from changeloom.jobs import anonymize
from tests.support import replay
from tests.support.compare import collect_by_key, output, collect_rows
from tests.support.logs import START, raw_record, read_records, record, write_logs

SOURCE = "REPLICATION-acme-production-PERSON"
# Synthetic person data.
COLUMNS = {
    "personid": {"Type": "string", "Value": "P"},
    "name": {"Type": "string", "Value": "Secret 😀"},
    "logins": {"Type": "integer", "Value": 123456},
    "balance": {"Type": "long", "Value": "Secret"},
    "born": {"Type": "date", "Value": 0},
    "photo": {"Type": "binary", "Value": "Secret"},
    "unset": {"Type": "integer", "Value": None},
}
PERSON = {
    "Operation": "DELETE",
    "PrimaryKeys": ["personid"],
    "Columns": COLUMNS,
    "SubMessage": {"partner": {"Columns": COLUMNS}},
}


def is_recent(timestamp):
    return abs(datetime.now(UTC) - timestamp) < timedelta(minutes=10)


def test_masked_numbers_are_independent_of_original_values(spark, tmp_path):
    def get_masked_rows(number):
        values = {"login_count": number, "balance_cents": number, "birth_date": START}
        log = [
            record(offset, f"P{offset}", primary_keys=["id"], **values)
            for offset in range(50)
        ]
        data_dir = write_logs(tmp_path / str(number), person_log=log)
        return collect_rows(
            anonymize.anonymize_persons(spark, data_dir).orderBy("record_key")
        )

    first_rows = get_masked_rows(1)
    second_rows = get_masked_rows(2)
    for column in ("login_count", "balance_cents"):
        assert [row[column] for row in first_rows] == [
            row[column] for row in second_rows
        ]
        assert len({row[column] for row in first_rows}) == 50
    assert all(
        row["birth_date"] == row["changed_at"] and is_recent(row["changed_at"])
        for row in first_rows
    )


def test_rejected_records_are_quarantined_with_a_reason(spark, tmp_path, out):
    log = [record(1, None, primary_keys=["id"]), record(2, "P", primary_keys=[])]
    assert anonymize.anonymize_persons(
        spark, write_logs(tmp_path, person_log=log), out
    ).isEmpty()
    reasons = collect_by_key(output(spark, out, "quarantine/ANONPERSON"), "reason")
    assert reasons == {None: "null_key", "P": "no_primary_key"}


def test_envelope_is_masked_by_type_tag_and_routed_to_target_topic(
    spark, tmp_path, out
):
    log = [
        raw_record(1, SOURCE, "P", PERSON),
        raw_record(1, "people", "Q", PERSON),
        raw_record(1, "other", "R", PERSON),
    ]
    targets = {"PERSON": "ANONPERSON", "people": "masked-people"}
    anonymize.anonymize_topics(
        spark, write_logs(tmp_path, topic_records=log), out, targets
    )
    output_df = output(spark, out, "topics")
    assert collect_by_key(output_df, "topic") == {
        "P": "acme-production-ANONPERSON",
        "Q": "masked-people",
    }

    masked = json.loads(collect_by_key(output_df, "record_value")["P"])
    values = replay.envelope_values(masked)
    assert masked.keys() == {"Timestamp", "Operation", "PrimaryKeys", "Columns"}
    assert masked["Operation"] == "UPDATE"
    assert is_recent(datetime.fromtimestamp(masked["Timestamp"] / 1000, UTC))
    assert values.pop("born") == masked["Timestamp"]
    assert values.pop("logins") in range(-(2**31), 2**31)
    assert isinstance(values.pop("balance"), int)
    assert values == {"personid": "P", "name": "x" * 9, "photo": None, "unset": None}


@pytest.mark.parametrize(
    "job",
    [
        anonymize.anonymize_topics,
        anonymize.anonymize_topics_stream,
        anonymize.anonymize_history_keep_keys,
    ],
)
def test_output_files_do_not_leak_original_values(spark, tmp_path, out, job):
    rejected = [
        raw_record(2, SOURCE, None, PERSON),
        raw_record(3, SOURCE, "P", b"Secret"),
    ]
    job(
        spark,
        write_logs(
            tmp_path, topic_records=[raw_record(1, SOURCE, "P", PERSON), *rejected]
        ),
        out,
    )
    files = Path(out).rglob("*.parquet")
    contents = str([pq.ParquetFile(file).read().to_pylist() for file in files])
    assert "xxxxxxxxx" in contents and "corrupt" in contents
    assert "Secret" not in contents and "123456" not in contents


def test_masked_history_replays_to_the_same_live_keys(spark, odd_dir):
    def get_live_keys(records):
        keyed_records = [
            {**row, "record_key": (row["topic"], row["record_key"])}
            for row in replay.decoded(records)
            if row["topic"].startswith("REPLICATION-") and row["record_key"] is not None
        ]
        return replay.table(keyed_records).keys()

    masked = collect_rows(anonymize.anonymize_history_keep_keys(spark, odd_dir))
    assert get_live_keys(masked) == get_live_keys(
        read_records(odd_dir, "topic_records")
    )
