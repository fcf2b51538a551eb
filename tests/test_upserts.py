"""Tests for upserts: idempotency, failure recovery and the backfill-to-streaming handover."""

import json
from pathlib import Path

import pytest

from changeloom.jobs import documents, tables
from changeloom.jobs.tables import LAST_WEEK
from changeloom.sources.schemas import DOCUMENT_SOURCES
from tests.support import replay
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    output,
    collect_rows,
    reference_rows,
)
from tests.support.logs import write_logs
from tests.support.stops import JobStopped, stopping_at


def filter_logs_by_time(logs, predicate):
    return {
        name: [row for row in rows if predicate(row["logged_at"])]
        for name, rows in logs.items()
    }


@pytest.fixture
def old_dir(odd_logs, tmp_path):
    return write_logs(
        tmp_path / "old", **filter_logs_by_time(odd_logs, lambda ts: ts < LAST_WEEK)
    )


@pytest.fixture
def new_dir(odd_logs, tmp_path):
    return write_logs(
        tmp_path / "new", **filter_logs_by_time(odd_logs, lambda ts: ts >= LAST_WEEK)
    )


def assert_stored_equals_rebuild(spark, output_dir, logs):
    stored = collect_by_key(
        output(spark, output_dir, "documents").filter("NOT deleted"), "document"
    )
    rebuilt = replay.documents(*(logs[name] for name in DOCUMENT_SOURCES))
    assert {
        key: json.loads(document_json) for key, document_json in stored.items()
    } == {
        key: replay.to_published_document(document) for key, document in rebuilt.items()
    }


def test_address_upsert_is_incremental_recoverable_and_idempotent(
    spark, odd_dir, old_dir, new_dir, out
):
    tables.address_table_upsert(spark, old_dir, out)
    initial_rows = collect_rows(output(spark, out, "addresses"))
    with stopping_at("addresses"), pytest.raises(JobStopped):
        tables.address_table_upsert(spark, new_dir, out)
    assert_same_rows(collect_rows(output(spark, out, "addresses")), initial_rows)

    expected = reference_rows("address_table_upsert", odd_dir)
    assert_same_rows(
        collect_rows(tables.address_table_upsert(spark, new_dir, out)), expected
    )
    unchanged_rows = [
        {**row, "action": "keep"} for row in expected if row["action"] != "delete"
    ]
    assert_same_rows(
        collect_rows(tables.address_table_upsert(spark, new_dir, out)), unchanged_rows
    )


def test_document_upsert_is_incremental_and_idempotent(
    spark, odd_logs, odd_dir, old_dir, new_dir, out
):
    documents.person_documents_upsert(spark, old_dir, out)
    changes_df = documents.person_documents_upsert(spark, new_dir, out)
    assert_same_rows(
        collect_rows(changes_df), reference_rows("person_documents_upsert", odd_dir)
    )
    assert documents.person_documents_upsert(spark, new_dir, out).isEmpty()
    assert_stored_equals_rebuild(spark, out, odd_logs)


@pytest.mark.parametrize(
    "table", ["tables", "lists/addresses", "set_aside", "documents"]
)
def test_document_upsert_recovers_from_interrupted_run(
    spark, odd_logs, old_dir, new_dir, out, table
):
    for data_dir in (old_dir, new_dir):
        with stopping_at(table), pytest.raises(JobStopped):
            documents.person_documents_upsert(spark, data_dir, out)
        documents.person_documents_upsert(spark, data_dir, out)
    assert_stored_equals_rebuild(spark, out, odd_logs)


def test_stream_resumes_from_backfill_without_rereading_history(
    spark, odd_logs, odd_dir, old_dir, out
):
    documents.person_documents_backfill_stream(spark, old_dir, out, handover=LAST_WEEK)
    for file in Path(old_dir).glob("*/*.parquet"):
        # Deliberately truncate the historical logs so they cannot be reread.
        file.write_bytes(b"")
    write_logs(old_dir, **filter_logs_by_time(odd_logs, lambda ts: ts >= LAST_WEEK))
    result_df = documents.person_documents_backfill_stream(
        spark, old_dir, out, handover=LAST_WEEK
    )
    assert_same_rows(
        collect_rows(result_df),
        reference_rows("person_documents_backfill_stream", odd_dir),
    )
