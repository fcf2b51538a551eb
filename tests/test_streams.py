"""Tests for streaming jobs: micro-batch boundaries, arrival order, restarts and per-batch output."""

import json
import random
from datetime import timedelta
from functools import partial
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from changeloom.cli import discover_all_jobs
from changeloom.jobs import (
    addresses,
    anonymize,
    attachments,
    attributes,
    documents,
    tables,
    tenants,
    topics,
)
from changeloom.jobs.sql import find_statement_name
from changeloom.sinks.tables import KeyedTable
from changeloom.sources.files import stream_source
from changeloom.sources.schemas import DOCUMENT_SOURCES, LOG_SCHEMAS
from changeloom.streaming.application import StreamConfig, StreamRun
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    output,
    collect_rows,
    reference_rows,
)
from tests.support.logs import (
    START,
    envelope,
    raw_record,
    record,
    tombstone,
    write_logs,
)
from tests.support.odd_logs import MALFORMED_TOPICS
from tests.support.prefetch import prefetched
from tests.support.runs import StreamRunner
from tests.support.stops import stopping_at

STREAMING_JOBS = {
    name: job
    for name, job in discover_all_jobs().items()
    if "application" in job.__annotations__ and find_statement_name(name)
}
# One job that maintains a table and one that maintains lists, keyed by output name.
PERSON_STREAMS = {
    "persons": tables.live_person_table_stream,
    "documents": documents.person_documents_stream,
}


def get_record_keys_by_owner(rows_by_owner):
    return {
        owner: rows and [row["record_key"] for row in rows]
        for owner, rows in rows_by_owner.items()
    }


@pytest.fixture(scope="module")
def rows_after_three_batches(request, spark, odd_logs, tmp_path_factory):
    """Run each stream on randomly ordered edge-case logs, restarting after the first batch."""

    def run_in_three_batches(name):
        rng, job_dir = random.Random(name), root / name
        shuffled_logs = {
            log: rng.sample(records, len(records)) for log, records in odd_logs.items()
        }
        batches = [
            {log: records[start::3] for log, records in shuffled_logs.items()}
            for start in range(3)
        ]
        job = partial(
            STREAMING_JOBS[name],
            spark,
            destination=f"{job_dir}/out",
            application=config,
        )
        job(write_logs(job_dir, **batches[0]))
        write_logs(job_dir, **batches[1])
        return collect_rows(job(write_logs(job_dir, **batches[2])))

    root = tmp_path_factory.mktemp("thirds")
    config = StreamConfig(max_files_per_batch=1)
    yield from prefetched(request, run_in_three_batches)


def test_live_table_publishes_one_change_per_key_and_ignores_stale_records(
    spark, tmp_path
):
    runner = StreamRunner(spark, tmp_path, tables.live_person_table_stream, "persons")
    initial_records = [
        record(1, "a", name="old"),
        record(2, "a", name="new"),
        record(3, "b", name="b"),
    ]
    published_df = runner.deliver(
        person_log=[*initial_records, record(4, "never", "DELETE")]
    )
    assert collect_by_key(published_df, "name") == {"a": "new", "b": "b"}

    published_df = runner.deliver(
        person_log=[*initial_records, record(5, "b", "COMMIT")]
    )
    assert collect_by_key(published_df, "deleted") == {"b": True}

    assert runner.deliver(person_log=initial_records).isEmpty()
    assert collect_by_key(runner.output.live(), "name") == {"a": "new"}


def test_joined_row_is_retracted_on_delete_and_restored_on_reinsert(spark, tmp_path):
    runner = StreamRunner(
        spark, tmp_path, addresses.join_links_addresses_stream, "pairs"
    )
    assert runner.deliver(
        person_address_log=[record(1, "A", personid="P")], address_log=[]
    ).isEmpty()
    assert collect_by_key(
        runner.deliver(address_log=[record(1, "A", city="x")]), "city"
    ) == {"A": "x"}
    assert collect_by_key(
        runner.deliver(person_address_log=[tombstone(2, "A")]), "deleted"
    ) == {"A": True}
    assert collect_by_key(
        runner.deliver(person_address_log=[record(3, "A")]), "city"
    ) == {"A": "x"}


def test_join_emits_no_tombstone_for_key_that_never_matched(spark, tmp_path):
    runner = StreamRunner(
        spark, tmp_path, addresses.join_links_addresses_stream, "pairs"
    )
    insert_then_delete = [record(1, "A"), tombstone(2, "A")]
    runner.deliver(person_address_log=[record(1, "A")], address_log=insert_then_delete)
    assert runner.deliver(address_log=[tombstone(3, "A")]).isEmpty()


def test_misrouted_address_update_emits_tombstone(spark, tmp_path):
    runner = StreamRunner(spark, tmp_path, addresses.nest_geocode_stream, "addresses")
    published_df = runner.deliver(
        address_log=[record(1, "A")], geocode_log=[record(1, "A")]
    )
    assert collect_by_key(published_df, "outcome") == {"A": "nested"}
    assert collect_by_key(
        runner.deliver(geocode_log=[tombstone(2, "A")]), "outcome"
    ) == {"A": "plain"}
    published_df = runner.deliver(address_log=[record(2, "A", latitude=1.0)])
    assert collect_by_key(published_df, "deleted") == {"A": True}


def test_reassigned_link_publishes_only_old_and_new_owner_lists(spark, tmp_path):
    runner = StreamRunner(spark, tmp_path, addresses.address_lists_stream, "lists")
    runner.deliver(
        person_address_log=[record(1, "A", personid="P"), record(2, "B", personid="R")],
        address_log=[record(1, "A"), record(2, "B"), record(3, "C")],
    )
    link_updates = [
        record(3, "A", personid="Q"),
        record(4, "B", personid="R"),
        record(5, "C"),
    ]
    published_df = runner.deliver(person_address_log=link_updates)
    assert get_record_keys_by_owner(collect_by_key(published_df, "addresses")) == {
        "P": [],
        "Q": ["A"],
    }
    assert collect_by_key(output(spark, runner.out, "set_aside"), "reason") == {
        "C": "null_owner"
    }

    published_df = runner.deliver(person_address_log=[record(6, "C", personid="Q")])
    assert get_record_keys_by_owner(collect_by_key(published_df, "addresses")) == {
        "Q": ["A", "C"]
    }
    assert collect_by_key(output(spark, runner.out, "set_aside"), "deleted") == {
        "C": True
    }


def test_obsolete_pages_are_retracted(spark, tmp_path):
    def collect_keys_by_page(published_df):
        return get_record_keys_by_owner(
            {row["page"]: row["addresses"] for row in collect_rows(published_df)}
        )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.iterdir())
    job = partial(documents.person_documents_stream, page_size=2)
    runner = StreamRunner(spark, tmp_path, job, "documents")
    links = [record(offset, key, personid="P") for offset, key in enumerate("ABCDE")]
    first_df = runner.deliver(
        person_log=[record(1, "P")], person_address_log=links, address_log=links
    )
    assert collect_keys_by_page(first_df) == {1: ["A", "B"], 2: ["C", "D"], 3: ["E"]}

    second_df = runner.deliver(address_log=[tombstone(9, "A")])
    assert collect_keys_by_page(second_df) == {1: ["B", "C"], 2: ["D", "E"], 3: None}
    assert collect_keys_by_page(runner.output.live()) == {1: ["B", "C"], 2: ["D", "E"]}

    assert collect_keys_by_page(runner.deliver(person_log=[tombstone(2, "P")])) == {
        1: None,
        2: None,
    }
    assert runner.output.live().isEmpty()
    assert set(checkpoint_dir.iterdir()) == scratch_before

    runner.job = documents.person_documents_stream
    with pytest.raises(ValueError, match="has to be rebuilt"):
        runner.deliver(person_log=[record(3, "P")])


def test_change_publishes_only_affected_shard(spark, tmp_path):
    runner = StreamRunner(
        spark,
        tmp_path,
        partial(addresses.address_list_shards_stream, shards=8),
        "shards",
    )
    keys = [f"A{index}" for index in range(80)]
    links = [record(offset, key, personid="P") for offset, key in enumerate(keys)]
    edge_case_links = [record(90, None, personid="P"), links[0]]
    shards = collect_rows(
        runner.deliver(person_address_log=links + edge_case_links, address_log=links)
    )
    shard_by_key = {
        pair["record_key"]: row["shard"] for row in shards for pair in row["addresses"]
    }
    assert sorted(shard_by_key) == sorted(keys)
    assert len(shards) == 8
    assert sum(row["address_count"] for row in shards) == 80

    (changed_shard,) = collect_rows(
        runner.deliver(address_log=[record(99, "A7", "DELETE")])
    )
    remaining_keys = [
        key for key in keys if shard_by_key[key] == shard_by_key["A7"] and key != "A7"
    ]
    assert [pair["record_key"] for pair in changed_shard["addresses"]] == sorted(
        remaining_keys
    )


def test_batch_file_count_does_not_grow_with_shard_count(spark, tmp_path):
    runner = StreamRunner(
        spark, tmp_path, addresses.address_list_shards_stream, "shards"
    )
    links = [record(offset, f"A{offset}", personid="P") for offset in range(100)]
    shards = collect_rows(runner.deliver(person_address_log=links, address_log=links))
    assert sum(row["address_count"] for row in shards) == 100
    assert len({row["shard"] for row in shards}) > 90

    files = list(Path(runner.output.path).rglob("*.parquet"))
    assert len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_output_partitioned_by_shard_still_accepts_upserts(spark, out):
    def create_shards_df(text, count):
        return spark.range(count).selectExpr("int(id) AS shard", f"'{text}' AS text")

    KeyedTable(spark, out, ["shard"], partition_by=["shard"]).replace(
        create_shards_df("old", 2)
    )
    table = KeyedTable(spark, out, ["shard"])
    table.upsert(create_shards_df("new", 1))
    assert {row["shard"]: row["text"] for row in collect_rows(table.read())} == {
        0: "new",
        1: "old",
    }


def test_merged_shards_match_address_lists(spark, data_dir):
    addresses_by_owner = {}
    get_record_key = itemgetter("record_key")
    for shard in collect_rows(addresses.address_list_shards_stream(spark, data_dir)):
        addresses_by_owner.setdefault(shard["personid"], []).extend(shard["addresses"])
    merged_rows = [
        {
            "personid": owner,
            "address_count": len(pairs),
            "addresses": sorted(pairs, key=get_record_key),
        }
        for owner, pairs in addresses_by_owner.items()
    ]
    assert_same_rows(merged_rows, reference_rows("address_lists", data_dir))


def test_child_records_are_buffered_until_parent_arrives_and_retained_after_delete(
    spark, tmp_path
):
    runner = StreamRunner(
        spark, tmp_path, documents.person_documents_stream, "documents"
    )
    child_records = [record(1, "A", personid="P")]
    assert runner.deliver(
        person_log=[], person_address_log=child_records, address_log=child_records
    ).isEmpty()

    published_df = runner.deliver(person_log=[record(1, "P")])
    assert get_record_keys_by_owner(collect_by_key(published_df, "addresses")) == {
        "P": ["A"]
    }

    (deleted_row,) = collect_rows(runner.deliver(person_log=[record(2, "P", "DELETE")]))
    assert (deleted_row["deleted"], deleted_row["document"]) == (True, None)

    published_df = runner.deliver(person_log=[record(3, "P")])
    assert get_record_keys_by_owner(collect_by_key(published_df, "addresses")) == {
        "P": ["A"]
    }
    changes_df = runner.output.changes().orderBy("commit")
    assert [row["action"] for row in collect_rows(changes_df)] == [
        "insert",
        "delete",
        "insert",
    ]


def test_distinguishes_absent_from_empty_lists_and_skips_tombstones_for_unpublished_persons(
    spark, tmp_path
):
    runner = StreamRunner(
        spark, tmp_path, documents.person_documents_stream, "documents"
    )
    persons = [record(1, "P"), record(2, "Q"), tombstone(3, "never")]
    child_records = [record(1, "A", personid="P")]
    first_df = runner.deliver(
        person_log=persons, person_address_log=child_records, address_log=child_records
    )
    assert collect_by_key(first_df, "document") == {
        "P": '{"addresses":[{"personid":"P"}]}',
        "Q": "{}",
    }

    second_df = runner.deliver(
        person_log=[tombstone(4, "never")], address_log=[tombstone(2, "A")]
    )
    (updated_row,) = collect_rows(second_df)
    assert (updated_row["document"], updated_row["addresses"]) == (
        '{"addresses":[]}',
        None,
    )


def test_state_accesses_per_batch_are_independent_of_state_size(
    spark, tmp_path, monkeypatch
):
    def count_second_batch_state_accesses(size):
        runner = StreamRunner(
            spark, tmp_path / str(size), addresses.address_lists_stream, "lists"
        )
        links = [record(n, f"A{n}", personid=f"P{n // 2}") for n in range(size)]
        runner.deliver(person_address_log=links, address_log=links)
        link_updates = [record(size + n, f"A{n}", personid="Q") for n in range(20)]
        assert runner.deliver(person_address_log=link_updates).count() == 11
        state_operators = queries[-1].lastProgress.stateOperators
        return sum(
            op.customMetrics["rocksdbGetCount"] + op.numRowsUpdated
            for op in state_operators
        )

    def capture_and_await_queries(run):
        queries.extend(run._queries)
        original_await_queries(run)

    queries = []
    original_await_queries = StreamRun._await_queries
    monkeypatch.setattr(StreamRun, "_await_queries", capture_and_await_queries)
    assert (
        count_second_batch_state_accesses(100)
        == count_second_batch_state_accesses(1000)
        > 0
    )


def test_anonymized_topic_ignores_record_redelivered_after_tombstone(spark, tmp_path):
    runner = StreamRunner(spark, tmp_path, anonymize.anonymize_topics_stream, "topics")
    topic = "REPLICATION-acme-production-PERSON"
    person = envelope(keys=["id"])
    upserts = [raw_record(1, topic, "P", person), raw_record(3, topic, "Q", person)]
    first_df = runner.deliver(topic_records=[*upserts, raw_record(2, topic, "P", None)])
    assert collect_by_key(first_df, "deleted") == {"P": True, "Q": False}

    assert runner.deliver(
        topic_records=[*upserts, raw_record(0, topic, "Q", None)]
    ).isEmpty()
    assert collect_by_key(runner.output.read(), "log_offset") == {"P": 2, "Q": 3}
    assert collect_by_key(runner.output.live(), "topic") == {
        "Q": "acme-production-ANONPERSON"
    }


def test_downstream_job_reads_only_committed_anonymizer_output(spark, tmp_path):
    runner = StreamRunner(
        spark, tmp_path, anonymize.anonymized_person_documents_stream, "ANONJOINED"
    )
    make_person = partial(record, primary_keys=["personid"], name="Ann")
    first_df = runner.deliver(
        person_log=[make_person(1, "P")], person_address_log=[], address_log=[]
    )
    assert collect_by_key(first_df, "name") == {"P": "xxx"}

    # Simulate an uncommitted file left behind by an interrupted task.
    (orphan_file,) = Path(
        write_logs(tmp_path / "stray", person_log=[make_person(5, "half")])
    ).glob("*/*")
    Path(runner.out, "ANONPERSON", "changeloom", orphan_file.name).write_bytes(
        orphan_file.read_bytes()
    )
    with stopping_at("ANONJOINED"), pytest.raises(StreamingQueryException):
        runner.deliver(person_log=[make_person(2, "Q"), tombstone(3, "P")])
    assert collect_by_key(runner.deliver(), "action") == {"P": "delete", "Q": "insert"}

    with pytest.raises(ValueError, match="not a log"):
        stream_source(spark, runner.output.path, LOG_SCHEMAS["person_log"])


def test_deleting_attribute_restores_overridden_value(spark, tmp_path):
    def deliver_and_get_email(**logs):
        fields = collect_by_key(runner.deliver(**logs), "fields")["P"]
        return next(field["value"] for field in fields if field["name"] == "email")

    runner = StreamRunner(spark, tmp_path, attributes.fold_attributes_stream, "persons")
    rows = [
        record(1, "first", personid="P", attr_name="email", attr_value="one"),
        record(2, "second", personid="P", attr_name="EMAIL", attr_value="two"),
    ]
    assert (
        deliver_and_get_email(
            person_log=[record(1, "P", email="own")], attribute_log=rows
        )
        == "two"
    )
    assert deliver_and_get_email(attribute_log=[tombstone(3, "second")]) == "one"
    assert (
        deliver_and_get_email(attribute_log=[record(4, "first", personid="P")]) == "own"
    )


def test_merging_attributes_batches_state_writes_across_persons(
    spark, tmp_path, monkeypatch
):
    def make_attribute(offset, person_id, value):
        columns = {"personid": person_id, "attr_name": "about", "attr_value": value}
        return record(
            offset,
            f"{person_id}/{offset}",
            logged_at=START + timedelta(offset),
            **columns,
        )

    def deliver_and_get_values(**logs):
        fields_by_person = collect_by_key(runner.deliver(**logs), "fields")
        return {
            person_id: fields[0]["value"]
            for person_id, fields in fields_by_person.items()
        }

    def capture_and_await_queries(run):
        queries.extend(run._queries)
        original_await_queries(run)

    queries = []
    original_await_queries = StreamRun._await_queries
    monkeypatch.setattr(StreamRun, "_await_queries", capture_and_await_queries)
    runner = StreamRunner(spark, tmp_path, attributes.fold_attributes_stream, "persons")
    keys = [f"P{index}" for index in range(3000)]
    persons = [record(offset, key) for offset, key in enumerate(keys)]
    original_attributes = [
        make_attribute(offset, key, key * 200) for offset, key in enumerate(keys)
    ]
    overrides = [
        make_attribute(offset, key, "new") for offset, key in enumerate(keys, 3000)
    ]
    first_values = deliver_and_get_values(
        person_log=persons, attribute_log=original_attributes + overrides
    )
    assert first_values == dict.fromkeys(keys, "new")

    state_operators = queries[-1].lastProgress.stateOperators
    transform_operators = [
        op for op in state_operators if op.operatorName.startswith("transformWithState")
    ]
    assert len(transform_operators) == 2
    assert all(
        0 < op.customMetrics["rocksdbPutCount"] < len(keys) / 4
        for op in transform_operators
    )

    tombstones = [
        tombstone(6000 + row["log_offset"], row["record_key"]) for row in overrides[::7]
    ]
    assert deliver_and_get_values(attribute_log=tombstones) == {
        key: key * 200 for key in keys[::7]
    }


def test_removing_last_document_from_object_publishes_empty_list(spark, tmp_path):
    job = attachments.documents_of_type_stream
    output_name = "_document_PERSON_merge_PERSON"
    runner = StreamRunner(spark, tmp_path, job, output_name)
    runner.deliver(
        document_log=[record(1, "D", objectid="P", objecttype="PERSON", data=b"")]
    )
    type_update = record(2, "D", objectid="P", objecttype="TEAM", data=b"")
    assert (
        json.loads(
            collect_by_key(runner.deliver(document_log=[type_update]), "record_value")[
                "P"
            ]
        )
        == []
    )


def test_tenant_stream_accepts_new_columns_and_quarantines_corrupt_records(
    spark, tmp_path
):
    runner = StreamRunner(
        spark, tmp_path, tenants.tenant_person_documents_stream, "documents"
    )
    topic = "REPLICATION-acme-production-PERSON"
    # The corrupt payload is synthetic test data.
    corrupt_record = raw_record(9, topic, "P", b"upstream timeout")
    runner.deliver(
        topic_records=[raw_record(1, topic, "P", envelope(name="Ann")), corrupt_record]
    )
    published_df = runner.deliver(
        topic_records=[raw_record(2, topic, "P", envelope(shoe=41)), corrupt_record]
    )

    assert collect_by_key(published_df, "record_value") == {"P": b'{"shoe":41}'}
    quarantined = collect_by_key(
        output(spark, runner.out, "quarantine"), "record_value"
    )
    assert quarantined == {"P": b"upstream timeout"}
    output_files = Path(runner.out, "documents").glob(
        "*/tenant=acme/deployment=production/*.parquet"
    )
    assert {file.suffixes[-2] for file in output_files} == {".lz4raw"}


def test_event_streams_quarantine_each_corrupt_record_once(spark, odd_dir, out):
    topics.topic_event_streams(spark, odd_dir, out)
    quarantined_df = spark.read.parquet(f"{out}/records/changeloom").filter(
        "verdict = 'quarantine'"
    )
    corrupt_rows = [
        row
        for row in reference_rows("validate_change_records", odd_dir)
        if row["reason"] == "corrupt" and row["topic"] not in MALFORMED_TOPICS
    ]
    assert_same_rows(collect_rows(quarantined_df), corrupt_rows)


@pytest.mark.parametrize("job", PERSON_STREAMS.values())
def test_new_application_name_triggers_full_rebuild(spark, tmp_path, out, job):
    empty_logs = {"person_address_log": [], "address_log": []}
    job(
        spark,
        write_logs(tmp_path / "old", person_log=[record(9, "gone")], **empty_logs),
        out,
    )
    data_dir = write_logs(
        tmp_path / "new", person_log=[record(1, "P", name="Ann")], **empty_logs
    )
    config = StreamConfig("second", state_folder=str(tmp_path / "state"))

    assert collect_by_key(job(spark, data_dir, out, config), "name") == {"P": "Ann"}
    assert (tmp_path / "state" / "second").is_dir()


@pytest.mark.parametrize("name, job", PERSON_STREAMS.items())
def test_stream_accepts_empty_source_dir_but_rejects_missing_path(
    spark, tmp_path, name, job
):
    runner = StreamRunner(spark, tmp_path, job, name)
    with pytest.raises(FileNotFoundError, match="no log at"):
        runner.deliver()
    for log in DOCUMENT_SOURCES:
        (runner.data_dir / f"{log}.parquet").mkdir(parents=True)
    assert runner.deliver().isEmpty()
    assert collect_by_key(
        runner.deliver(person_log=[record(1, "P", name="Ann")]), "name"
    ) == {"P": "Ann"}


def test_rebuild_retracts_person_deleted_since_last_run(spark, tmp_path):
    runner = StreamRunner(
        spark, tmp_path, documents.person_documents_stream, "documents"
    )
    runner.deliver(person_log=[record(1, "P")], person_address_log=[], address_log=[])
    data_dir = write_logs(runner.data_dir, person_log=[tombstone(2, "P")])
    runner.job(spark, data_dir, runner.out, StreamConfig("second"))
    assert collect_by_key(runner.output.last_change(), "action") == {"P": "delete"}


@pytest.mark.parametrize("name, job", PERSON_STREAMS.items())
def test_failure_between_write_and_checkpoint_creates_no_duplicates(
    spark, tmp_path, name, job
):
    runner = StreamRunner(spark, tmp_path, job, name)
    runner.deliver(
        person_log=[record(1, "P", name="old")], person_address_log=[], address_log=[]
    )
    with stopping_at(runner.output.path, after=True), pytest.raises(
        StreamingQueryException
    ):
        runner.deliver(person_log=[record(3, "P", name="new")])

    runner.deliver(person_log=[record(2, "P", name="stale")])
    changes_df = runner.output.changes().orderBy("commit")
    assert [row["name"] for row in collect_rows(changes_df)] == ["old", "new"]
