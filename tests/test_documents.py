"""Tests for JSON documents and their versions against a plain Python replay of the logs."""

import json
from collections import defaultdict
from pathlib import Path

from changeloom.jobs import documents, profiles, tenants
from changeloom.plans.documents import DocumentOptions
from changeloom.sources.files import log_path
from changeloom.sources.schemas import DOCUMENT_SOURCES
from tests.support import replay
from tests.support.compare import collect_by_key, output, collect_rows, reference_rows
from tests.support.logs import START, read_records, record, tombstone, write_logs


def read_source_records(data_dir):
    return [read_records(data_dir, name) for name in DOCUMENT_SOURCES]


def parse_json_values(json_by_key):
    return {
        key: json.loads(text) for key, text in json_by_key.items() if text is not None
    }


def replay_document_versions(logs):
    """Replay the logs one record at a time and return a version for each document change."""
    arrivals = sorted(
        (
            (row["logged_at"], log_index, row["log_partition"], row["log_offset"]),
            row_index,
        )
        for log_index, log in enumerate(logs)
        for row_index, row in enumerate(log)
    )
    versions = defaultdict(list)
    state = [[], [], []]
    previous = {}
    parent_keys = set()
    for (logged_at, log_index, *_), row_index in arrivals:
        state[log_index] = [
            *replay.latest([*state[log_index], logs[log_index][row_index]]).values()
        ]
        parent_keys |= {pair["personid"] for pair in replay.pairs(*state[1:]).values()}
        current = replay.documents(*state)
        for key in current.keys() | previous.keys():
            if current.get(key) != previous.get(key):
                document = (
                    replay.to_published_document(current[key], key in parent_keys)
                    if key in current
                    else None
                )
                versions[key].append((len(versions[key]) + 1, logged_at, document))
        previous = current
    return versions


def reconstruct_document_versions(feed_df):
    """Rebuild the full document versions from the update feed, as a consumer would."""
    versions = defaultdict(list)
    addresses = defaultdict(dict)
    for row in collect_rows(feed_df.orderBy("step")):
        if row["address_key"] is not None:
            addresses[row["record_key"]][row["address_key"]] = row["address"]
        pairs = [
            json.loads(text)
            for _, text in sorted(addresses[row["record_key"]].items())
            if text
        ]
        assert len(pairs) == (row["address_count"] or 0)
        if row["version"]:
            address_field = {} if row["address_count"] is None else {"addresses": pairs}
            document = (
                None if row["deleted"] else json.loads(row["document"]) | address_field
            )
            versions[row["record_key"]].append(
                (row["version"], row["published_at"], document)
            )
    return versions


def test_documents_include_all_person_link_and_address_columns(spark, data_dir, out):
    published_df = documents.person_documents(spark, data_dir, out)
    logs = read_source_records(data_dir)
    expected = {
        key: replay.to_published_document(doc)
        for key, doc in replay.documents(*logs).items()
    }
    assert parse_json_values(collect_by_key(published_df, "document")) == expected

    orphan_keys = {
        key for key, pair in replay.pairs(*logs[1:]).items() if pair["personid"] is None
    }
    reasons = collect_by_key(output(spark, out, "set_aside"), "reason")
    assert reasons == dict.fromkeys(orphan_keys, "null_owner")


def test_streaming_documents_match_batch_documents(spark, odd_dir):
    published_df = documents.person_documents_stream(spark, odd_dir)
    current = replay.documents(*read_source_records(odd_dir))
    expected = {key: replay.to_published_document(doc) for key, doc in current.items()}
    assert parse_json_values(collect_by_key(published_df, "document")) == expected


def test_rerun_overwrites_output_and_options_control_delete_handling(
    spark, tmp_path, out
):
    data_dir = write_logs(
        tmp_path,
        person_log=[
            record(1, "P"),
            record(2, "gone"),
            tombstone(3, "gone"),
            tombstone(4, "never"),
        ],
        person_address_log=[record(1, "A", personid="P")],
        address_log=[record(1, "A", "DELETE", city="x")],
    )
    paths = [log_path(data_dir, name) for name in DOCUMENT_SOURCES]
    first_run_df = documents.publish_person_documents(spark, *paths, out)
    expected_json = '{"addresses":[{"personid":"P","city":"x"}]}'
    assert collect_by_key(first_run_df, "document") == {
        "P": expected_json,
        "gone": None,
    }

    options = DocumentOptions(apply_deletes=True, pretty=True)
    documents.publish_person_documents(spark, *paths, out, options)
    assert collect_by_key(output(spark, out, "documents"), "document") == {
        "P": "{ }",
        "gone": None,
    }


def test_pages_reassemble_into_full_documents(spark, data_dir):
    pages = collect_rows(
        documents.person_document_pages(spark, data_dir, page_size=2).orderBy("page")
    )
    reassembled = {}
    for page in pages:
        document = json.loads(page["document"])
        assert len(document.get("addresses", [])) <= 2
        if page["page"] == 1:
            reassembled[page["record_key"]] = document
        else:
            reassembled[page["record_key"]]["addresses"] += document["addresses"]
    current = replay.documents(*read_source_records(data_dir))
    assert reassembled == {
        key: replay.to_published_document(doc) for key, doc in current.items()
    }
    assert len(pages) > len(reassembled)


def test_update_feed_emits_a_version_per_document_change(spark, data_dir):
    feed_df = documents.person_documents_update_feed(spark, data_dir)
    assert reconstruct_document_versions(feed_df) == replay_document_versions(
        read_source_records(data_dir)
    )


def test_update_feed_is_unchanged_when_hot_keys_are_chunked(crowded_spark, odd_dir):
    feed_df = documents.person_documents_update_feed(crowded_spark, odd_dir)
    assert reconstruct_document_versions(feed_df) == replay_document_versions(
        read_source_records(odd_dir)
    )


def test_update_feed_breaks_timestamp_ties_by_log_position(spark, tmp_path):
    changes = [
        record(3, "P", "DELETE"),
        record(1, "P", "INSERT"),
        record(2, "P", name="Ann"),
    ]
    persons = [{**change, "logged_at": START} for change in changes]
    data_dir = write_logs(
        tmp_path, person_log=persons, person_address_log=[], address_log=[]
    )
    feed_df = documents.person_documents_update_feed(spark, data_dir).orderBy("version")
    assert [row["action"] for row in collect_rows(feed_df)] == [
        "insert",
        "update",
        "delete",
    ]


def test_update_feed_emits_absent_populated_and_empty_list_then_tombstone(
    spark, tmp_path
):
    data_dir = write_logs(
        tmp_path,
        person_log=[record(1, "P"), record(5, "P", "DELETE"), tombstone(6, "P")],
        person_address_log=[record(2, "A", personid="P"), tombstone(4, "A")],
        address_log=[record(3, "A")],
    )
    feed_df = documents.person_documents_update_feed(spark, data_dir).dropna(
        subset="version"
    )
    expected = ["{}", '{"addresses":[{"personid":"P"}]}', '{"addresses":[]}', None]
    assert [
        row["document"] for row in collect_rows(feed_df.orderBy("version"))
    ] == expected


def test_each_snapshot_is_written_to_its_own_partition(spark, odd_dir, out):
    documents.person_documents_as_of(spark, odd_dir, out, documents.MONTH_STARTS[:2])
    assert len(list(Path(out, "snapshots").glob("commit=*/as_of=*"))) == 2


def test_profiles_are_written_as_json_with_tombstones(spark, odd_dir, out):
    profiles.person_profiles(spark, odd_dir, out)
    json_by_key = collect_by_key(output(spark, out, "profiles"), "document")
    for profile in reference_rows("person_profiles", odd_dir):
        document = json.loads(json_by_key.pop(profile["record_key"]))
        for name in ("addresses", "documents", "attributes"):
            assert len(document.get(name, [])) == len(profile[name] or [])
    deleted_rows = [
        row for row in reference_rows("person_documents", odd_dir) if row["deleted"]
    ]
    assert json_by_key == {row["record_key"]: None for row in deleted_rows}


def test_profile_children_with_null_parent_key_or_name_are_rejected(
    spark, tmp_path, out
):
    data_dir = write_logs(
        tmp_path,
        person_log=[],
        geocode_log=[],
        person_address_log=[record(1, "k")],
        address_log=[record(1, "k")],
        document_log=[record(1, "k", objecttype="PERSON", data=b"")],
        attribute_log=[
            record(1, "k", attr_name="shoe"),
            record(2, "nameless", personid="P"),
        ],
    )
    profiles.person_profiles(spark, data_dir, out)
    rejected_df = output(spark, out, "set_aside").select(
        "list_name", "record_key", "reason"
    )
    assert sorted(rejected_df.collect()) == [
        ("addresses", "k", "null_owner"),
        ("attributes", "k", "null_owner"),
        ("attributes", "nameless", "null_name"),
        ("documents", "k", "null_owner"),
    ]


def test_tenant_documents_preserve_source_values(spark, data_dir, out):
    by_topic = defaultdict(list)
    for row in replay.decoded(read_records(data_dir, "topic_records")):
        by_topic[row["topic"]].append(row)

    published = collect_rows(tenants.tenant_person_documents(spark, data_dir, out))
    assert published
    for row in published:
        prefix = f"REPLICATION-{row['tenant']}-{row['deployment']}-"
        logs = (
            by_topic[prefix + name] for name in ("PERSON", "PERSONADDRESS", "ADDRESS")
        )
        expected = replay.documents(*logs)[row["record_key"]]
        pairs = list(expected.pop("addresses").values())
        assert json.loads(row["document"]) == expected | (
            {"addresses": pairs} if pairs else {}
        )

    assert (
        not output(spark, out, "documents")
        .filter("deleted AND record_value IS NULL")
        .isEmpty()
    )
    assert {
        row["reason"] for row in collect_rows(output(spark, out, "quarantine"))
    } == {"corrupt"}


def test_rosters_are_written_as_envelopes_with_member_sub_records(spark, odd_dir, out):
    tenants.team_rosters(spark, odd_dir, out)
    output_rows = collect_rows(output(spark, out, "topics"))
    assert any(row["members"] for row in output_rows)
    for row in output_rows:
        assert row["topic"] == f"{row['tenant']}-{row['deployment']}-TEAMROSTER"
        members = json.loads(row["record_value"])["SubMessages"].get("members", [])
        names = [replay.envelope_values(member).get("name") for member in members]
        assert names == [member["name"] for member in row["members"] or []]
