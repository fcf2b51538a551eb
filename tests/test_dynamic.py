"""Tests that jobs on raw records of any schema preserve all values and sub-records."""

import json
from collections import defaultdict

import pytest

from changeloom.jobs import dynamic, tenants
from changeloom.plans.dynamic import TEAM_LISTS, FieldMergeSpec, RecordSelection
from tests.support import replay
from tests.support.compare import collect_by_key, output, collect_rows
from tests.support.logs import envelope, raw_record, read_records, write_logs
from tests.support.runs import StreamRunner

ACME_TOPIC_PREFIX = "REPLICATION-acme-production-"
PETS = {"pets": [envelope(kind="[cat]")], "no": []}
PARTNER = {**envelope(name="#1", age=1.5), "SubMessages": PETS}


def envelope_with_partner(**values):
    return {**envelope(**values), "SubMessage": {"partner": PARTNER}}


def read_live_documents(data_dir):
    """Return the flattened live records by topic and key."""
    by_topic = defaultdict(list)
    for row in replay.decoded(read_records(data_dir, "topic_records")):
        by_topic[row["topic"]].append(row)
    documents = {
        topic: {
            key: replay.flattened(row["envelope"])
            for key, row in replay.table(rows).items()
        }
        for topic, rows in by_topic.items()
    }
    return defaultdict(dict, documents)


@pytest.mark.parametrize(
    "job", [tenants.tenant_person_documents, tenants.tenant_person_documents_stream]
)
def test_person_documents_preserve_person_and_address_sub_records(spark, tmp_path, job):
    records = [
        raw_record(
            1, f"{ACME_TOPIC_PREFIX}PERSON", "P", envelope_with_partner(name="n")
        ),
        raw_record(1, f"{ACME_TOPIC_PREFIX}PERSONADDRESS", "A", envelope(personid="P")),
        raw_record(
            1,
            f"{ACME_TOPIC_PREFIX}ADDRESS",
            "A",
            envelope_with_partner(personid="other"),
        ),
    ]
    document = collect_by_key(
        job(spark, write_logs(tmp_path, topic_records=records)), "document"
    )["P"]
    partner = {"name": "#1", "age": 1.5, "pets": [{"kind": "[cat]"}], "no": []}
    pair = {"personid": "P", "partner": partner}
    assert json.loads(document) == {
        "name": "n",
        "partner": partner,
        "addresses": [pair],
    }


def test_lists_contain_full_envelopes_of_selected_type(spark, tmp_path, out):
    photo = envelope_with_partner(kind="photo", bytes="", of="P", unforeseen=True)
    values = {
        "b": photo,
        "a": photo,
        "other type": envelope(kind="text", bytes="", of="P"),
        "no data": envelope(kind="photo", of="P"),
        "no owner": envelope(kind="photo", bytes=""),
        "corrupt": b"made up for the test",
    }
    records = [
        raw_record(offset, f"{ACME_TOPIC_PREFIX}FILE", *item)
        for offset, item in enumerate(values.items())
    ]
    selection = RecordSelection("FILE", "photo", "kind", "bytes", "of")
    data_dir = write_logs(tmp_path, topic_records=records)
    (row,) = collect_rows(
        dynamic.dynamic_lists_of_type(spark, data_dir, out, selection)
    )
    assert (row["of"], json.loads(row["record_value"])) == ("P", [photo, photo])
    assert row["record_value"].startswith(b'[\n  {\n    "')
    assert collect_by_key(output(spark, out, "set_aside"), "reason") == {
        "no owner": "null_owner"
    }
    assert collect_by_key(output(spark, out, "quarantine"), "reason") == {
        "corrupt": "corrupt"
    }


def test_merged_records_are_envelopes_with_parent_sub_records(spark, tmp_path, out):
    records = [
        raw_record(
            1,
            f"{ACME_TOPIC_PREFIX}TEAM",
            "T",
            envelope_with_partner(size="big", name="n"),
        ),
        raw_record(
            2,
            f"{ACME_TOPIC_PREFIX}SETTING",
            "later",
            envelope(team="T", what="SIZE", amount=1.5),
        ),
        raw_record(
            1,
            f"{ACME_TOPIC_PREFIX}SETTING",
            "earlier",
            envelope(team="T", what="Size", amount=11),
        ),
        raw_record(
            3, f"{ACME_TOPIC_PREFIX}SETTING", "nameless", envelope(team="T", amount=0)
        ),
    ]
    merge_spec = FieldMergeSpec("TEAM", "SETTING", "team", "what", "amount")
    dynamic.fold_dynamic_fields(
        spark, write_logs(tmp_path, topic_records=records), out, merge_spec
    )
    json_by_key = collect_by_key(output(spark, out, "records"), "record_value")
    assert json.loads(json_by_key["T"]) == envelope_with_partner(size=1.5, name="n")
    assert collect_by_key(output(spark, out, "set_aside"), "reason") == {
        "nameless": "null_name"
    }


def test_membership_documents_nest_full_records(spark, odd_dir, out):
    live_docs = read_live_documents(odd_dir)
    published = collect_rows(dynamic.tenant_membership_documents(spark, odd_dir, out))
    assert any('"squads"' in row["document"] for row in published)
    for row in published:
        scope, key = f"{row['tenant']}-{row['deployment']}", row["record_key"]
        teams = {
            team_id: {"team": team}
            for team_id, team in live_docs[f"{scope}-TEAMVIEW"].items()
        }
        members = sorted(live_docs[f"REPLICATION-{scope}-league-TEAMMEMBER"].items())
        memberships = [
            m | teams.get(m.get("teamid"), {})
            for _, m in members
            if m.get("personid") == key
        ]
        person = live_docs[f"REPLICATION-{scope}-PERSON"][key]
        assert json.loads(row["document"]) == person | (
            {"memberships": memberships} if memberships else {}
        )
    assert (
        not output(spark, out, "documents")
        .filter("deleted AND record_value IS NULL")
        .isEmpty()
    )


def test_team_documents_update_on_team_and_cross_tenant_list_changes(spark, tmp_path):
    def run_batch(teams=(), lists=()):
        published = collect_rows(
            runner.deliver(topic_records=[*teams], list_records=[*lists])
        )
        return {
            row["topic"]: json.loads(row["record_value"] or "null") for row in published
        }

    runner = StreamRunner(spark, tmp_path, dynamic.team_documents_stream, "documents")
    topic_a = "a-b-TEAMVIEW"
    topic_b = "c-d-TEAMVIEW"
    players_topic = TEAM_LISTS["players"]
    corrupt = raw_record(9, players_topic, "T", b"made up for the test")
    first_batch = [
        raw_record(1, topic_a, "T", envelope(players=11)),
        raw_record(1, topic_b, "T", None),
    ]
    assert run_batch(first_batch, [corrupt]) == {topic_a: {"players": 11}}

    expected = {"players": [replay.flattened(envelope_with_partner(personid=None))]}
    lists = [
        raw_record(1, players_topic, "T", [envelope_with_partner(personid=None)]),
        corrupt,
    ]
    assert run_batch([raw_record(2, topic_b, "T", envelope())], lists) == {
        topic_a: expected,
        topic_b: expected,
    }

    after_deletes = run_batch(
        [raw_record(2, topic_a, "T", envelope("DELETE")), *first_batch],
        [raw_record(2, players_topic, "T", None)],
    )
    assert after_deletes == {topic_a: None, topic_b: {"players": []}}
    assert collect_by_key(output(spark, runner.out, "quarantine"), "topic") == {
        "T": players_topic
    }
