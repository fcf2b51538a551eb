"""Tests for atomic table commits and for reusing job outputs as input logs."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from changeloom.jobs import addresses, attributes, audits, history, topics
from changeloom.operators.lookups import KeySet
from changeloom.operators.reuse import new_scratch_path
from changeloom.sinks.destination import BatchRun, Destination
from changeloom.sinks.tables import KeyedTable, Table
from changeloom.sources.files import read_source
from changeloom.sources.schemas import ADDRESS, ENCODED_LOG, LOG_SCHEMAS
from tests.support import replay
from tests.support.compare import assert_same_rows, collect_by_key, output, collect_rows
from tests.support.logs import record, write_logs

KEY_COLUMNS = ["record_key"]


def create_upserts_df(spark, **values):
    rows = [(key, value is None, value) for key, value in values.items()]
    return spark.createDataFrame(rows, "record_key string, deleted boolean, value long")


def generate_rows(spark, count):
    columns = ("string(id) AS record_key", "false AS deleted", "xxhash64(id) AS value")
    return spark.range(count).selectExpr(*columns)


def test_failed_write_preserves_existing_data(spark, out):
    table = Table(spark, out)
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('halfway')) AS id")
        )
    assert Table(spark, out).read().count() == 3


def test_reading_unwritten_table_raises(spark, out):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        Table(spark, out).read()


def test_concurrent_write_conflict_fails_without_data_loss(spark, out):
    class ConflictingTable(KeyedTable):
        def _write(self, *args):
            other_writer.upsert(create_upserts_df(spark, b=2))
            return super()._write(*args)

    other_writer = KeyedTable(spark, out, KEY_COLUMNS)
    other_writer.replace(create_upserts_df(spark, a=1))
    with pytest.raises(FileExistsError, match="another writer"):
        ConflictingTable(spark, out, KEY_COLUMNS).upsert(create_upserts_df(spark, c=3))
    assert collect_by_key(other_writer.read(), "value") == {"a": 1, "b": 2}


def test_retried_upsert_is_idempotent(spark, out):
    table = KeyedTable(spark, out, KEY_COLUMNS)
    for token, value in [("first", 1), ("second", 2), ("second", 3)]:
        table.upsert(create_upserts_df(spark, a=value), token)
    assert (
        collect_by_key(table.read(), "value")
        == collect_by_key(table.changes(after=1), "value")
        == {"a": 2}
    )


@pytest.mark.parametrize("size, keeps_snapshot", [(2, False), (50_000, True)])
def test_compaction_preserves_data_and_change_feed(spark, out, size, keeps_snapshot):
    table = KeyedTable(spark, out, KEY_COLUMNS, compact_after=2)
    table.replace(generate_rows(spark, size))
    for values in [{"a": 1, "b": 1, "0": None}, {"a": 2, "c": 2}, {"c": 3, "b": None}]:
        table.upsert(create_upserts_df(spark, **values).coalesce(1))

    live = collect_by_key(table.live(), "value")
    assert (len(live), live["a"], live["c"], "0" in live) == (size + 1, 2, 3, False)
    assert set(collect_by_key(table.read().filter("deleted"), "value")) == {"0", "b"}
    assert table.changes(after=1).count() == 7
    assert (table.commit().parts[0] == table.commit(1).parts[0]) == keeps_snapshot
    assert len(table.obsolete_folders()) == (2 if keeps_snapshot else 3)


def test_lookup_returns_latest_row_per_requested_key(spark, out):
    table = KeyedTable(spark, out, KEY_COLUMNS)
    table.replace(create_upserts_df(spark, a=1, b=2, c=3))
    table.upsert(create_upserts_df(spark, a=4))
    matched_df = table.lookup(
        KeySet(spark.createDataFrame([("a",), ("b",), ("z",)], KEY_COLUMNS))
    )
    assert collect_by_key(matched_df, "value") == {"a": 4, "b": 2}


@pytest.mark.parametrize("sound_rows", [0, 2, 3])
def test_writes_valid_and_quarantine_tables_even_if_one_is_empty(
    spark, out, sound_rows
):
    records_df = spark.range(3).selectExpr(
        "id AS log_offset",
        "0 AS log_partition",
        "string(id) AS record_key",
        f"if(id < {sound_rows}, NULL, 'corrupt') AS reason",
    )
    published_df = Destination(spark, out).publish_sound(
        "records", records_df, evidence=()
    )
    assert published_df.count() == sound_rows
    assert output(spark, out, "quarantine").count() == 3 - sound_rows


def test_failed_side_output_fails_the_run(spark, out):
    with pytest.raises(Exception, match="side"), BatchRun(spark, out) as run:
        run.report(
            "report", spark.range(1).selectExpr("string(raise_error('side')) AS text")
        )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_effective_changes_replay_to_same_table_as_full_log(
    spark, odd_logs, odd_dir, out
):
    def replay_payloads(records):
        live = replay.table(records)
        return {
            key: [row.get(field.name) for field in ADDRESS] for key, row in live.items()
        }

    history.effective_address_changes(spark, odd_dir, out)
    effective_changes = collect_rows(
        read_source(spark, f"{out}/address_log", LOG_SCHEMAS["address_log"])
    )
    assert len(effective_changes) < len(odd_logs["address_log"])
    assert replay_payloads(effective_changes) == replay_payloads(
        odd_logs["address_log"]
    )


def test_recompacting_topics_keeps_same_records(spark, odd_dir, tmp_path, out):
    topics.compact_topics(spark, odd_dir, out)
    compacted_rows = collect_rows(read_source(spark, f"{out}/topics", ENCODED_LOG))
    recompacted_df = topics.compact_topics(
        spark, write_logs(tmp_path, topic_records=compacted_rows)
    )
    assert_same_rows(
        collect_rows(recompacted_df),
        [{**row, "superseded": 0} for row in compacted_rows],
    )


def test_cascade_delete_finds_no_orphans_after_appending_tombstones(
    spark, odd_logs, tmp_path, out
):
    data_dir = write_logs(tmp_path, **odd_logs)
    orphan_count = audits.cascade_person_deletes(spark, data_dir, out).count()
    assert output(spark, out, "tombstones").count() == orphan_count > 0
    for file in Path(out, "tombstones").glob("commit=*/log_name=*/*.parquet"):
        log_name = file.parent.name.removeprefix("log_name=")
        Path(data_dir, f"{log_name}.parquet", file.name).write_bytes(file.read_bytes())
    assert audits.cascade_person_deletes(spark, data_dir).isEmpty()


def test_misrouted_rows_are_counted(spark, odd_logs, odd_dir, out):
    addresses.nest_geocode(spark, odd_dir, out)
    expected = {
        log_name: sum(
            row[column] is not None for row in replay.table(odd_logs[log_name]).values()
        )
        for log_name, column in [
            ("address_log", "latitude"),
            ("geocode_log", "addressid"),
        ]
    }
    assert dict(output(spark, out, "misrouted").collect()) == expected


@pytest.mark.parametrize(
    "job, log, column",
    [
        (addresses.addresses_by_zipcode, "address_log", "zipcode"),
        (attributes.join_single_field, "preference_log", "attr_name"),
    ],
)
def test_rows_with_null_owner_or_name_are_set_aside(
    spark, tmp_path, out, job, log, column
):
    rows = [
        record(1, "unfit"),
        record(2, "fit", **{column: ""}),
        record(3, "gone", "DELETE"),
    ]
    job(spark, write_logs(tmp_path, person_log=[], **{log: rows}), out)
    assert list(collect_by_key(output(spark, out, "set_aside"), "reason")) == ["unfit"]


def test_each_page_is_written_as_one_keyed_json_value(spark, odd_dir, out):
    addresses.address_list_pages(spark, odd_dir, out, page_size=3)
    pages = collect_rows(output(spark, out, "pages"))
    assert max(page["page"] for page in pages) > 1
    for page in pages:
        value = json.loads(page["record_value"])
        assert page["record_key"] == f"{value['personid']}/{value['page']}"
        assert len(value["addresses"]) == len(page["addresses"]) <= 3
