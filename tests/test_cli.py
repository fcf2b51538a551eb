"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from changeloom.cli import discover_all_jobs, build_parser, main
from changeloom.sinks.tables import Table
from tests.support.compare import collect_by_key
from tests.support.logs import envelope, raw_record, record, write_logs


@pytest.fixture
def logs(spark, tmp_path):
    return write_logs(
        tmp_path,
        person_log=[record(1, "P", name="Ann")],
        address_log=[record(1, "old"), record(9, "new")],
        topic_records=[raw_record(1, "people", "P", envelope(keys=["id"]))],
    )


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_all_jobs())


def test_error_message_names_missing_option(capsys):
    with pytest.raises(SystemExit):
        main(["kafka_generate_change_logs"])
    assert "--cluster-brokers" in capsys.readouterr().err


def test_result_is_printed_when_no_destination_is_given(logs, capsys):
    main(["live_person_table", "--data-dir", logs])
    assert "Ann" in capsys.readouterr().out


def test_timestamps_are_parsed_as_utc_and_result_can_be_saved(spark, logs, out):
    main(
        [
            "address_table_upsert",
            "--data-dir",
            logs,
            "--since",
            "2024-01-10",
            "--save",
            out,
        ]
    )
    assert collect_by_key(Table(spark, out).read(), "action") == {
        "old": "keep",
        "new": "insert",
    }


def test_nested_config_fields_have_separate_options(logs, out):
    main(
        [
            "change_event_feed",
            "--data-dir",
            logs,
            "--destination",
            out,
            "--application-name",
            "a",
        ]
    )
    assert Path(out, "_state", "a").is_dir()


def test_mapping_option_accepts_key_value_pairs(spark, logs, out):
    main(
        [
            "anonymize_topics",
            "--data-dir",
            logs,
            "--destination",
            out,
            "--targets",
            "people=safe",
        ]
    )
    assert collect_by_key(Table(spark, f"{out}/topics").read(), "topic") == {
        "P": "safe"
    }
