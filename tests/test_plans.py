"""Tests for the physical plan properties that job performance depends on."""

import re

from changeloom.jobs import addresses, audits, history
from changeloom.jobs.tables import LAST_WEEK
from changeloom.operators.records import decode_records, select_latest_and_invalid
from changeloom.operators.tables import (
    deduplicate_records,
    live_rows,
    logged_since,
    filter_valid,
)
from changeloom.plans.addresses import zipcode_lists
from changeloom.sources.files import read_log
from tests.support.compare import physical_plan


def test_latest_rows_and_join_share_one_shuffle_with_partial_aggregation(
    spark, sample_dir
):
    plan = physical_plan(addresses.join_links_addresses(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "partial_max_by" in plan.partition("Exchange")[2]


def test_zipcode_lists_prune_unused_columns(spark, sample_dir):
    plan = physical_plan(
        zipcode_lists(read_log(spark, sample_dir, "address_log")).rows()
    )
    assert "street" in plan
    assert "modified_by" not in plan and "primary_keys" not in plan


def test_timestamp_filter_is_pushed_down_to_scan(spark, sample_dir):
    recent_df = logged_since(read_log(spark, sample_dir, "address_log"), LAST_WEEK)
    assert "GreaterThanOrEqual(logged_at" in physical_plan(live_rows(recent_df))


def test_records_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    plan = physical_plan(deduplicate_records(read_log(spark, sample_dir, "person_log")))
    assert re.search(r"WindowGroupLimit .*Partial", plan.partition("Exchange")[2])


def test_filters_do_not_repeat_json_parsing(spark, sample_dir):
    decoded_df = decode_records(read_log(spark, sample_dir, "topic_records"))
    filtered_df = filter_valid(
        select_latest_and_invalid(decoded_df.filter("op = 'UPDATE' AND topic = 't'"))
    )
    assert physical_plan(filtered_df).count("from_json") == physical_plan(
        decoded_df
    ).count("from_json")
    assert "EqualTo(topic,t)" in physical_plan(filtered_df)


def test_consecutive_windows_share_one_shuffle_without_hot_keys(spark, sample_dir):
    plan = physical_plan(history.link_owner_moves(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange hashpartitioning\(record_key#\d+", plan)


def test_salted_join_scans_each_log_once(spark, sample_dir):
    findings_df = audits.broken_references(spark, sample_dir)
    findings_df.collect()
    assert (
        physical_plan(findings_df).partition("Initial Plan")[0].count("FileScan") == 3
    )
