"""Tests that skew-handling operators return the same results as their standard equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, lit, nullif

from changeloom.cli import discover_all_jobs
from changeloom.model import KEY, POSITION
from changeloom.operators import ordered
from changeloom.operators.chains import resolve_chains
from changeloom.operators.lists import nest_lists
from changeloom.operators.lookups import KeySet, find_unmatched_skewed_keys, salted_join
from changeloom.plans import history
from changeloom.sources.files import read_log
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    physical_plan,
    collect_rows,
    reference_rows,
)

HOT_KEY_ROW_COUNT = 40


@pytest.fixture(scope="module")
def log(spark):
    """Create 900 skewed records: a third for one key, a sixth for another, the rest for rare keys."""
    return spark.range(900).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN '' ELSE string(id % 50) END"
        " AS record_key",
        "int(id % 7 % 2) AS log_partition",
        "id * 3 - 500 AS log_offset",
        "if(id % 5 = 0, NULL, hash(id) % 1000) AS value",
    )


def select_members(log_df):
    return log_df.selectExpr(KEY, "struct(string(log_offset) AS name, value) AS member")


def collect_member_lists(members_df):
    members_by_key = {}
    for row in sorted(collect_rows(members_df), key=lambda row: row["member"]["name"]):
        members_by_key.setdefault(row[KEY], []).append(row["member"])
    return members_by_key


def test_only_hot_keys_are_split_and_chunk_size_is_bounded(log):
    chunks = (
        ordered.chunk_by_offset(log, [KEY], HOT_KEY_ROW_COUNT)
        .groupBy(KEY, ordered.CHUNK)
        .count()
        .collect()
    )
    assert {row[KEY] for row in chunks if row[ordered.CHUNK]["is_cut"]} == {"hot", ""}
    assert max(row["count"] for row in chunks) <= HOT_KEY_ROW_COUNT


def test_chunking_deduplicates_redelivered_records(log):
    duplicates_df = (
        log.filter("record_key = '2'")
        .limit(1)
        .selectExpr("*", "explode(sequence(1, 500))")
    )
    chunked_df = ordered.chunk_by_offset(
        log.union(duplicates_df.drop("col")), [KEY], HOT_KEY_ROW_COUNT
    )
    assert_same_rows(collect_rows(chunked_df), collect_rows(log))


def test_chunked_windows_match_per_key_windows(log):
    value = col("value")
    ordered_window = Window.partitionBy(KEY).orderBy(*POSITION)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    windowed_df = ordered.with_window_columns(
        ordered.chunk_by_offset(log, [KEY], HOT_KEY_ROW_COUNT),
        [KEY],
        positive=ordered.count_before(value > 0),
        greatest=ordered.max_before(value),
        total=ordered.count_all(),
        following=ordered.next_record("value"),
    )
    expected_columns = {
        "positive": count_if(value > 0).over(preceding_window),
        "greatest": F.max(value).over(preceding_window),
        "total": count("*").over(Window.partitionBy(KEY)),
        "following": lead(value).over(ordered_window),
    }
    actual_df = windowed_df.withColumn("following", col("following.value"))
    assert_same_rows(
        collect_rows(actual_df), collect_rows(log.withColumns(expected_columns))
    )


def test_previous_value_crosses_chunk_boundaries_and_ignores_duplicates(log):
    redelivered_df = log.union(log.filter("log_offset % 4 = 0")).union(
        log.filter("value > 500")
    )
    chunked_df = ordered.chunk_by_offset(redelivered_df, [KEY], HOT_KEY_ROW_COUNT)
    previous = lag("value").over(Window.partitionBy(KEY).orderBy(*POSITION))
    actual_df = ordered.with_previous(chunked_df, [KEY], col("value"))
    assert_same_rows(
        collect_rows(actual_df), collect_rows(log.withColumn("previous", previous))
    )


@pytest.mark.parametrize(
    "name, log_name, plan",
    [
        ("person_version_history", "person_log", history.version_history),
        ("out_of_order_changes", "person_log", history.late_records),
        ("column_changes", "topic_records", history.column_changes),
    ],
)
def test_hot_key_history_matches_reference_and_scans_log_once_after_counting(
    crowded_spark, odd_dir, name, log_name, plan
):
    actual_df = plan(read_log(crowded_spark, odd_dir, log_name))
    assert_same_rows(collect_rows(actual_df), reference_rows(name, odd_dir))
    executed_plan = physical_plan(actual_df).partition("Initial Plan")[0]
    assert "_carried_" in executed_plan
    assert executed_plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["person_documents", "address_list_pages", "cascade_person_deletes"]
)
def test_jobs_match_reference_when_owners_are_hot_keys(crowded_spark, odd_dir, name):
    assert_same_rows(
        collect_rows(discover_all_jobs()[name](crowded_spark, odd_dir)),
        reference_rows(name, odd_dir),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(spark, log, how):
    records_df = log.withColumn(KEY, nullif(KEY, lit("8")))
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("2", 2), ("unused", 3), (None, 4)], [KEY, "found"]
    )
    actual_df = salted_join(records_df, lookup_df, [KEY], POSITION, how)
    assert_same_rows(
        collect_rows(actual_df), collect_rows(records_df.join(lookup_df, KEY, how))
    )


def test_finds_only_unmatched_hot_keys(spark, log):
    lookup_df = spark.createDataFrame([("hot",)], [KEY])
    assert collect_rows(
        find_unmatched_skewed_keys(log, lookup_df, [KEY], HOT_KEY_ROW_COUNT)
    ) == [{KEY: ""}]


@pytest.mark.parametrize(
    "limit_bytes, spread_by", [(1000, ()), (10, ()), (10, POSITION)]
)
def test_key_set_is_broadcast_only_within_size_limit(
    spark, log, limit_bytes, spread_by
):
    keys = KeySet(spark.createDataFrame([("hot",), ("2",)], [KEY]), limit_bytes)
    actual_df = keys.restrict(log, spread_by)
    has_broadcast_hint = (
        "strategy=broadcast" in actual_df._jdf.queryExecution().analyzed().toString()
    )
    assert has_broadcast_hint == (limit_bytes == 1000)
    assert_same_rows(
        collect_rows(actual_df), collect_rows(log.filter("record_key IN ('hot', '2')"))
    )


@pytest.mark.parametrize("page_size", [None, 7])
def test_lists_are_complete_and_sorted_with_and_without_pagination(
    spark, log, page_size
):
    owners = [("hot", False), ("", True), ("2", False), ("4", True), ("alone", False)]
    parents_df = spark.createDataFrame(owners, [KEY, "deleted"])
    member_dfs = {
        "all": select_members(log),
        "high": select_members(log.filter("value > 700")),
    }
    rows = collect_rows(
        nest_lists(parents_df, member_dfs, [KEY], page_size, crowd=HOT_KEY_ROW_COUNT)
    )
    rows.sort(key=lambda row: row.get("page", 1))

    expected = {name: collect_member_lists(df) for name, df in member_dfs.items()}
    for owner, deleted in owners:
        pages = [row for row in rows if row[KEY] == owner]
        for name in member_dfs:
            merged_members = [member for page in pages for member in page[name] or []]
            assert merged_members == ([] if deleted else expected[name].get(owner, []))
            assert all(page[name] != [] for page in pages)
        if page_size is None:
            assert len(pages) == 1
            continue
        sizes = [sum(len(page[name] or []) for name in member_dfs) for page in pages]
        assert set(sizes[:-1]) <= {page_size} and sizes[-1] <= page_size
        page_metadata = [
            (page["page"], page["page_count"], page["total_members"]) for page in pages
        ]
        assert page_metadata == [
            (index + 1, len(pages), sum(sizes)) for index in range(len(pages))
        ]


def test_zero_page_size_is_rejected(log):
    with pytest.raises(ValueError, match="at least one"):
        nest_lists(None, {"all": select_members(log)}, [KEY], page_size=0)


def test_resolves_chains_of_any_length_and_leaves_cycles_unresolved(spark):
    chain = {f"c{index}": f"c{index - 1}" for index in range(1, 71)}
    fan_in = {f"f{index}": "c70" for index in range(100)}
    cycles = {"self": "self", "x": "y", "y": "z", "z": "x", "tail": "x"}
    targets = chain | fan_in | cycles | {"cut": None}
    edges_df = spark.createDataFrame(targets.items(), [KEY, "target"])
    resolved_df = resolve_chains(edges_df).selectExpr(
        KEY, "if(ended, struct(target, steps), NULL) AS end"
    )
    assert collect_by_key(resolved_df, "end") == {
        **{key: {"target": "c0", "steps": int(key[1:])} for key in chain},
        **dict.fromkeys(fan_in, {"target": "c0", "steps": 71}),
        **dict.fromkeys(cycles),
        "cut": {"target": None, "steps": 1},
    }
