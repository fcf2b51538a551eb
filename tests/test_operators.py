"""Tests for the read, join and nesting operators on small user-defined tables."""

import time

import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from changeloom.functions.arrays import concat_arrays, remove_all
from changeloom.functions.cells import sorted_cells
from changeloom.operators.fields import (
    field,
    fields_by_owner,
    merge_child_fields,
    join_field,
)
from changeloom.operators.joins import inner_join, left_join, table_from_log
from changeloom.operators.nesting import Nesting, group_children_by
from changeloom.operators.records import decode_records
from changeloom.operators.tables import change_events, live_rows
from tests.support.compare import collect_by_key, collect_rows
from tests.support.logs import START, envelope, raw_record, record, to_frame, tombstone

LOG_HEADER_SCHEMA = "log_partition int, log_offset long, record_key string, tombstone boolean, op string"


def create_log_df(spark, payload_schema, *records):
    return spark.createDataFrame(
        records, f"{LOG_HEADER_SCHEMA}, logged_at timestamp, {payload_schema}"
    )


@pytest.fixture
def log(spark):
    return create_log_df(
        spark,
        "value int",
        record(1, "hidden", value=1),
        record(2, "hidden", "COMMIT"),
        record(3, "deleted", value=3),
        record(4, "deleted", "DELETE", value=3),
        tombstone(5, "back"),
        record(6, "back", None, value=6),
        record(7, "late", value=7),
        record(8, "late", value=None, logged_at=START),
        record(9, "moved", value=9),
        record(0, "moved", value=0, log_partition=12),
        record(10, None, value=10),
    )


def test_live_rows_use_only_the_latest_record_by_log_position(log):
    assert collect_by_key(live_rows(log, "value"), "value") == {
        "back": 6,
        "late": None,
        "moved": 0,
    }


def test_events_include_deletes_and_older_versions(log):
    offsets = sorted(row["log_offset"] for row in collect_rows(change_events(log)))
    assert offsets == [0, 1, 3, 4, 6, 7, 8, 9]


@pytest.mark.parametrize(
    "join, prefer, expected",
    [
        (inner_join, "left", {"a": None, "b": 2}),
        (inner_join, "right", {"a": 10, "b": None}),
        (left_join, "right", {"a": 10, "b": None, "c": 3}),
    ],
)
def test_join_takes_shared_column_from_preferred_side_even_if_null(
    spark, join, prefer, expected
):
    def create_table(name, **values):
        records = (
            record(offset, key, value=value)
            for offset, (key, value) in enumerate(values.items())
        )
        return table_from_log(create_log_df(spark, "value int", *records), name)

    joined = join(
        create_table("one", a=None, b=2, c=3),
        create_table("other", a=10, b=None, d=40),
        prefer,
    )
    assert collect_by_key(joined.rows(), "value") == expected


def test_shipped_orders_are_nested_under_their_latest_customer(spark):
    customer_log = create_log_df(
        spark, "name string", record(1, "C1", name="Ann"), record(2, "C2")
    )
    order_log = create_log_df(
        spark,
        "customer_id string",
        record(1, "O1", customer_id="C2"),
        record(2, "O1", customer_id="C1"),
        record(3, "unshipped", customer_id="C1"),
    )
    shipment_log = create_log_df(spark, "parcels int", record(1, "O1", parcels=2))

    customer = table_from_log(customer_log, "customer")
    shipped = inner_join(
        table_from_log(order_log, "purchase"), table_from_log(shipment_log, "shipment")
    )
    orders = group_children_by("orders", shipped, owner="customer_id")
    nesting = Nesting(
        customer, [orders], {"name": customer["name"], "orders": col("orders")}
    )

    expected_orders = [{"record_key": "O1", "customer_id": "C1", "parcels": 2}]
    assert collect_by_key(nesting.rows(), "orders") == {
        "C1": expected_orders,
        "C2": None,
    }
    with pytest.raises(ValueError, match="must differ"):
        Nesting(table_from_log(customer_log, "orders"), [orders], {})


def test_raw_record_fields_preserve_type_tags(spark):
    def create_table(name, **envelopes):
        records = [
            raw_record(offset, name, key, value)
            for offset, (key, value) in enumerate(envelopes.items())
        ]
        decoded_df = decode_records(to_frame(spark, "topic_records", records))
        return table_from_log(decoded_df, name, ["cells", "log_offset"])

    def collect_fields(result):
        return [
            tuple(entry.values())
            for entry in collect_by_key(result.rows(), "fields")["T"]
        ]

    team = create_table("team", T=envelope(size="big"))
    setting = create_table(
        "setting",
        T=envelope(team="T", what="Size", amount=11),
        later=envelope(team="T", what="SIZE", amount=1.5),
        nameless=envelope(team="T", amount=0),
    )
    team_fields = sorted_cells(team["cells"], "type", "value")
    cells = setting["cells"]
    name = cells["what"]["value"]
    tag = cells["amount"]["type"]
    value = cells["amount"]["value"]

    joined = join_field(team, team_fields, setting, field(name, tag, value))
    assert collect_fields(joined) == [("Size", "long", "11"), ("size", "string", "big")]
    parent_key = cells["team"]["value"]
    rank = setting["log_offset"]
    child_fields = fields_by_owner(
        "settings", setting, parent_key, name, rank, type=tag, value=value
    )
    assert collect_fields(merge_child_fields(team, team_fields, child_fields)) == [
        ("size", "double", "1.5")
    ]


@pytest.mark.parametrize(
    "first, second, appended, remaining",
    [
        ([1, 1, 2, 3], [3], [1, 1, 2, 3, 3], [1, 1, 2]),
        ([1, 2, 1, 3, 3], [1, 2], [1, 2, 1, 3, 3, 1, 2], [3, 3]),
        ([None, 1], [None], [None, 1, None], [1]),
        ([None, 1], None, [None, 1], [None, 1]),
        (None, [1], [1], []),
    ],
)
def test_array_concat_and_remove_preserve_order_and_duplicates(
    spark, first, second, appended, remaining
):
    left, right = (lit(items).cast("array<int>") for items in (first, second))
    result = (
        spark.range(1)
        .select(concat_arrays(left, right), remove_all(left, right))
        .first()
    )
    assert list(result) == [appended, remaining]


def test_remove_all_scales_to_large_arrays(spark):
    size, start = 200_000, time.monotonic()
    items = transform(sequence(col("id") + size, lit(1)), lambda n: n % (size // 2))
    even_numbers = sequence("id", lit(size), lit(2))
    (remaining,) = spark.range(1).select(remove_all(items, even_numbers)).first()
    assert remaining == [*range(size // 2 - 1, 0, -2)] * 2
    # A quadratic implementation, scanning one array for each element of the other, takes minutes.
    assert time.monotonic() - start < 60
