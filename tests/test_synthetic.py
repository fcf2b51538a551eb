"""Tests for synthetic change log generation and the load test job."""

import json
import re

from changeloom.jobs import synthetic
from changeloom.plans.synthetic import generate_logs
from tests.support.compare import assert_same_rows, collect_by_key, output, collect_rows
from tests.support.logs import record, tombstone, write_logs


def create_address_log(data_dir, num_keys):
    """Write an address log with `num_keys` distinct keys, plus duplicate and null-key records."""
    keyed_records = [record(offset, f"A{offset}") for offset in range(num_keys - 1)]
    edge_cases = [
        tombstone(num_keys, ""),
        *(record(num_keys + 1 + offset, None) for offset in range(20)),
    ]
    return write_logs(data_dir, address_log=keyed_records * 2 + edge_cases)


def test_generated_logs_match_expected_rows(spark, tmp_path):
    def build_row(topic, seq, primary_key, **values):
        null_columns = dict.fromkeys(
            "personid name gender addressid street city other".split()
        )
        header = {
            "topic": topic,
            "seq": seq,
            "op": "UPDATE",
            "primary_key": primary_key,
        }
        return {**header, "record_key": values[primary_key], **null_columns, **values}

    def build_person(i):
        values = {"personid": f"PERSON{i}", "name": f"name{i}", "gender": f"gender{i}"}
        return build_row("TESTPERSON", i, "personid", **values)

    def build_address(i):
        values = {
            "addressid": f"ADDRESS{i}",
            "street": f"street{i}",
            "city": f"city{i}",
        }
        return build_row("TESTADDRESS", 230 - i, "addressid", **values)

    def build_link(i):
        values = {
            "addressid": f"ADDRESS{i}",
            "personid": f"PERSON{i // 10}",
            "other": f"other{i}",
        }
        return build_row("TESTPERSONADDRESS", i, "addressid", **values)

    rows = collect_rows(
        synthetic.synthetic_change_logs(spark, create_address_log(tmp_path, 239))
    )
    expected = [
        *map(build_person, range(23)),
        *map(build_address, range(231)),
        *map(build_link, range(23)),
    ]
    assert_same_rows(rows, expected)

    random_values = [value for row in rows for value in row["random_fields"]]
    assert len(set(random_values)) == 20 * len(rows)
    assert all(re.fullmatch("[0-9A-Za-z]{30}", value) for value in random_values)
    assert len(set("".join(random_values))) == 62


def test_generated_values_are_deterministic_on_recomputation(spark):
    persons_df = generate_logs(spark, 20)["TESTPERSON"]
    first, second = (
        collect_by_key(persons_df.drop(column), "randomField0")
        for column in ("name", "gender")
    )
    assert first == second


def test_fewer_than_ten_keys_yields_one_address_and_no_documents(spark, tmp_path):
    data_dir = create_address_log(tmp_path, 9)
    assert synthetic.synthetic_change_logs(spark, data_dir).count() == 1
    assert synthetic.synthetic_person_documents(spark, data_dir).isEmpty()


def test_addresses_are_joined_to_matching_person(spark, tmp_path):
    rows = collect_rows(
        synthetic.synthetic_person_documents(spark, create_address_log(tmp_path, 230))
    )
    assert len(rows) == 23
    for row in rows:
        person_index = int(row["record_key"].removeprefix("PERSON"))
        expected_ids = [f"ADDRESS{i}" for i in range(23) if i // 10 == person_index]
        document = json.loads(row["document"])
        assert [
            address["record_key"] for address in row["addresses"] or []
        ] == expected_ids
        assert [
            address["addressid"] for address in document.pop("addresses", [])
        ] == expected_ids
        assert (document["name"], len(document)) == (f"name{person_index}", 23)


def test_load_test_yields_900_persons_with_ten_addresses_and_8100_with_none(spark, out):
    synthetic.run_load_test(spark, out)
    sizes_df = output(spark, out, "TESTJOINED").selectExpr(
        "array_size(addresses) AS size"
    )
    assert dict(sizes_df.groupBy("size").count().collect()) == {10: 900, None: 8100}
    topic_counts = dict(output(spark, out, "topics").groupBy("topic").count().collect())
    assert topic_counts == {
        "TESTPERSON": 9000,
        "TESTADDRESS": 90_001,
        "TESTPERSONADDRESS": 9000,
    }
