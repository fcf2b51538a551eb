"""Tests that compare approximate sizing results with exact counts."""

import random
from bisect import bisect_left, bisect_right

import pytest

from changeloom.jobs import sizing
from tests.support.compare import collect_rows, reference_rows
from tests.support.logs import raw_record, record, write_logs


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory):
    """Write multi-file logs whose cardinality exceeds the sketch capacity."""
    log_dir = tmp_path_factory.mktemp("long_tail")
    rng = random.Random(3)

    def sample_value():
        return str(int(rng.paretovariate(0.5)) if rng.random() < 0.4 else rng.random())

    for start_offset in range(0, 60_000, 20_000):
        offsets = range(start_offset, start_offset + 20_000)
        children = [
            record(offset, str(offset), personid=sample_value(), zipcode=sample_value())
            for offset in offsets
        ]
        write_logs(
            log_dir,
            person_log=[record(offset, sample_value()) for offset in offsets],
            person_address_log=children,
            address_log=children,
            attribute_log=[],
            document_log=[],
            topic_records=[
                raw_record(offset, "topic", sample_value(), None) for offset in offsets
            ],
        )
    return str(log_dir)


@pytest.fixture(params=["sample_dir", "odd_dir", "long_tail_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_rows_by(rows, *names):
    return {tuple(row[name] for name in names): row for row in rows}


def test_all_hot_keys_are_found_with_counts_within_tolerance(spark, data_dir):
    exact = index_rows_by(
        reference_rows("exact_value_counts", data_dir), "source", "hot_value"
    )
    estimates = index_rows_by(
        collect_rows(sizing.approx_hot_keys(spark, data_dir)), "source", "hot_value"
    )
    hot_keys = {
        key
        for key, row in exact.items()
        if row["true_rows"] >= 0.002 * row["total_rows"]
    }
    assert hot_keys and hot_keys <= estimates.keys()
    for key, row in estimates.items():
        true_rows = exact[key]["true_rows"]
        total_rows = exact[key]["total_rows"]
        assert row["total_rows"] == total_rows
        assert abs(row["estimated_rows"] - true_rows) <= 0.001 * total_rows <= true_rows


def test_key_growth_is_within_five_percent(spark, data_dir):
    exact = index_rows_by(
        reference_rows("exact_key_growth", data_dir), "topic", "month"
    )
    estimates = index_rows_by(
        collect_rows(sizing.approx_key_growth(spark, data_dir)), "topic", "month"
    )
    assert estimates.keys() == exact.keys()
    for key, row in exact.items():
        assert estimates[key]["row_count"] == row["row_count"]
        for column in ("active_keys", "total_keys"):
            assert estimates[key][column] == pytest.approx(row[column], rel=0.05, abs=2)


def test_list_size_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = {
        row["log_name"]: row["sizes"]
        for row in reference_rows("exact_list_sizes", data_dir)
    }
    estimates = collect_rows(sizing.approx_list_size_quantiles(spark, data_dir))
    assert len(estimates) == 4 * len(exact)
    for row in estimates:
        sizes = exact[row["log_name"]]
        size = row["list_size"]
        target_rank = len(sizes) * row["per_mille"] / 1000
        tolerance = 0.001 * len(sizes) + 1
        assert (row["lists"], row["max_size"]) == (len(sizes), sizes[-1])
        assert size in sizes
        assert (
            bisect_left(sizes, size) + 1 - tolerance
            <= target_rank
            <= bisect_right(sizes, size) + tolerance
        )
