"""Tests that each job's merged pages match its unpaginated output."""

import inspect
from operator import itemgetter

import pytest
from pyspark.sql.types import ArrayType

from changeloom.cli import discover_all_jobs
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.prefetch import prefetched

PAGE_SIZE = 2
# These columns are derived from the lists, so their values apply to a single page.
ENCODED_COLUMNS = ("document", "record_value")
COUNT_COLUMNS = ("address_count", "document_count", "link_count", "member_count")


def has_optional_pagination(job):
    parameters = inspect.signature(job).parameters
    return {"data_dir", "page_size"} <= set(parameters) and parameters[
        "page_size"
    ].default is None


PAGINATED_JOBS = {
    name: job
    for name, job in discover_all_jobs().items()
    if has_optional_pagination(job)
}


@pytest.fixture(scope="module")
def whole_and_paged(request, spark, odd_dir):
    def run_unpaginated_and_paginated(name):
        return [
            PAGINATED_JOBS[name](spark, odd_dir, page_size=size)
            for size in (None, PAGE_SIZE)
        ]

    yield from prefetched(request, run_unpaginated_and_paginated)


@pytest.mark.parametrize("name", PAGINATED_JOBS)
def test_merged_pages_match_unpaginated_output(whole_and_paged, name):
    unpaginated_df, paginated_df = (
        df.drop(*ENCODED_COLUMNS) for df in whole_and_paged[name].result()
    )
    array_columns = [
        field.name
        for field in unpaginated_df.schema
        if isinstance(field.dataType, ArrayType)
    ]
    additive_columns = [
        column
        for column in unpaginated_df.columns
        if column in (*array_columns, *COUNT_COLUMNS)
    ]
    get_group_key = itemgetter(
        *(column for column in unpaginated_df.columns if column not in additive_columns)
    )

    pages = collect_rows(paginated_df.orderBy("page"))
    merged = {}
    for page in pages:
        assert sum(len(page[column] or []) for column in array_columns) <= PAGE_SIZE
        merged_row = merged.setdefault(repr(get_group_key(page)), page)
        for column in additive_columns:
            if page is not merged_row and page[column]:
                merged_row[column] = (merged_row[column] or []) + page[column]

    assert len(pages) > len(merged)
    assert_same_rows(merged.values(), collect_rows(unpaginated_df))
