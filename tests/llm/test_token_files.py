"""Test that token files store the reference tokenizer's IDs in order and support data skipping."""

import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from changeloom.llm import queries
from changeloom.llm.chunks import resolve_tokenizer_path
from changeloom.llm.token_files import (
    TokenFileLayout,
    LibraryEncoder,
    write_token_files,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.llm.test_bpe import TEXTS
from tests.support.compare import assert_same_rows, physical_plan, collect_rows


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    return LibraryEncoder(path), Tokenizer.from_file(str(path))


def reference_token_rows(tokenizer_path, rows):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids": ids}
        start += len(ids)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_chunked_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_edge_cases_long_texts_and_duplicate_ids_are_stored_intact_and_in_order(
    spark, path, out
):
    rows = [
        (50, prose(random.Random(1), 50_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "x"),
    ]
    files = write_token_files(documents(spark, rows), out, path, end_id=1)
    index_df = files.index(copy=col("ids"))
    assert_same_rows(
        collect_rows(index_df.withColumnRenamed("copy", "ids")),
        list(reference_token_rows(path, rows)),
    )
    doc_ids_per_file = [
        pq.read_table(file)["doc_id"] for file in sorted(Path(out).glob("*.parquet"))
    ]
    assert pa.chunked_array(doc_ids_per_file).to_pylist() == [
        row["doc_id"] for row in reference_token_rows(path, rows)
    ]


@pytest.mark.parametrize(
    ("encoding", "named"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_page_skipping_and_column_pruning(
    spark, path, out, encoding, named
):
    rng = random.Random(2)
    rows = [(doc_id, prose(rng, 100)) for doc_id in range(2000)]
    layout = TokenFileLayout(encoding, row_group_bytes=60_000, page_documents=10)
    files = write_token_files(documents(spark, rows), out, path, 1, layout)

    metadata = pq.read_metadata(min(Path(out).glob("*.parquet")))
    ids_column = metadata.row_group(0).column(2)
    assert metadata.num_row_groups > 1 and metadata.row_group(0).num_rows > 50
    assert named in ids_column.encodings and ids_column.has_offset_index
    assert metadata.row_group(0).column(0).has_column_index

    range_df = files.between(703, 705)
    assert [row.doc_id for row in range_df.collect()] == [703, 704, 705]
    scan = range_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20
    assert "ids" not in physical_plan(files.index()).partition("ReadSchema")[2]


def test_empty_input_writes_empty_table(spark, path, out):
    assert (
        write_token_files(documents(spark, []), out, path, end_id=1).index().count()
        == 0
    )


def test_token_file_index_query_matches_reference(spark, sample_dir, path):
    docs = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = list(reference_token_rows(path, docs))
    for row in expected:
        row["ids_crc32"] = zlib.crc32(
            struct.pack(f"<{row['n_tokens']}I", *row.pop("ids"))
        )
    assert_same_rows(
        collect_rows(queries.token_file_index(spark, sample_dir)), expected
    )
