"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from changeloom.llm import bpe, chunks, queries
from changeloom.llm.chunks import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support.compare import assert_same_rows, collect_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x85\xa0\u2003aZé×ß日17.,'|<\u0301\u0338",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def codec(path):
    return bpe.BytePairCodec(path)


def test_merges_lowest_rank_first_and_skips_stale_entries():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11), (1, 23): (3, 123)}
    assert bpe.merge_symbols([1, 2, 3], merges) == [123]
    assert bpe.merge_symbols([1, 1, 1, 1, 1], merges) == [11, 11, 1]
    assert bpe.merge_symbols([], merges) == []


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


def test_full_cache_does_not_change_token_ids(path, library, monkeypatch):
    monkeypatch.setattr(chunks, "_REMEMBERED_CHUNKS", 20)
    codec = bpe.BytePairCodec(path)
    rng = random.Random(1)
    for text in (prose(rng, 60) for _ in range(20)):
        assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text).ids]


def test_round_trips_edge_case_long_and_duplicate_rows(spark, path, library):
    long_texts = [prose(random.Random(2), 60_000), "ab" * 50_000]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *long_texts]), (3, "one"), (None, "no id")]
    encoded_df = bpe.encode(documents(spark, rows), path)
    expected_encoded = [
        {"doc_id": doc_id, "ids": library.encode(text or "").ids}
        for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(encoded_df), expected_encoded)
    expected_decoded = [{"doc_id": doc_id, "text": text or ""} for doc_id, text in rows]
    assert_same_rows(collect_rows(bpe.decode(encoded_df, path)), expected_decoded)


def test_decoding_invalid_and_unknown_ids_matches_reference(codec, library):
    rng = random.Random(3)
    sequences = [
        [rng.randrange(rng.choice([300, 51_000])) for _ in range(12)]
        for _ in range(300)
    ]
    decoded = codec.decode(
        pa.array([*sequences, None, [None, -5, 64]], pa.list_(pa.int32()))
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert decoded.to_pylist() == [*expected, "", "a"]


def test_empty_input_returns_no_rows(spark, path):
    assert bpe.encode(documents(spark, []), path, with_decoded=True).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(resolve_tokenizer_path(queries.WORD_TOKENIZER))


def test_report_digests_match_reference(spark, sample_dir, library):
    def build_expected_row(row):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                library.decode(ids, False).encode()
            ).hexdigest(),
        }

    expected = map(
        build_expected_row,
        collect_rows(queries.read_table(spark, sample_dir, "documents")),
    )
    assert_same_rows(
        collect_rows(queries.bpe_round_trip(spark, sample_dir)), list(expected)
    )
