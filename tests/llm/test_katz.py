"""Test that the partitioned Katz model matches an in-memory reference and is normalized."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from changeloom.llm import queries
from changeloom.llm.katz import (
    KatzModel,
    PartitionConfig,
    good_turing_discounts,
    train_and_score,
)
from changeloom.llm.ngrams import count_distinct_rows, factorize_rows, find_rows
from changeloom.llm.packets import pack, unpack
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    synthetic_word,
    prose,
    split_on_whitespace,
)
from tests.support.compare import collect_rows

END, UNKNOWN = " end", " unknown"


class ReferenceKatz:
    """Reference implementation of Katz backoff that follows the definition directly."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][token] += 1
        self.discounts = []
        for context_len in range(3):
            counts = [
                n
                for ctx, counter in self.after.items()
                if len(ctx) == context_len
                for n in counter.values()
            ]
            self.discounts.append(
                good_turing_discounts(np.bincount(counts, minlength=7)) / 1024
            )
        self.totals = {
            context: counter.total() for context, counter in self.after.items()
        }
        self.probability, self.weight = cache(self.probability), cache(self.weight)

    @staticmethod
    def events(text):
        tokens = (END, *split_on_whitespace(text), END)
        return [(tokens[max(i - 2, 0) : i], tokens[i]) for i in range(1, len(tokens))]

    def probability(self, context, token):
        if count := self.after[context][token]:
            return (count - self.discounts[len(context)][min(count, 6)]) / self.totals[
                context
            ]
        return self.weight(context) * (
            self.probability(context[1:], token) if context else 1
        )

    def weight(self, context):
        seen_tokens = list(self.after[context])
        lower_order_mass = (
            sum(self.probability(context[1:], token) for token in seen_tokens)
            if context
            else 0
        )
        return (1 - sum(self.probability(context, token) for token in seen_tokens)) / (
            1 - lower_order_mass
        )

    def row(self, text):
        events = self.events(text)
        unigram_counts = self.after[()]
        total = self.totals[()]
        base_score = sum(
            math.log10((unigram_counts[w] + 1) / (total + len(unigram_counts) + 1))
            for _, w in events
        )
        score = sum(math.log10(self.probability(*event)) for event in events)
        return {
            "n_tokens": len(events),
            "n_known": sum(unigram_counts[token] > 0 for _, token in events),
            "train_tokens": total,
            "base_score": pytest.approx(base_score, rel=1e-10),
            "score": pytest.approx(score, rel=1e-6),
        }


def assert_scores(scores_df, rows, reference):
    actual = sorted(
        collect_rows(scores_df.drop("held_out")), key=lambda row: str(row["doc_id"])
    )
    sorted_rows = sorted(rows, key=lambda row: str(row[0]))
    assert actual == [
        {"doc_id": doc_id, **reference.row(text)} for doc_id, text in sorted_rows
    ]


def test_discounts_match_good_turing_and_reserve_singleton_mass():
    counts_of_counts = np.array([0, 100_000, 30_000, 14_000, 8_000, 5_200, 3_600])
    discounts = good_turing_discounts(counts_of_counts) / 1024
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.216) / (1 - 0.216), abs=0.001)
    assert discounts[1:6] @ counts_of_counts[1:6] == pytest.approx(
        counts_of_counts[1], rel=0.001
    )
    assert list(good_turing_discounts(np.zeros(7)) / 1024)[1:6] == [0.5] * 5


@pytest.mark.parametrize(
    "sizes", [PartitionConfig(), PartitionConfig(block_bytes=20_000, shard_tokens=900)]
)
def test_scores_match_reference_regardless_of_partitioning(spark, out, sizes):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(rng, 20_000),
        *(prose(rng, 80) for _ in range(200)),
    ]
    texts += [" hot pair ".join(["", *prose(rng, 20).split()]) for _ in range(300)] + [
        ""
    ] * 400
    rows = [*enumerate(texts), (5, texts[5]), (None, "one two words")]
    reference = ReferenceKatz(
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    )
    scores_df = train_and_score(
        documents(spark, rows), expr("doc_id % 3 > 0"), out, sizes
    )
    assert_scores(scores_df, rows, reference)
    assert len(KatzModel(spark, out).parameters().placement.crowded_keys) > 0


def test_saved_model_scores_unseen_texts_and_is_normalized(spark, out):
    rng = random.Random(2)
    sizes = PartitionConfig(block_bytes=1000, shard_tokens=100)
    texts = [prose(rng, 12, vocabulary=25) for _ in range(30)]
    KatzModel.train(documents(spark, list(enumerate(texts))), out, sizes)
    reference = ReferenceKatz(texts)
    words = [synthetic_word(n) for n in range(1, 30)]
    rows = list(
        enumerate(f"{a} {b} {c}" for a in words[:3] for b in words[::4] for c in words)
    )
    assert_scores(
        KatzModel(spark, out).score(documents(spark, rows), sizes), rows, reference
    )
    vocab = [*reference.after[()], UNKNOWN]
    for context in list(reference.after):
        assert sum(
            reference.probability(context, token) for token in vocab
        ) == pytest.approx(1)


def test_empty_input_returns_no_rows_and_empty_model_scores_zero(spark, out):
    assert train_and_score(documents(spark, []), lit(True), out).count() == 0
    (row,) = KatzModel(spark, out).score(documents(spark, [(1, "a b")])).collect()
    assert tuple(row) == (1, 3, 0, 0, 0.0, 0.0)


@settings(deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(*[st.integers(0, 2**63 - 1) | st.integers(0, 2)] * 3), max_size=30
    )
)
def test_packing_factorization_and_lookup_handle_arbitrary_ids(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert unpack(pack(columns)).tolist() == columns.tolist()
    unique_indices, codes = factorize_rows(*columns)
    assert [rows[i] for i in unique_indices] == sorted(set(rows))
    assert [rows[i] for i in unique_indices[codes]] == rows
    *values, counts = count_distinct_rows(*columns)
    assert list(zip(zip(*values), counts)) == sorted(Counter(rows).items())
    pairs = columns[:2] >> 1
    table = count_distinct_rows(*pairs[:, ::2])[:2]
    index_by_pair = {pair: index for index, pair in enumerate(zip(*table))}
    assert list(find_rows(table, pairs)) == [
        index_by_pair.get(pair, -1) for pair in zip(*pairs)
    ]


def test_report_excludes_held_out_documents_from_training(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert {
        row.doc_id for row in scores_df.filter("held_out").collect()
    } == held_out_ids
    assert_scores(
        scores_df,
        rows,
        ReferenceKatz(text for doc_id, text in rows if doc_id not in held_out_ids),
    )
