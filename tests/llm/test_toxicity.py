"""Test the toxicity classifier's gradients and its accuracy on unseen texts.

The insults and the surrounding texts are synthetic test data.
"""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from changeloom.llm import queries, toxicity
from changeloom.llm.recurrent import AttentiveGru, ForwardCache
from changeloom.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    SlidingWindows,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from changeloom.llm.words import NOT_ALPHANUMERIC, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support.compare import collect_rows

INSULTS = ("blockhead", "dunce", "nitwit", "oaf")


def insulting(rng, words):
    tokens = prose(rng, words).split()
    tokens.insert(rng.randint(0, words), rng.choice(INSULTS))
    return " ".join(tokens)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, (prose if n % 6 else insulting)(rng, rng.randint(5, 150)))
        for n in range(600)
    ]
    label_rows = [(n, int(n % 6 == 0)) for n, _ in rows]
    edge_case_rows = [(None, "oaf"), (700, None), (701, ""), (702, "?!"), rows[0]]
    edge_case_labels = [
        (None, 0),
        (700, 1),
        (701, 1),
        (702, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    return train_toxicity(
        documents(spark, rows + edge_case_rows),
        labels(spark, label_rows + edge_case_labels),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = AttentiveGru(3, 4, rng, np.float64)
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    logit_grads = rng.normal(size=2)
    cache = ForwardCache()
    baseline = network.logits(inputs, mask, cache) @ logit_grads
    weight_grads, input_grads = network.gradients(cache, logit_grads)
    pairs = [
        (network.weights[name], gradient) for name, gradient in weight_grads.items()
    ]
    for values, gradient in [*pairs, (inputs, input_grads)]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            delta = network.logits(inputs, mask) @ logit_grads - baseline
            values[index] -= 1e-7
            assert delta / 1e-7 == pytest.approx(gradient[index], abs=1e-5)


@pytest.mark.parametrize("length", [1, 31, 32, 33, 48, 49, 1000])
def test_sliding_windows_cover_every_sixteen_word_span(length):
    texts = pa.array([" ".join(map(str, range(length))), None])
    windows = SlidingWindows(split_words(texts, NOT_ALPHANUMERIC)).words(slice(None)).T
    for start in range(length):
        assert any(
            {start, min(start + 16, length) - 1} <= set(window) for window in windows
        )


def test_classifies_unseen_texts_accurately(model):
    rng = random.Random(2)
    for make_text, is_toxic in ((prose, False), (insulting, True)):
        texts = pa.array([make_text(rng, rng.randint(1, 400)) for _ in range(300)])
        assert np.mean((model.scores(texts) >= THRESHOLD) == is_toxic) > 0.97


def test_detects_single_insult_anywhere_in_long_text(model):
    filler = prose(random.Random(3), 50_000, vocabulary=50)
    texts = [
        f"Dunce, {filler} {filler}",
        f"{filler} DUNCE {filler}",
        f"{filler} {filler} dunce!",
        filler,
    ]
    assert list(model.scores(pa.array(texts)) >= THRESHOLD) == [True, True, True, False]


def test_scores_are_batch_independent_and_edge_case_rows_are_retained(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "lo mi oaf ka"),
        (20, "lo mi oaf ka"),
    ]
    df = documents(spark, rows)
    for row in collect_rows(score_toxicity(df, model)):
        (unbatched_score,) = model.scores(pa.array([row["text"]], pa.string()))
        assert row["score"] == pytest.approx(unbatched_score, abs=1e-6)
        assert (row["score"] == 0) == (not (row["text"] or "").strip())
    filtered_df = drop_toxic(df, model)
    assert filtered_df.columns == df.columns
    assert dict(filtered_df.select("doc_id", "score").collect()) == {
        n: "x" for n, _ in rows[:-2]
    }
    assert filtered_df.count() == len(rows) - 2
    assert drop_toxic(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(("known", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark, known, score):
    model = train_toxicity(documents(spark, [(1, "some text")]), labels(spark, known))
    assert list(model.scores(pa.array(["other text", ""]))) == [score, 0]


def test_training_sample_respects_per_class_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "ToxicityModel", lambda texts, is_toxic, *_: (texts, is_toxic)
    )
    rows = [(n, f"{n:0{100 if n % 2 else 10}d}") for n in range(200)] + [
        (201, "x" * 5000)
    ]
    labels_df = labels(spark, [(n, n % 2) for n, _ in rows])
    config = TrainingConfig(documents_per_class=30, bytes_per_class=1000)
    _, is_toxic = train_toxicity(documents(spark, rows), labels_df, config)
    assert (is_toxic.sum(), (~is_toxic).sum()) == (10, 30)


def test_toxicity_scores_query_is_accurate_on_held_out_documents(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    scores = collect_rows(queries.toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in scores
    )
    true_labels = dict(
        queries.read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        held_out_rows = [
            row
            for row in scores
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert (
            np.mean([row["predicted"] == label for row in held_out_rows]) >= min_recall
        )
