"""Score full texts for toxicity with a bidirectional GRU over overlapping sliding windows.

A text's score is the maximum over its windows, so a toxic passage is not diluted by a long,
otherwise clean text. The network is trained in numpy on a bounded sample and then broadcast; the
sample bound also limits the model size. Scores depend only on the text.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    octet_length,
    struct,
    xxhash64,
)

from changeloom.llm.embeddings import EMBEDDING_DIM, Embeddings, Lexicon
from changeloom.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from changeloom.llm.recurrent import Adam, AttentiveGru, ForwardCache, sigmoid
from changeloom.llm.scratch import ScratchSpace
from changeloom.llm.shingles import SKETCH_SIZE, ShingleSets
from changeloom.llm.tasks import ship_package, split_batches, repartition_if_few_files
from changeloom.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words

THRESHOLD = 0.7
WINDOW_WORDS, STRIDE_WORDS = 32, 16

_PADDING = -1
_WINDOWS_PER_BATCH = 384


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    At most ``documents_per_class`` documents and ``bytes_per_class`` bytes are sampled per class.
    Each of the ``passes`` finds every sampled document's highest-scoring window and then runs
    ``steps`` gradient descent steps on those windows.
    """

    documents_per_class: int = 20_000
    bytes_per_class: int = 8 << 20
    hidden: int = 16
    passes: int = 5
    steps: int = 140
    batch: int = 32
    rate: float = 0.02
    embedding_rate: float = 0.03
    seed: int = 0


class SlidingWindows:
    """Overlapping word windows over a batch of texts. A text's last window ends at its last word."""

    def __init__(self, texts: TokenizedTexts):
        lengths, self._ids = texts.lengths, texts.ids
        last_starts = np.maximum(lengths - WINDOW_WORDS, 0)
        self.counts = np.where(lengths > 0, -(-last_starts // STRIDE_WORDS) + 1, 0)
        self.text = lengths_to_segment_ids(self.counts)
        local_starts = np.minimum(
            STRIDE_WORDS * concat_ranges(0, self.counts), last_starts[self.text]
        )
        self._starts, self._stops = (
            texts.offsets[self.text] + local_starts,
            texts.offsets[self.text + 1],
        )

    def __len__(self) -> int:
        return len(self.text)

    def words(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return one column of word ids per selected window, padded if the text is too short."""
        positions = self._starts[indices] + np.arange(WINDOW_WORDS)[:, None]
        return np.where(
            positions < self._stops[indices],
            self._ids.take(positions, mode="clip"),
            _PADDING,
        )

    def in_batches(self) -> Iterator[np.ndarray]:
        """Yield the word ids of all windows in batches sized to fit the CPU cache."""
        for start in range(0, len(self), _WINDOWS_PER_BATCH):
            yield self.words(slice(start, start + _WINDOWS_PER_BATCH))

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that has words."""
        return np.lexsort((scores, self.text))[
            lengths_to_offsets(self.counts)[1:][self.counts > 0] - 1
        ]


class ToxicityModel:
    """A toxicity classifier trained on ``texts``. ``prior`` is the toxic fraction before sampling.

    If either class has no examples, training is skipped and texts are scored with the prior.
    """

    def __init__(
        self, texts: pa.Array, labels: np.ndarray, prior: float, config: TrainingConfig
    ):
        self._prior, self._network = prior, None
        keep_mask = _deduplication_mask(texts, labels)
        words = split_words(texts.filter(keep_mask), NOT_ALPHANUMERIC)
        labels = labels[keep_mask]
        if len(set(labels[words.lengths > 0])) < 2:
            return
        rng = np.random.default_rng(config.seed)
        self._embeddings = Embeddings(words, labels, rng)
        self._network = AttentiveGru(EMBEDDING_DIM, config.hidden, rng)
        self._network.weights["offset"] += np.log(prior / (1 - prior))
        # A word's input features differ between toxic and clean training texts.
        encoded = pa.array(
            2 * words.ids + np.repeat(labels, words.lengths)
        ).dictionary_encode()
        ids = encoded.indices.to_numpy()
        pair_keys = encoded.dictionary.to_numpy()
        lexicon = replace(
            self._embeddings.lexicon(words).take(pair_keys // 2), labels=pair_keys % 2
        )
        self._fit(SlidingWindows(replace(words, ids=ids)), lexicon, labels, config, rng)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        scores = np.where(words.lengths > 0, self._prior, 0.0)
        if self._network and len(words.ids):
            windows = SlidingWindows(words)
            logits = self._logits(windows, self._embeddings.lexicon(words))
            scores[windows.counts > 0] = sigmoid(
                logits[windows.worst(logits)].astype(np.float64)
            )
        return scores

    def _logits(self, windows: SlidingWindows, lexicon: Lexicon) -> np.ndarray:
        inputs = self._embeddings.inputs(lexicon)
        return np.concatenate(
            [self._forward(inputs, words) for words in windows.in_batches()]
        )

    def _forward(
        self, inputs: np.ndarray, words: np.ndarray, cache: ForwardCache | None = None
    ):
        sequences = inputs.take(words, axis=0)
        mask = words != _PADDING
        sequences[~mask] = 0
        return self._network.logits(sequences.swapaxes(1, 2), mask, cache)

    def _fit(
        self,
        windows: SlidingWindows,
        lexicon: Lexicon,
        labels: np.ndarray,
        config: TrainingConfig,
        rng: np.random.Generator,
    ) -> None:
        optimizer = Adam(self._network.weights)
        is_toxic = labels[windows.text]
        # The network is untrained on the first pass, so rank windows by their highest word score.
        word_scores = np.append(self._embeddings.inputs(lexicon)[:, 0], 0)
        initial_scores = np.concatenate(
            [word_scores[words].max(axis=0) for words in windows.in_batches()]
        )
        initial_scores = initial_scores + 1e-3 * rng.random(len(initial_scores))
        # Every window of a clean text is a negative example. The weights correct for class sampling.
        clean_weight = (1 - self._prior) / 2
        weights = (
            np.repeat([self._prior, clean_weight, clean_weight], config.batch)
            / config.batch
        )
        for epoch in range(config.passes):
            top_ids = windows.worst(
                self._logits(windows, lexicon) if epoch else initial_scores
            )
            pools = (
                top_ids[is_toxic[top_ids]],
                top_ids[~is_toxic[top_ids]],
                np.flatnonzero(~is_toxic),
            )
            for _ in range(config.steps):
                batch_ids = np.concatenate(
                    [rng.choice(pool, config.batch) for pool in pools]
                )
                words = windows.words(batch_ids)
                gradients = self._descend(
                    lexicon, words, is_toxic[batch_ids], weights, config
                )
                optimizer.step(gradients, config.rate / 2**epoch)

    def _descend(
        self, lexicon: Lexicon, words, labels, weights, config: TrainingConfig
    ) -> dict:
        """Update the embeddings on a batch's cross-entropy loss and return the network gradients."""
        mask, cache = words != _PADDING, ForwardCache()
        unique_ids, words[mask] = np.unique(words[mask], return_inverse=True)
        lexicon = lexicon.take(unique_ids)
        inputs = self._embeddings.inputs(lexicon)
        logit_grads = weights * (sigmoid(self._forward(inputs, words, cache)) - labels)
        gradients, sequence_grads = self._network.gradients(
            cache, logit_grads.astype(np.float32)
        )
        input_grads = np.zeros_like(inputs)
        np.add.at(input_grads, words[mask], sequence_grads.swapaxes(1, 2)[mask])
        self._embeddings.descend(lexicon, inputs, config.embedding_rate * input_grads)
        return gradients


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Null ids, labels and texts are ignored, texts are deduplicated, and conflicting labels resolve
    to toxic. The sample is selected by a hash of the text.
    """
    valid_labels_df = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts_df = documents.select("doc_id", "text").where(
        "doc_id IS NOT NULL AND text <> ''"
    )
    sizes_df = texts_df.groupBy("doc_id").agg(
        F.sum(octet_length("text")).alias("size"), F.min(xxhash64("text")).alias("lot")
    )
    canonical_doc = F.min(struct("size", "doc_id")).alias("copy")
    deduped_df = (
        sizes_df.join(valid_labels_df, "doc_id")
        .groupBy("lot", "toxic")
        .agg(canonical_doc)
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        labelled_df = scratch.table(deduped_df.select("lot", "toxic", "copy.*"))
        (prior,) = labelled_df.agg(avg("toxic")).first()
        sampled_labels = pa.concat_tables(
            _sample_class(labelled_df, label, config) for label in (0, 1)
        )
    sample = texts_df.join(
        broadcast(documents.sparkSession.createDataFrame(sampled_labels)), "doc_id"
    )
    sample = (
        sample.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .toArrow()
        .sort_by("text")
    )
    is_toxic = sample["toxic"].to_numpy() == 1
    return ToxicityModel(
        sample["text"].combine_chunks(), is_toxic, prior or 0.0, config
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add a toxicity score between 0 and 1 in the column ``name``.

    Each row is scored independently on its full text. A text that is null, empty or has no letters
    or digits scores 0.
    """
    ship_package(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text", 4 << 20)
        return pa.array(
            np.concatenate(
                [broadcast_model.value.scores(batch["text"]) for batch in batches]
            )
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when the column is filtered.
    return repartition_if_few_files(documents).withColumn(
        name, score.asNondeterministic()("text")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all their columns."""
    score_col = f"score_{uuid.uuid4().hex}"
    return (
        score_toxicity(documents, model, score_col)
        .where(col(score_col) < threshold)
        .drop(score_col)
    )


def _sample_class(
    labelled_df: DataFrame, label: int, config: TrainingConfig
) -> pa.Table:
    eligible_df = labelled_df.where(
        f"toxic = {label} AND size <= {config.bytes_per_class}"
    )
    # The "lot" hashes are uniformly distributed, so prefilter to the lowest and sort only those.
    fraction = min(4 * config.documents_per_class / max(eligible_df.count(), 1), 1)
    candidates_df = eligible_df.where(col("lot") <= (fraction - 0.5) * 2.0**64)
    sample = candidates_df.orderBy("lot").limit(config.documents_per_class).toArrow()
    remaining_bytes = config.bytes_per_class
    keep_mask = []
    for size in sample["size"].to_pylist():
        keep_mask.append(size <= remaining_bytes)
        remaining_bytes -= size * keep_mask[-1]
    return sample.select(["doc_id", "toxic"]).filter(pa.array(keep_mask, pa.bool_()))


def _deduplication_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask of texts that are not near-duplicates of an earlier text in the same class.

    Duplicates would make every rare word in a toxic text appear predictive of several labels.
    """
    batches = split_batches([pa.record_batch({"text": texts})], "text", 1 << 20)
    sketches = [ShingleSets.of(batch["text"], 3).sketches() for batch in batches]
    bands = np.concatenate([np.empty((0, SKETCH_SIZE), np.uint16), *sketches]).view(
        np.uint64
    )
    return ~np.any([pd.Index(band ^ labels).duplicated() for band in bands.T], axis=0)
