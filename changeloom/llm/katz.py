"""A trigram language model with Katz backoff, trained and stored in partitioned tables.

The probability of an observed n-gram is its Good-Turing discounted count divided by its context
count. The discounted mass is redistributed to unseen words in proportion to their lower-order
probability, with a backoff weight that normalizes each context's distribution. The mass discounted
from unigrams is the out-of-vocabulary probability. No n-grams are pruned.

Document blocks shuffle their distinct n-grams to the model's shards: for aggregation during
training, and to look up counts and weights during scoring. Even a frequent n-gram shuffles only
one row per block.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from changeloom.llm.ngrams import (
    NgramPartitioner,
    count_distinct_rows,
    factorize_rows,
    find_rows,
    sum_by_group,
)
from changeloom.llm.packets import (
    argsort_by_destination,
    pack,
    scatter,
    unpack,
    unpack_all,
)
from changeloom.llm.ragged import lengths_to_offsets, lengths_to_segment_ids, run_heads
from changeloom.llm.scratch import (
    LARGE_ROW_OPTIONS,
    ScratchSpace,
    keep,
    get_shuffle_partitions,
    write_table,
)
from changeloom.llm.tasks import map_batches, map_groups, iter_single_row_batches
from changeloom.llm.word_ids import NO_WORD, WordFrequencies, WordBlocks
from changeloom.sinks.folders import Folder

# Counts above this are considered reliable and get no Good-Turing discount.
_MAX_DISCOUNTED_COUNT = 5
# Discounts are fixed-point integers with this many units per count, so sums are exact in any order.
_FIXED_POINT_SCALE = 1 << 10
_PACKET_SCHEMA = "shard long, block long, packet binary"
_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings, which do not affect the results.

    Each block sends a packet to each shard, so larger corpora benefit from larger sizes. A task
    needs about 30 bytes of memory per block byte and 250 per shard token. Scoring is split into
    ``passes``, and only one pass has its lookup requests and responses on disk at a time.
    """

    block_bytes: int = 6 << 20
    shard_tokens: int = 750_000
    passes: int = 3


def good_turing_discounts(count_histogram: np.ndarray) -> np.ndarray:
    """Return fixed-point discounts for counts 0 to 5, followed by one for all higher counts.

    ``count_histogram`` holds the number of n-grams with each count from 0 to 6. If Katz's formula
    yields no ratio in (0, 1], as happens on sparse data, the discount falls back to 0.5. Even
    reliable counts are discounted by one fixed-point unit, so no word has zero probability.
    """
    count_of_counts = count_histogram.astype(np.float64)
    counts = np.arange(1, _MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (
            (_MAX_DISCOUNTED_COUNT + 1)
            * count_of_counts[_MAX_DISCOUNTED_COUNT + 1]
            / count_of_counts[1]
        )
        turing_ratios = (
            (counts + 1)
            * count_of_counts[counts + 1]
            / (counts * count_of_counts[counts])
        )
        katz_ratios = (turing_ratios - correction) / (1 - correction)
        discounts = np.where(
            (katz_ratios > 0) & (katz_ratios <= 1), counts * (1 - katz_ratios), 0.5
        )
    scaled_discounts = (
        np.rint(discounts * _FIXED_POINT_SCALE)
        .astype(np.int64)
        .clip(1, counts * _FIXED_POINT_SCALE - 1)
    )
    return np.concatenate([[0], scaled_discounts, [1]])


@dataclass(frozen=True)
class ModelParameters:
    """Model parameters small enough to ship to every task. ``discounts`` has one row per order."""

    frequencies: WordFrequencies
    placement: NgramPartitioner
    discounts: np.ndarray

    def given_up(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the fixed-point discounts for n-gram counts of the given order."""
        return self.discounts[order - 1].take(counts, mode="clip")

    def kept(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the fixed-point counts after discounting."""
        return counts * _FIXED_POINT_SCALE - self.given_up(order, counts)

    def to_json(self) -> str:
        """Serialize the parameters to JSON."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize parameters written by ``to_json``."""

        def decode_arrays(obj: dict) -> dict:
            list_keys = {name for name, value in obj.items() if isinstance(value, list)}
            return obj | {name: np.array(obj[name], np.int64) for name in list_keys}

        parsed = json.loads(text, object_hook=decode_arrays)
        frequencies = WordFrequencies(**parsed["frequencies"])
        return cls(
            frequencies, NgramPartitioner(**parsed["placement"]), parsed["discounts"]
        )


@dataclass(frozen=True)
class KatzModel:
    """A model stored at ``path`` as a ``vocabulary`` table and sharded ``ngrams`` and ``backoffs``."""

    spark: SparkSession
    path: str

    @classmethod
    def train(
        cls,
        documents_df: DataFrame,
        path: str,
        config: PartitionConfig = PartitionConfig(),
    ) -> Self:
        """Train a model on all documents and write it to a new directory."""
        with ScratchSpace(documents_df.sparkSession) as scratch:
            return _train(documents_df, lit(True), path, config, scratch)[0]

    def score(
        self, documents_df: DataFrame, config: PartitionConfig = PartitionConfig()
    ) -> DataFrame:
        """Return each input row's ``doc_id`` and the log10 probability of its tokens as ``score``.

        Text is split on whitespace, ASCII-lowercased and terminated with an end token; null or
        empty text has only the end token. The output also includes ``n_tokens``, ``n_known``
        (tokens seen in training), ``train_tokens`` and ``base_score`` (the score under a unigram
        model with add-one smoothing). Duplicate rows are counted and scored separately. A model
        trained on no documents scores every text as 0.
        """
        with ScratchSpace(self.spark) as scratch:
            blocks = WordBlocks.of(
                _flag_training_documents(documents_df, lit(False)),
                config.block_bytes,
                scratch,
            )
            return _score(
                self, blocks.encoded(self.table("vocabulary"), scratch), config, scratch
            )

    def table(self, name: str) -> DataFrame:
        """Read one of the model's tables."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def parameters(self) -> ModelParameters:
        """Load the model's unigram counts, discounts and partitioner."""
        return ModelParameters.from_json(
            Folder(self.spark, self.path).read("parameters.json")
        )


def train_and_score(
    documents_df: DataFrame,
    train_filter: Column,
    path: str,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Train a model at ``path`` on documents matching ``train_filter``, then score all documents.

    Training and scoring share a single scan of the text.
    """
    with ScratchSpace(documents_df.sparkSession) as scratch:
        return _score(
            *_train(documents_df, train_filter, path, config, scratch), config, scratch
        )


def _flag_training_documents(
    documents_df: DataFrame, train_filter: Column
) -> DataFrame:
    is_training = coalesce(train_filter, lit(False)).alias("training")
    return documents_df.select(col("doc_id").cast("long"), "text", is_training)


def _train(
    documents_df: DataFrame,
    train_filter: Column,
    path: str,
    config: PartitionConfig,
    scratch: ScratchSpace,
) -> tuple[KatzModel, DataFrame]:
    """Train a model and return it with all documents encoded as its vocabulary IDs."""
    spark = documents_df.sparkSession
    blocks = WordBlocks.of(
        _flag_training_documents(documents_df, train_filter),
        config.block_bytes,
        scratch,
    )
    vocabulary_df = write_table(blocks.vocabulary(scratch), f"{path}/vocabulary")
    corpus_df = blocks.encoded(vocabulary_df, scratch)
    scratch.release(blocks.table)
    num_training_docs = corpus_df.select(explode("training")).filter("col").count()
    frequencies = WordFrequencies.of(vocabulary_df, num_training_docs)
    partitioner = _build_partitioner(corpus_df, frequencies, config)

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            _count_block_ngrams(block, partitioner)
            for block in iter_single_row_batches(batches)
        )

    counts_by_shard = map_batches(corpus_df, emit_counts, _PACKET_SCHEMA).groupBy(
        "shard"
    )
    schema = "shard long, packet binary, histogram array<long>"
    ngrams_df = map_groups(
        counts_by_shard,
        lambda packets: _merge_shard_counts(packets, partitioner),
        schema,
    )
    ngrams_df = write_table(ngrams_df, f"{path}/ngrams", **LARGE_ROW_OPTIONS)
    params = ModelParameters(
        frequencies, partitioner, _compute_discounts(frequencies, ngrams_df)
    )

    def emit_masses(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            _compute_context_masses(shard, params)
            for shard in iter_single_row_batches(batches)
        )

    masses_df = map_batches(
        ngrams_df.selectExpr("shard AS block", "packet"), emit_masses, _PACKET_SCHEMA
    )
    backoffs_df = map_groups(
        masses_df.groupBy("shard"),
        lambda packets: _compute_backoff_weights(packets, frequencies),
        "shard long, packet binary",
    )
    write_table(backoffs_df, f"{path}/backoffs", **LARGE_ROW_OPTIONS)
    Folder(spark, path).create("parameters.json", params.to_json())
    return KatzModel(spark, path), corpus_df


def _build_partitioner(
    corpus_df: DataFrame, frequencies: WordFrequencies, config: PartitionConfig
) -> NgramPartitioner:
    """Choose the number of shards and count the hot bigrams, which exceed a quarter of a shard."""
    min_shards = math.ceil(frequencies.tokens / config.shard_tokens)
    num_shards = max(min_shards, get_shuffle_partitions(corpus_df.sparkSession))
    hot_threshold = frequencies.tokens // (4 * num_shards)
    id_limit = frequencies.ids_above(hot_threshold)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for tokens, ids in map(
            _unpack_training_tokens, iter_single_row_batches(batches)
        ):
            prev_tokens = np.roll(tokens, 1)
            both_frequent = np.maximum(prev_tokens, tokens) < np.searchsorted(
                ids, id_limit
            )
            keys, counts = count_distinct_rows(
                ids[prev_tokens[both_frequent]] * id_limit + ids[tokens[both_frequent]]
            )
            yield {"key": keys, "count": counts}

    counts_by_key = map_batches(
        corpus_df, count_bigrams, "key long, count long"
    ).groupBy("key")
    hot_bigrams = (
        counts_by_key.agg(F.sum("count").alias("count"))
        .filter(col("count") > hot_threshold)
        .collect()
    )
    return NgramPartitioner(
        num_shards, id_limit, *np.array(sorted(hot_bigrams), np.int64).reshape(-1, 2).T
    )


def _count_block_ngrams(block: pa.RecordBatch, partitioner: NgramPartitioner) -> dict:
    """Count the n-grams in a block's training documents and pack the counts by shard."""
    tokens, ids = _unpack_training_tokens(block)
    *ngrams, counts = count_distinct_rows(
        *partitioner.ngrams(tokens, ids, with_words=False)
    )
    ngrams = [ids.take(column) for column in ngrams]
    return _build_packets(block, partitioner.shard(*ngrams), [*ngrams, counts])


def _merge_shard_counts(packets: pa.Table, partitioner: NgramPartitioner) -> dict:
    """Merge a shard's partial counts and build histograms of its low bigram and trigram counts."""
    *ngrams, counts = unpack_all(packets["packet"].to_pylist(), 4)
    unique_idx, group_ids = factorize_rows(*ngrams)
    (middle, last, first), counts = (
        column[unique_idx] for column in ngrams
    ), sum_by_group(group_ids, counts)
    _, bigram_counts = _aggregate_bigrams(middle, last, first, counts, partitioner)
    num_bins = _MAX_DISCOUNTED_COUNT + 2
    low_counts = (
        values[values < num_bins]
        for values in (bigram_counts, counts[first != NO_WORD])
    )
    histogram = np.concatenate(
        [np.bincount(values, minlength=num_bins) for values in low_counts]
    )
    packet = pack([middle, last, first, counts])
    return {"shard": packets["shard"][:1], "packet": [packet], "histogram": [histogram]}


def _aggregate_bigrams(
    middle, last, first, counts, partitioner: NgramPartitioner
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's offset in a sorted shard and its count (0 if another shard owns it)."""
    starts = np.flatnonzero(run_heads(middle) | run_heads(last))
    return starts, np.add.reduceat(
        counts * partitioner.is_at_home(middle, last, first), starts
    )


def _compute_discounts(
    frequencies: WordFrequencies, ngrams_df: DataFrame
) -> np.ndarray:
    histograms = np.zeros((3, _MAX_DISCOUNTED_COUNT + 2), np.int64)
    is_low = frequencies.counts < histograms.shape[1]
    np.add.at(
        histograms[0], frequencies.counts[is_low], frequencies.ids_with_count[is_low]
    )
    totals_df = ngrams_df.select(posexplode("histogram")).groupBy("pos").sum("col")
    for bin_idx, total in totals_df.collect():
        histograms[1:].flat[bin_idx] = total
    return np.array([good_turing_discounts(histogram) for histogram in histograms])


def _compute_context_masses(shard: pa.RecordBatch, params: ModelParameters) -> dict:
    """Sum a shard's n-gram discounts and lower-order discounted counts by context."""
    middle, last, first, counts = unpack(shard["packet"][0].as_py())
    starts, bigram_counts = _aggregate_bigrams(
        middle, last, first, counts, params.placement
    )
    hot_counts = params.placement.crowded_count(middle[starts], last[starts])
    group_sizes = np.diff(starts, append=len(last))
    suffix_counts = np.repeat(np.maximum(bigram_counts, hot_counts), group_sizes)
    is_trigram = first != NO_WORD
    is_owned = bigram_counts > 0
    bigram_idx = starts[is_owned]
    unigram_counts = params.frequencies.count(last[bigram_idx])

    context_first = np.concatenate(
        [first[is_trigram], np.full(len(bigram_idx), NO_WORD)]
    )
    context_last = np.concatenate([middle[is_trigram], middle[bigram_idx]])
    discount_mass = params.given_up(3, counts[is_trigram]), params.given_up(
        2, bigram_counts[is_owned]
    )
    lower_mass = params.kept(2, suffix_counts[is_trigram]), params.kept(
        1, unigram_counts
    )
    unique_idx, group_ids = factorize_rows(context_first, context_last)
    sums = [
        sum_by_group(group_ids, np.concatenate(masses))
        for masses in (discount_mass, lower_mass)
    ]
    contexts = context_first[unique_idx], context_last[unique_idx]
    return _build_packets(
        shard, params.placement.shard(*contexts, NO_WORD), [*contexts, *sums]
    )


def _compute_backoff_weights(packets: pa.Table, frequencies: WordFrequencies) -> dict:
    """Compute a shard's backoff weights: discount mass over remaining lower-order probability."""
    context_first, context_last, *masses = unpack_all(packets["packet"].to_pylist(), 4)
    unique_idx, group_ids = factorize_rows(context_first, context_last)
    context_first = context_first[unique_idx]
    context_last = context_last[unique_idx]
    discount_mass, lower_mass = (sum_by_group(group_ids, mass) for mass in masses)
    lower_total = _FIXED_POINT_SCALE * np.where(
        context_first == NO_WORD, frequencies.tokens, frequencies.count(context_last)
    )
    # Division by the context count is deferred to scoring, where that count is already available.
    weights = (
        discount_mass / _FIXED_POINT_SCALE * lower_total / (lower_total - lower_mass)
    ).astype(np.float32)
    return {
        "shard": packets["shard"][:1],
        "packet": [pack([context_first, context_last, weights.view(np.int32)])],
    }


def _score(
    model: KatzModel,
    corpus_df: DataFrame,
    config: PartitionConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    params = model.parameters()
    partitioner = params.placement

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            _build_lookup_requests(block, partitioner)
            for block in iter_single_row_batches(batches)
        )

    # If the corpus is much larger than the model, spread its lookups across replicas of each shard.
    (total_tokens,) = corpus_df.select(explode("n_tokens")).agg(F.sum("col")).first()
    num_replicas = math.ceil(
        (total_tokens or 1) / (config.passes * partitioner.shards * config.shard_tokens)
    )
    ngrams_df, backoffs_df = (
        model.table(name).select("shard", "packet", lit(name).alias("table"))
        for name in ("ngrams", "backoffs")
    )
    replicas_df = ngrams_df.union(backoffs_df).withColumn(
        "turn", expr(f"explode(sequence(0, {num_replicas - 1}))")
    )

    def score_pass(pass_idx: int) -> DataFrame:
        blocks_df = corpus_df.filter(
            pmod(xxhash64("block"), lit(config.passes)) == pass_idx
        )
        requests_df = map_batches(
            blocks_df.select("block", "tokens", "ids"), emit_requests, _PACKET_SCHEMA
        )
        requests_df = requests_df.withColumn(
            "turn", pmod(F.hash("block"), lit(num_replicas))
        )
        by_shard = requests_df.groupBy("shard", "turn").cogroup(
            replicas_df.groupBy("shard", "turn")
        )
        responses_df = map_groups(
            by_shard,
            lambda *tables: _serve_lookup_requests(*tables, partitioner),
            _PACKET_SCHEMA,
        )
        responses_df = scratch.table(responses_df, **LARGE_ROW_OPTIONS)
        by_block = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
        scores_df = keep(
            map_groups(
                by_block, lambda *tables: _score_block(*tables, params), _SCORE_SCHEMA
            )
        )
        scratch.release(responses_df)
        return scores_df

    return reduce(DataFrame.union, map(score_pass, range(config.passes)))


def _build_lookup_requests(
    block: pa.RecordBatch, partitioner: NgramPartitioner
) -> dict:
    """Pack a block's distinct n-grams into one lookup request per shard."""
    tokens, ids = _unpack_tokens(block)
    *ngrams, _ = count_distinct_rows(*partitioner.ngrams(tokens, ids, with_words=True))
    ngrams = [ids.take(column) for column in ngrams]
    return _build_packets(block, partitioner.shard(*ngrams), ngrams)


def _serve_lookup_requests(
    requests: pa.Table, shard_data: pa.Table, partitioner: NgramPartitioner
) -> dict:
    """Look up each requested n-gram's count, plus the count and weight of its last two words."""
    if not len(requests):
        return {"shard": [], "block": [], "packet": []}
    tables = {row["table"]: [row["packet"]] for row in shard_data.to_pylist()}
    middle, last, first, counts = unpack_all(tables.get("ngrams", []), 4)
    *contexts, weights = unpack_all(tables.get("backoffs", []), 3)
    starts, bigram_counts = _aggregate_bigrams(middle, last, first, counts, partitioner)
    counts[first == NO_WORD] = 0

    request_batches = [unpack(packet) for packet in requests["packet"].to_pylist()]
    *suffixes, first_words = np.concatenate(request_batches, axis=1)
    bigram_idx = find_rows((middle[starts], last[starts]), suffixes)
    trigram_idx = find_rows(
        (lengths_to_segment_ids(np.diff(starts, append=len(last))), first),
        (bigram_idx, first_words),
    )
    lookups = (
        (counts, trigram_idx),
        (bigram_counts, bigram_idx),
        (weights, find_rows(contexts, suffixes)),
    )
    responses = [np.append(values, 0).take(indices) for values, indices in lookups]
    bounds = pairwise(lengths_to_offsets([batch.shape[1] for batch in request_batches]))
    packets = [
        pack([column[start:stop] for column in responses]) for start, stop in bounds
    ]
    return {"shard": requests["shard"], "block": requests["block"], "packet": packets}


def _resolve_ngram_stats(
    tokens: np.ndarray, ids: np.ndarray, responses: pa.Table, params: ModelParameters
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the counts and backoff weights of the n-grams ending at each token, by order."""
    ngrams = params.placement.ngrams(tokens, ids, with_words=True)
    n_tokens = len(tokens)
    unique_idx, group_ids = factorize_rows(*ngrams)
    requested = [ids.take(column.take(unique_idx)) for column in ngrams]
    response_idx = np.empty(len(unique_idx), np.int32)
    response_idx[argsort_by_destination(params.placement.shard(*requested))] = (
        np.arange(len(unique_idx))
    )
    trigram_idx, hot_idx, unigram_idx = np.split(
        response_idx.take(group_ids), [n_tokens, len(group_ids) - len(ids)]
    )
    bigram_idx = trigram_idx.copy()
    bigram_idx[~params.placement.is_at_home(*requested).take(group_ids[:n_tokens])] = (
        hot_idx
    )

    trigram_counts, bigram_counts, weights = unpack_all(
        responses.sort_by("shard")["packet"].to_pylist(), 3
    )
    weights = weights.astype(np.int32).view(np.float32)
    unigram_counts = params.frequencies.count(ids)
    counts = [
        unigram_counts.take(tokens),
        bigram_counts.take(bigram_idx),
        trigram_counts.take(trigram_idx),
    ]
    return counts, [weights.take(unigram_idx).take(tokens), weights.take(bigram_idx)]


def _score_block(block: pa.Table, responses: pa.Table, params: ModelParameters) -> dict:
    """Score a block's documents using the responses to its lookup requests."""
    (tokens, ids), frequencies = _unpack_tokens(block), params.frequencies
    counts, weights = _resolve_ngram_stats(tokens, ids, responses, params)
    total_mass = _FIXED_POINT_SCALE * frequencies.tokens
    oov_mass = int(params.given_up(1, frequencies.counts) @ frequencies.ids_with_count)

    def compute_probabilities(order: int, positions: np.ndarray) -> np.ndarray:
        """Return each selected token's probability given the preceding ``order - 1`` tokens."""
        mass = params.kept(order, counts[order - 1][positions])
        if order == 1:
            return np.where(mass > 0, mass, oov_mass or 1) / (total_mass or 1)
        # The context is the lower-order n-gram ending at the previous token.
        context_counts = counts[order - 2][positions - 1]
        backoff_weights = weights[order - 2][positions - 1]
        is_known_context = backoff_weights > 0
        adjusted_counts = mass / _FIXED_POINT_SCALE
        is_unseen = mass == 0
        lower_order_probs = compute_probabilities(order - 1, positions[is_unseen])
        adjusted_counts[is_unseen] = (
            np.where(is_known_context, backoff_weights, 1)[is_unseen]
            * lower_order_probs
        )
        return adjusted_counts / np.where(is_known_context, context_counts, 1)

    n_tokens = block["n_tokens"][0].values.to_numpy()
    add_one_probs = (counts[0] + 1) / (frequencies.tokens + frequencies.distinct + 1)
    token_metrics = {
        "n_known": (counts[0] > 0).astype(np.int64),
        "base_score": np.log10(add_one_probs),
        "score": np.log10(compute_probabilities(3, np.arange(len(tokens)))),
    }
    starts = lengths_to_offsets(n_tokens)[:-1]
    return {
        "doc_id": block["doc_id"][0].values,
        "n_tokens": n_tokens,
        "train_tokens": np.full(len(starts), frequencies.tokens),
        **{
            name: np.add.reduceat(values, starts)
            for name, values in token_metrics.items()
        },
    }


def _unpack_tokens(block: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [unpack(block[name][0].as_py())[0] for name in ("tokens", "ids")]


def _unpack_training_tokens(block: pa.RecordBatch) -> list[np.ndarray]:
    tokens, ids = _unpack_tokens(block)
    is_training, lengths = (
        block[name].flatten().to_numpy(False) for name in ("training", "n_tokens")
    )
    return [tokens[np.repeat(is_training, lengths)], ids]


def _build_packets(
    source_batch: pa.RecordBatch, shards: np.ndarray, columns: list[np.ndarray]
) -> dict:
    packets = dict(scatter(shards, columns))
    block_ids = source_batch["block"].to_pylist() * len(packets)
    return {
        "shard": list(packets),
        "block": block_ids,
        "packet": list(packets.values()),
    }
