"""Encode a corpus as blocks of word ids, using a vocabulary table that is never collected."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, shiftright

from changeloom.llm.numbering import add_row_numbers
from changeloom.llm.packets import pack, unpack, unpack_all
from changeloom.llm.ragged import lengths_to_offsets, runs
from changeloom.llm.scratch import (
    LARGE_ROW_OPTIONS,
    ScratchSpace,
    get_shuffle_partitions,
)
from changeloom.llm.tasks import (
    map_batches,
    map_groups,
    iter_single_row_batches,
    split_batches,
    repartition_if_few_files,
)
from changeloom.llm.words import WHITE_SPACE, binary_array, split_words, text_bytes

# Reserved ids: end of document, out-of-vocabulary word, and n-gram padding.
END, UNKNOWN, NO_WORD = range(3)
_FIRST_WORD_ID = 3

_DOCUMENTS_SCHEMA = (
    "block long, doc_id array<long>, training array<boolean>, n_tokens array<long>"
)
# Words are sharded across tasks by hash range: the hash width and the target words per shard.
_HASH_BITS, _WORDS_PER_SHARD = 24, 500_000


@dataclass(frozen=True)
class WordFrequencies:
    """Run-length encoded training counts by id. Word ids are assigned by descending count.

    A corpus of N tokens has fewer than sqrt(2N) runs of equal counts.
    """

    counts: np.ndarray
    ids_with_count: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, num_documents: int) -> Self:
        """Build the frequencies from a vocabulary and the number of documents it was built from."""
        histogram = sorted(
            vocabulary.groupBy("count").agg(F.count("*")).collect(), reverse=True
        )
        return cls(
            *np.array(
                [(num_documents, 1), (0, _FIRST_WORD_ID - 1), *histogram], np.int64
            ).T
        )

    @property
    def tokens(self) -> int:
        """The number of training tokens, including end-of-document tokens."""
        return int(self.counts @ self.ids_with_count)

    @property
    def distinct(self) -> int:
        """The number of distinct training tokens."""
        return int(self.ids_with_count[self.counts > 0].sum())

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each id."""
        return self.counts[
            np.searchsorted(np.cumsum(self.ids_with_count), ids, "right")
        ]

    def ids_above(self, threshold: int) -> int:
        """Return an exclusive upper bound on the ids whose count exceeds ``threshold``."""
        return _FIRST_WORD_ID + int(
            self.ids_with_count[2:][self.counts[2:] > threshold].sum()
        )


@dataclass(frozen=True)
class WordBlocks:
    """Blocks of whole documents, each dictionary-encoded against its own word list.

    Word lists are sorted by hash, so each of the ``shards`` receives a contiguous slice.
    """

    table: DataFrame
    shards: int

    @classmethod
    def of(cls, documents: DataFrame, block_bytes: int, scratch: ScratchSpace) -> Self:
        """Tokenize ``text`` on whitespace. Documents also need a boolean ``training`` column."""

        def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            first_block_id = TaskContext.get().partitionId() << 32
            for block_id, batch in enumerate(
                split_batches(batches, "text", block_bytes), first_block_id
            ):
                yield {"block": [block_id], **_split(batch)}

        schema = f"{_DOCUMENTS_SCHEMA}, tokens binary, n_words long, spellings binary, words binary"
        blocks_df = scratch.table(
            map_batches(
                repartition_if_few_files(documents), tokenize_partition, schema
            ),
            **LARGE_ROW_OPTIONS,
        )
        (total_words,) = blocks_df.agg(F.sum("n_words")).first()
        min_shards = math.ceil((total_words or 0) / _WORDS_PER_SHARD)
        return cls(
            blocks_df, max(min_shards, get_shuffle_partitions(blocks_df.sparkSession))
        )

    def vocabulary(self, scratch: ScratchSpace) -> DataFrame:
        """Return each distinct training ``word`` with its ``hash``, ``count`` and ``id``."""

        def sum_word_counts(lists: pa.Table) -> dict:
            words, (hashes, _, counts) = _concat_word_lists(lists)
            rows = pa.table({"word": words, "hash": hashes, "count": counts}).filter(
                counts > 0
            )
            sums = rows.group_by(["word", "hash"], use_threads=False).aggregate(
                [("count", "sum")]
            )
            return {
                "word": sums["word"],
                "hash": sums["hash"],
                "count": sums["count_sum"],
            }

        counts_df = map_groups(
            self._by_shard(), sum_word_counts, "word binary, hash long, count long"
        )
        counts_df = scratch.table(counts_df)
        ranked_df, _ = add_row_numbers(
            counts_df, [desc("count"), "hash", "word"], "id", scratch.table
        )
        scratch.release(counts_df)
        return ranked_df.withColumn("id", col("id") + _FIRST_WORD_ID)

    def encoded(self, vocabulary: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return the blocks with the sorted vocabulary ``ids`` of their words.

        ``tokens`` holds indices into ``ids``, with ``END`` after each document. Every block
        includes the reserved ids, so each reserved id equals its own index.
        """
        shard = shiftright(col("hash") * self.shards, _HASH_BITS)
        cogrouped = self._by_shard().cogroup(
            vocabulary.withColumn("shard", shard).groupBy("shard")
        )
        word_ids_df = map_groups(
            cogrouped, _look_up, "shard long, block long, ids binary"
        )
        word_ids_df = scratch.table(word_ids_df, **LARGE_ROW_OPTIONS)
        blocks = self.table.drop("n_words", "spellings", "words").groupBy("block")
        schema = f"{_DOCUMENTS_SCHEMA}, tokens binary, ids binary"
        encoded_df = map_groups(
            blocks.cogroup(word_ids_df.groupBy("block")), _with_word_ids, schema
        )
        encoded_df = scratch.table(encoded_df, **LARGE_ROW_OPTIONS)
        scratch.release(word_ids_df)
        return encoded_df

    def _by_shard(self) -> GroupedData:
        """Split each block's word list into per-shard slices and group them by shard."""
        num_shards = self.shards

        def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for block in iter_single_row_batches(batches):
                columns, text = (
                    unpack(block["words"][0].as_py()),
                    block["spellings"][0].as_py(),
                )
                shard_ids, offsets = columns[
                    0
                ] * num_shards >> _HASH_BITS, lengths_to_offsets(columns[1])
                bounds = list(runs(shard_ids))
                yield {
                    "shard": [shard_ids[start] for start, _ in bounds],
                    "block": block["block"].to_pylist() * len(bounds),
                    "n_words": [stop - start for start, stop in bounds],
                    "spellings": [
                        text[offsets[start] : offsets[stop]] for start, stop in bounds
                    ],
                    "words": [pack(columns[:, start:stop]) for start, stop in bounds],
                }

        schema = "shard long, block long, n_words long, spellings binary, words binary"
        word_lists_df = self.table.select("block", "spellings", "words")
        return map_batches(word_lists_df, split_by_shard, schema).groupBy("shard")


def _split(batch: pa.RecordBatch) -> dict:
    """Tokenize a batch into a block. ``words`` has each word's hash, length and training count."""
    tokenized = split_words(batch["text"], WHITE_SPACE)
    is_training = np.repeat(batch["training"].to_numpy(False), tokenized.lengths)
    counts = np.bincount(
        tokenized.ids[is_training], minlength=len(tokenized.vocabulary)
    )
    hashes = (tokenized.hashes() >> np.uint64(64 - _HASH_BITS)).astype(np.int32)
    order = np.argsort(hashes)
    inverse_order = np.empty(len(hashes), np.int32)
    inverse_order[order] = np.arange(len(order))
    word_bytes, offsets = text_bytes(tokenized.vocabulary.take(order))
    doc_columns = {name: batch[name] for name in ("doc_id", "training")} | {
        "n_tokens": tokenized.lengths + 1
    }
    return {
        **{
            name: pa.ListArray.from_arrays([0, len(batch)], values)
            for name, values in doc_columns.items()
        },
        "tokens": [pack([inverse_order.take(tokenized.ids)])],
        "n_words": [len(order)],
        "spellings": [word_bytes.tobytes()],
        "words": [pack([hashes[order], np.diff(offsets), counts[order]])],
    }


def _concat_word_lists(lists: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Concatenate word lists, returning the words and their hash, length and count columns."""
    columns = unpack_all(lists["words"].to_pylist(), 3)
    return (
        binary_array(
            b"".join(lists["spellings"].to_pylist()), lengths_to_offsets(columns[1])
        ),
        columns,
    )


def _look_up(lists: pa.Table, vocabulary: pa.Table) -> dict:
    indices = pc.index_in(
        _concat_word_lists(lists)[0], vocabulary["word"].cast(pa.large_binary())
    )
    ids = np.append(vocabulary["id"].to_numpy(), UNKNOWN).take(
        indices.fill_null(-1).to_numpy()
    )
    bounds = pairwise(lengths_to_offsets(lists["n_words"].to_numpy()))
    packed_ids = [pack([ids[start:stop]]) for start, stop in bounds]
    return {"shard": lists["shard"], "block": lists["block"], "ids": packed_ids}


def _with_word_ids(block: pa.Table, answers: pa.Table) -> dict:
    (local_ids,) = unpack(block["tokens"][0].as_py())
    (global_ids,) = unpack_all(answers.sort_by("shard")["ids"].to_pylist(), 1)
    ids, indices = np.unique(
        np.append(global_ids, range(_FIRST_WORD_ID)), return_inverse=True
    )
    doc_ends = np.cumsum(block["n_tokens"][0].values.to_numpy() - 1)
    packed = {
        "tokens": [pack([np.insert(indices.take(local_ids), doc_ends, END)])],
        "ids": [pack([ids])],
    }
    return dict(zip(block.column_names, block.columns)) | packed
