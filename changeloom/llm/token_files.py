"""Store token ids as Parquet list columns, laid out for selective reads.

The files hold ascending, disjoint ranges of ``doc_id``. Row groups and pages are small and every
page is in the page index, so a filter on ``doc_id`` reads only a few pages. Metadata is stored in
separate columns and can be read without the token ids.
"""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from changeloom.llm.chunks import ChunkCache
from changeloom.llm.numbering import compute_partition_offsets
from changeloom.llm.scratch import get_shuffle_partitions, write_table
from changeloom.llm.tasks import map_texts
from changeloom.llm.words import binary_array

# Pre-tokenizer pattern for lowercase BPE with end-of-word markers; no match crosses a chunk boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CHUNKS_PER_TEXT, _SEPARATOR = 256, "7"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding for token ids, and the sizes that set the granularity of selective reads."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256

    def options(self) -> dict[str, str]:
        """Return the Parquet writer options. Without a dictionary, v2 uses delta encoding."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_documents),
            "parquet.page.size.row.check.min": "1",
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for the files that ``write_token_files`` wrote to ``path``."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read each document's ``doc_id``, ``n_tokens``, ``ids`` and file number (``part``)."""
        schema = "doc_id long, n_tokens long, ids array<int>, part int"
        return self.spark.read.schema(schema).parquet(self.path)

    def between(self, first_doc_id: int, last_doc_id: int) -> DataFrame:
        """Read an inclusive ``doc_id`` range, skipping row groups and pages outside it."""
        return self.read().filter(col("doc_id").between(first_doc_id, last_doc_id))

    def index(self, **derived_cols: Column) -> DataFrame:
        """Return ``doc_id``, global token offset ``start``, ``n_tokens`` and any derived columns.

        Token ids are read only if a derived column references them, and are never shuffled.
        """
        tokens_df = self.read()
        part_offset, _ = compute_partition_offsets(
            tokens_df, col("part"), col("n_tokens")
        )
        part_window = Window.partitionBy("part").orderBy("row")
        start = part_offset + F.sum("n_tokens").over(part_window) - col("n_tokens")
        indexed_df = tokens_df.withColumns(
            {"row": col("_metadata.row_index"), **derived_cols}
        )
        return indexed_df.select(
            "doc_id", start.alias("start"), "n_tokens", *derived_cols
        )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> TokenFiles:
    """Tokenize all documents using a ``tokenizers`` JSON file and write them to a new directory.

    Each row is one document and ends with ``end_id``; a null or empty text yields only that token.
    Texts are never truncated. Null ``doc_id`` values sort first, and ties are broken by a hash of
    the text. There is one file per shuffle partition; empty input produces an empty table.
    """
    spark = documents.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(LibraryEncoder(tokenizer_path))

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        ids = _append_end_token(broadcast_encoder.value.encode(batch["text"]), end_id)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": pc.list_value_length(ids),
            "ids": ids,
        }

    # Sort before tokenizing: texts are smaller than their ids, and the sort reads its input twice.
    sort_keys = (col("doc_id"), xxhash64("text"))
    texts_df = documents.select("doc_id", "text").repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    )
    schema = "doc_id long, n_tokens long, ids array<int>"
    tokens_df = map_texts(
        texts_df.sortWithinPartitions(*sort_keys), tokenize_batch, schema, size=4 << 20
    )
    write_table(
        tokens_df.withColumn("part", spark_partition_id()), path, **layout.options()
    )
    return TokenFiles(spark, path)


class LibraryEncoder:
    """Wrapper for a ``tokenizers`` tokenizer. Uses a chunk cache if it splits at word boundaries."""

    def __init__(self, path: str | Path):
        self._json = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._json)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._splits_at_words = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
            and not config["model"].get("dropout")
            and not any(_SEPARATOR in token for token in self._added)
            and not any(
                t["single_word"] or t["normalized"] for t in config["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        if self._splits_at_words:
            return self._chunks.ids(texts)
        return pa.array(
            map(self._ids_of, texts.fill_null("").to_pylist()), pa.list_(pa.int32())
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, but by default the library starts a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _chunks(self) -> ChunkCache:
        return ChunkCache(self._encode_chunks, self._added)

    def _encode_chunks(self, chunks: list[str]) -> np.ndarray:
        """Encode chunks in bulk, each followed by a separator digit that forms its own token."""
        groups = batched(chunks, _CHUNKS_PER_TEXT)
        texts = [f" {_SEPARATOR} ".join([*group, ""]) for group in groups]
        encoded = (self._ids_of(text) for text in texts)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        digit_positions = np.flatnonzero(ids == self._ids_of(_SEPARATOR)[0])
        digits_per_chunk = np.fromiter(
            (chunk.count(_SEPARATOR) for chunk in chunks), np.int64
        )
        sep_positions = digit_positions[np.cumsum(digits_per_chunk + 1) - 1]
        offsets = 4 * np.append(0, sep_positions - np.arange(len(chunks)))
        return binary_array(np.delete(ids, sep_positions), offsets).to_numpy(
            zero_copy_only=False
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _append_end_token(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), values
    )
