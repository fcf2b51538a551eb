"""Byte-level BPE encoding and decoding, with merges applied from a priority queue.

The output matches the ``tokenizers`` library for the same tokenizer file, without truncation,
padding or added special tokens. The library is used only for pre-tokenization; merging and
decoding are implemented here.
"""

import json
import re
from array import array
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from changeloom.llm.chunks import ChunkCache
from changeloom.llm.ragged import lengths_to_offsets
from changeloom.llm.tasks import map_batches, map_texts, repartition_if_few_files
from changeloom.llm.words import binary_array, text_bytes

_NO_SYMBOL = -1


def encode(
    documents_df: DataFrame, tokenizer_path: str | Path, with_decoded: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids`` and, optionally, the ``decoded`` text.

    Produces one row per input row, including duplicates. Null or empty text yields no ids, long
    text is not truncated, and a null ``doc_id`` is preserved.
    """
    broadcast_codec = documents_df.sparkSession.sparkContext.broadcast(
        BytePairCodec(tokenizer_path)
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        columns = {
            "doc_id": batch["doc_id"],
            "ids": broadcast_codec.value.encode(batch["text"]),
        }
        if with_decoded:
            columns["decoded"] = broadcast_codec.value.decode(columns["ids"])
        return columns

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_texts(
        repartition_if_few_files(documents_df.select("doc_id", "text")),
        encode_batch,
        schema,
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode each row's token ``ids`` and return its ``doc_id`` and ``text``.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(
        BytePairCodec(tokenizer_path)
    )

    def decode_batches(batches):
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "text": broadcast_codec.value.decode(batch["ids"]),
            }

    return map_batches(
        encoded_df.select("doc_id", "ids"), decode_batches, "doc_id long, text string"
    )


def merge_symbols(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply BPE merges in ascending rank order, breaking ties from left to right.

    ``merges`` maps a symbol pair to its rank and merged id. Symbols are kept in a doubly linked
    list and candidate pairs in a heap. The heap uses lazy deletion: entries invalidated by another
    merge are skipped when popped.
    """
    get_merge = merges.get
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(get_merge, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    # A single sentinel marks both the end of the list and, via index -1, the start.
    symbols = [*symbols, _NO_SYMBOL]
    next_pos = list(range(1, len(symbols) + 1))
    prev_pos = list(range(-1, len(symbols) - 1))
    while heap:
        merge, left = heappop(heap)
        right = next_pos[left]
        if get_merge((symbols[left], symbols[right])) is not merge:
            continue
        symbols[left] = merged_id = merge[1]
        symbols[right] = _NO_SYMBOL
        next_pos[left] = successor = next_pos[right]
        prev_pos[successor] = left
        if merge := get_merge((merged_id, symbols[successor])):
            heappush(heap, (merge, left))
        if merge := get_merge((symbols[prev_pos[left]], merged_id)):
            heappush(heap, (merge, prev_pos[left]))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class BytePairCodec:
    """Byte-level BPE codec that loads its vocabulary and merges from a ``tokenizers`` file."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._ids = vocab = config["model"]["vocab"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        )
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pieces = ByteLevel(add_prefix_space=False, use_regex=True)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._chunks.ids(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids by concatenating the bytes of its tokens."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy().clip(
            -1, unknown_id
        ) % (unknown_id + 1)
        data, offsets = text_bytes(self._spellings.take(flat_ids))
        offsets = offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        raw_texts = binary_array(data, offsets).to_numpy(zero_copy_only=False)
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    @cached_property
    def _chunks(self) -> ChunkCache:
        return ChunkCache(
            lambda chunks: map(self._encode_chunk, chunks), list(self._added)
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        char_to_byte = _build_char_to_byte_map()
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in self._ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        return pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = []
        for part in self._around_added.split(chunk):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for pre_token, _ in self._pieces.pre_tokenize_str(part):
                ids += merge_symbols(
                    list(map(self._ids.__getitem__, pre_token)), self._merges
                )
        return array("i", ids).tobytes()


def _build_char_to_byte_map() -> dict[str, int]:
    """Map token characters to bytes. Non-printable bytes use code points starting at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(0x100 + i): b for i, b in enumerate(non_printable)
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )
