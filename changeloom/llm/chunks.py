"""Cache token ids per text chunk to avoid encoding repeated chunks.

The supported tokenizers never merge across the end of a word, so a text can be split there into
*chunks* and encoded by concatenating their token ids. Most chunks are cache hits.
"""

import os
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from changeloom.llm.words import binary_array, text_bytes

_REMEMBERED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_LENGTH = 40


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class ChunkCache:
    """Encodes texts as token ids using a bounded per-chunk cache.

    ``encode_fn`` takes a list of chunks and returns each chunk's ids as packed int32 bytes. Strings
    in ``protected_tokens`` are never split across chunks.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], Iterable[bytes]],
        protected_tokens: Sequence[str],
    ):
        self._encode = encode_fn
        self._known: dict[bytes, bytes] = {}
        letters = list(string.ascii_letters.encode())
        whitespace = list(string.whitespace.encode())
        can_split = np.zeros((256, 256), bool)
        can_split[0x21:0x7F, whitespace] = True
        can_split[np.ix_(letters, list(string.punctuation.encode()))] = True
        for token in protected_tokens:
            for pair in pairwise(token.encode()):
                can_split[pair] = False
        self._cuts = can_split.ravel()
        self._cut_at_spaces = not any(" " in token for token in protected_tokens)

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null text yields an empty list."""
        data, offsets = text_bytes(texts)
        boundaries = self._bounds(data, offsets)
        chunks = binary_array(data, boundaries).dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        packed_ids, id_offsets = text_bytes(
            self._look_up(unique_chunks).take(chunks.indices)
        )
        id_offsets = id_offsets[np.searchsorted(boundaries, offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(id_offsets, pa.int32()), packed_ids.view(np.int32)
        )

    def _bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        if self._cut_at_spaces:
            # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
            is_boundary[2:-1] |= (
                (data[2:] == 0x20) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
            )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, chunks: np.ndarray) -> pa.Array:
        cache = self._known
        results = list(map(cache.get, chunks))
        miss_indices = [index for index, ids in enumerate(results) if ids is None]
        # Evict the newest entries first (LIFO), since frequent chunks tend to be cached early.
        for _ in range(
            min(len(cache), len(cache) + len(miss_indices) - _REMEMBERED_CHUNKS)
        ):
            cache.popitem()
        uncached_chunks = chunks[miss_indices]
        encoded = self._encode(
            [chunk.decode(errors="replace") for chunk in uncached_chunks]
        )
        for index, chunk, ids in zip(
            miss_indices, uncached_chunks, encoded, strict=True
        ):
            results[index] = ids
            if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
                cache[chunk] = ids
        return pa.array(results, pa.large_binary())
