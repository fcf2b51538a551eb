"""Serialize integer columns into compressed binary packets.

Shuffling n-grams as Spark rows costs about 30 bytes each. Packing together all the n-grams that a
task sends to the same shard reduces this to about 4.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

from changeloom.llm.ragged import runs

_DELTA_ENCODED_FLAG = 0x80


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize equal-length columns of non-negative integers into a packet.

    Ascending columns are delta-encoded. Each column is split into as many byte planes as its
    largest value needs, least significant first, and each plane is compressed in separate blocks.
    """
    header, planes = bytearray([len(columns)]), []
    for column in columns:
        column = np.ascontiguousarray(column, "<i8")
        is_sorted = bool((column[1:] >= column[:-1]).all())
        values = np.diff(column, prepend=0) if is_sorted else column
        width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
        header.append(width | _DELTA_ENCODED_FLAG * is_sorted)
        planes += [
            values.view(np.uint8)[byte_idx::8].copy() for byte_idx in range(width)
        ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, planes)))
    chunks = [header]
    for plane in planes:
        chunks += [
            compressor.compress(plane),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, compressor.flush()])


def unpack(packet: bytes) -> np.ndarray:
    """Deserialize a packet into a matrix with one row per packed column."""
    encodings = packet[1 : 1 + packet[0]]
    widths = [encoding & ~_DELTA_ENCODED_FLAG for encoding in encodings]
    raw = np.frombuffer(zstandard.decompress(packet[1 + len(encodings) :]), np.uint8)
    planes = iter(raw.reshape(sum(widths), -1))
    columns = np.zeros((len(encodings), len(raw) // sum(widths)), "<i8")
    for column, encoding, width in zip(columns, encodings, widths):
        for byte_idx in range(width):
            column.view(np.uint8)[byte_idx::8] = next(planes)
        if encoding & _DELTA_ENCODED_FLAG:
            np.cumsum(column, out=column)
    return columns


def unpack_all(packets: Iterable[bytes], num_columns: int) -> np.ndarray:
    """Deserialize several packets and concatenate their corresponding columns."""
    matrices = [*map(unpack, packets)] or [np.empty((num_columns, 0), np.int64)]
    return np.concatenate(matrices, axis=1) if len(matrices) > 1 else matrices[0]


def argsort_by_destination(destinations: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by destination, the order ``scatter`` emits them in."""
    min_dtype = np.min_scalar_type(destinations.max(initial=0))
    return np.argsort(destinations.astype(min_dtype), kind="stable")


def scatter(
    destinations: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[tuple[int, bytes]]:
    """Group rows by destination and yield ``(destination, packet)`` pairs in ascending order."""
    order = argsort_by_destination(destinations)
    destinations, columns = destinations.take(order), [
        column.take(order) for column in columns
    ]
    for start, stop in runs(destinations):
        yield int(destinations[start]), pack([column[start:stop] for column in columns])
