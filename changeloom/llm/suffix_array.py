"""Suffix arrays via Itoh-Tanaka two-stage sorting, and longest common prefix (LCP) arrays.

Only S-type suffixes (those smaller than their successors) are sorted by comparison. The order of
the L-type suffixes is induced from their successors in one scan of the first-byte buckets.
Suffixes are compared up to a given depth, and the text is treated as zero-padded.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from changeloom.llm.ragged import lengths_to_offsets, concat_ranges, run_heads

_NEIGHBOURS_PER_BATCH = 2048


def sort_suffixes(text: np.ndarray, mask: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions selected by ``mask``, sorted by their first ``depth`` bytes."""
    padding = np.zeros(depth + 1, np.uint8)
    padding[-1] = 1
    text = np.concatenate([text, padding])
    mask = np.pad(mask, (0, len(padding)))
    is_s_type = _classify_s_type_suffixes(text)

    # A chain of L-type suffixes is induced from the S-type suffix that ends it, so include that too.
    is_included = mask.copy()
    s_positions = np.flatnonzero(is_s_type)
    run_ends = np.flatnonzero(mask[:-1] > mask[1:])
    chain_ends = s_positions[np.searchsorted(s_positions, run_ends)]
    is_first = run_heads(chain_ends)
    is_included[
        concat_ranges(run_ends[is_first], (chain_ends - run_ends + 1)[is_first])
    ] = True

    buckets = lengths_to_offsets(np.bincount(text[is_included], minlength=256))
    suffix_array = np.empty(buckets[-1], np.int64)
    s_suffixes = np.flatnonzero(is_included & is_s_type)
    prefixes = sliding_window_view(text, depth)[s_suffixes].view(f"S{depth}").ravel()
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    suffix_array[concat_ranges(buckets[1:] - s_counts, s_counts)] = s_suffixes[
        np.argsort(prefixes)
    ]
    _induce_sort(suffix_array, buckets, text, is_included & ~is_s_type)
    return suffix_array[mask[suffix_array]]


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each pair of adjacent suffixes, capped at ``depth`` bytes."""
    prefixes = sliding_window_view(np.pad(text, (0, depth + 1)), depth + 1)
    lcp = np.empty(max(len(suffix_array) - 1, 0), np.int64)
    for start in range(0, len(lcp), _NEIGHBOURS_PER_BATCH):
        batch = prefixes[suffix_array[start : start + _NEIGHBOURS_PER_BATCH + 1]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _NEIGHBOURS_PER_BATCH] = mismatches.argmax(axis=1)
    return lcp


def _classify_s_type_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type positions, where the next differing byte is greater."""
    starts = np.flatnonzero(run_heads(text))
    values = text[starts]
    return np.repeat(
        np.append(values[:-1] < values[1:], False), np.diff(starts, append=len(text))
    )


def _induce_sort(
    suffix_array: np.ndarray,
    buckets: np.ndarray,
    text: np.ndarray,
    is_l_type: np.ndarray,
):
    """Fill the front of each bucket in place with L-type suffixes induced from their successors."""
    next_free = buckets[:-1].copy()
    for byte in np.flatnonzero(np.diff(buckets)):
        cursor, end = buckets[byte], buckets[byte + 1]
        while cursor < end:
            # Runs of a repeated byte append to the bucket currently being scanned.
            stop = next_free[byte] if cursor < next_free[byte] else end
            predecessors = suffix_array[cursor:stop] - 1
            predecessors = predecessors[is_l_type[predecessors]]
            first_bytes = text[predecessors]
            counts = np.bincount(first_bytes, minlength=256)
            suffix_array[concat_ranges(next_free, counts)] = predecessors[
                np.argsort(first_bytes, kind="stable")
            ]
            next_free += counts
            cursor = stop
