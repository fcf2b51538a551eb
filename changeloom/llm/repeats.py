"""Remove every occurrence of repeated substrings from a corpus, using suffix arrays.

A *window* is a substring of ``length`` bytes. Suffixes are partitioned by *anchor*, a minimizer
determined only by the window's content, so identical windows are always co-located. Adjacent
windows usually share an anchor and are shuffled as one *segment*; those whose anchor occurs only
once are filtered out first. Identical segments are counted and deduplicated. Each task builds
suffix arrays over complete anchor groups, in which duplicate windows are adjacent.

To limit skew, an anchor with too many distinct segments is not sent to a single task. Its segments
are processed recursively with longer anchors, ultimately using the whole window as the anchor.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from changeloom.llm.expressions import broadcast_if_small, salted_join
from changeloom.llm.ragged import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_heads,
)
from changeloom.llm.scratch import ScratchSpace, keep
from changeloom.llm.suffix_array import compute_lcp_array, sort_suffixes
from changeloom.llm.tasks import (
    map_batches,
    map_texts,
    repartition_if_few_files,
    split_batches_by_key,
)
from changeloom.llm.words import text_bytes

_WINDOWS_PER_BATCH = 1 << 15
_BYTES_PER_SUFFIX_ARRAY = 1 << 18
_RUNS_TYPE = "array<struct<start: int, stop: int>>"
_OWNER_FIELD = "owner struct<id: long, tag: long>"


def find_repeated_spans(
    documents: DataFrame, length: int = 200, skew_threshold: int = 4096
) -> DataFrame:
    """Add the byte ``spans`` covered by repeated windows, and the remaining bytes as ``kept``.

    A window of ``length`` UTF-8 bytes is repeated if it also occurs at another position in any text.
    Every occurrence is marked, and windows never cross text boundaries. Spans are maximal, sorted
    and given by ``start`` and ``stop``. ``kept`` is binary because a span may split a character.
    Null is treated as empty, texts shorter than a window have no spans, and duplicate rows count as
    separate occurrences. Anchors with more than ``skew_threshold`` distinct segments are split.
    """
    return _with_repeats_removed(
        documents,
        length,
        skew_threshold,
        whole_characters=False,
        names=("spans", "kept"),
    )


def remove_repeats(
    documents: DataFrame,
    length: int = 200,
    skew_threshold: int = 4096,
    if_cut: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, widened to whole characters.

    Documents that become empty are dropped. Null and already empty texts are unchanged. Other
    columns are preserved, except those in ``if_cut``, which are recomputed when the text changes.
    """
    spans_col, kept_col = names = [
        f"{name}_{uuid.uuid4().hex}" for name in ("spans", "kept")
    ]
    deduped = _with_repeats_removed(
        documents, length, skew_threshold, whole_characters=True, names=names
    )
    is_unchanged = F.size(spans_col) == 0
    text = col(kept_col).cast("string")
    updates = {"text": text} | {
        name: compute(text) for name, compute in (if_cut or {}).items()
    }
    columns = {
        name: when(is_unchanged, col(name)).otherwise(new)
        for name, new in updates.items()
    }
    return (
        deduped.filter(is_unchanged | (F.length(kept_col) > 0))
        .withColumns(columns)
        .drop(*names)
    )


def find_anchor_runs(
    texts: pa.Array, length: int, anchor_bytes: int
) -> dict[str, np.ndarray]:
    """Group consecutive windows of each text into runs that share an ``anchor``.

    For each run, ``text`` is the text's index, ``start`` and ``stop`` bound its window offsets, and
    ``places`` counts its distinct anchor positions. Identical windows have different anchor positions.
    """
    data, offsets = text_bytes(texts)
    n_candidates = length - anchor_bytes + 1
    positions = _find_anchor_positions(
        data, max(len(data) - length + 1, 0), n_candidates, anchor_bytes
    )
    stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.pad(run_heads(positions), (0, length))
    is_boundary[offsets] = is_boundary[stops] = True
    bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_bounds = bounds[:-1] < stops[rows]
    starts = bounds[:-1][in_bounds]
    ends = bounds[1:][in_bounds]
    rows = rows[in_bounds]
    anchors = _fingerprints(data, positions[starts], anchor_bytes)
    starts = starts - offsets[rows]
    ends = ends - offsets[rows]

    # Periodic text repeats an anchor at successive positions; merge those runs up to a bounded size.
    heads = np.flatnonzero(
        run_heads(anchors) | run_heads(rows) | run_heads(starts // length)
    )
    n_positions = np.diff(heads, append=len(starts))
    return {
        "text": rows[heads],
        "anchor": anchors[heads],
        "start": starts[heads],
        "stop": ends[heads + n_positions - 1],
        "places": n_positions,
    }


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds runs of repeated windows in texts keyed by ``owner``. ``crowd`` is the skew threshold."""

    length: int
    crowd: int
    scratch: ScratchSpace

    def repeated(self, texts: DataFrame, anchor_sizes: Sequence[int]) -> DataFrame:
        """Return the unordered ``runs`` of repeated window offsets for each ``owner``."""
        segments = self._segments(texts, anchor_sizes[0])
        segment_counts = segments.groupBy("anchor", "text").agg(
            count("*").alias("copies")
        )
        distinct = self.scratch.table(
            segment_counts.withColumn("owner", _digest("text"))
        )
        anchor_counts = distinct.groupBy("anchor").count()
        hot_anchors = self.scratch.table(
            anchor_counts.filter(col("count") > self.crowd).select("anchor")
        )
        if len(anchor_sizes) == 1 or hot_anchors.isEmpty():
            repeats = self._compare(distinct)
        else:
            hot_anchors = broadcast_if_small(hot_anchors)
            repeats = self._compare(
                distinct.join(hot_anchors, "anchor", "left_anti")
            ).unionByName(
                self._split(
                    distinct.join(hot_anchors, "anchor", "left_semi"), anchor_sizes[1:]
                )
            )
        repeats = self.scratch.table(repeats.withColumnRenamed("owner", "segment"))
        self.scratch.release(distinct)
        occurrences = segments.select("owner", col("start").alias("base"), "segment")
        joined = salted_join(
            occurrences, repeats, "segment", "copies", xxhash64("owner", "base")
        )
        runs = joined.select("owner", "base", inline("runs"))
        absolute_run = expr("struct(base + start AS start, base + stop AS stop)")
        return runs.groupBy("owner").agg(collect_set(absolute_run).alias("runs"))

    def _split(self, hot_segments: DataFrame, anchor_sizes: Sequence[int]) -> DataFrame:
        """Compute the ``_compare`` result recursively for anchor groups too large to sort at once."""
        repeats = self.repeated(hot_segments.select("owner", "text"), anchor_sizes)
        full_run = expr(
            f"array(struct(0 AS start, length(text) - {self.length - 1} AS stop))"
        )
        full_run = when(col("copies") > 1, full_run).alias("whole")
        joined = hot_segments.select("owner", "copies", full_run).join(
            repeats, "owner", "left"
        )
        return joined.select("owner", "copies", coalesce("whole", "runs").alias("runs"))

    def _segments(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Extract the bytes covered by each run of windows whose anchor occurs more than once."""
        length = self.length

        def find_runs(batch: pa.RecordBatch) -> dict:
            runs = find_anchor_runs(batch["text"], length, anchor_bytes)
            return {"owner": batch["owner"].take(runs.pop("text")), **runs}

        def extract_segments(batch: pa.RecordBatch) -> dict:
            (data, offsets), rows = text_bytes(batch["text"]), _parent_row_indices(
                batch["runs"]
            )
            anchors, starts, stops = batch["runs"].flatten().flatten()
            flat_starts, flat_stops = (
                offsets[rows] + bound.to_numpy() for bound in (starts, stops)
            )
            raw = data.tobytes()
            bounds = zip(flat_starts.tolist(), (flat_stops + length - 1).tolist())
            slices = [raw[start:stop] for start, stop in bounds]
            owner = batch["owner"].take(rows)
            return {"owner": owner, "anchor": anchors, "start": starts, "text": slices}

        schema = f"{_OWNER_FIELD}, anchor long, start int"
        runs = self.scratch.table(
            map_texts(texts, find_runs, f"{schema}, stop int, places int")
        )
        anchor_counts = runs.groupBy("anchor").agg(F.sum("places").alias("uses"))
        shared_anchors = self.scratch.table(anchor_counts.filter("uses > 1"))
        candidates = salted_join(
            runs, shared_anchors, "anchor", "uses", xxhash64("owner", "start")
        )
        run = struct("anchor", "start", "stop")
        candidates = self.scratch.table(
            candidates.groupBy("owner").agg(collect_set(run).alias("runs"))
        )
        self.scratch.release(runs, shared_anchors)
        segments = map_texts(
            texts.join(candidates, "owner"), extract_segments, f"{schema}, text binary"
        )
        return self.scratch.table(segments.withColumn("segment", _digest("text")))

    def _compare(self, segments: DataFrame) -> DataFrame:
        """Return each distinct segment's ``owner``, ``copies`` and ``runs`` of repeated windows."""
        length = self.length

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in split_batches_by_key(
                batches, "anchor", "text", _BYTES_PER_SUFFIX_ARRAY
            ):
                runs = _find_repeated_runs(
                    batch["text"], batch["copies"].to_numpy(), length
                )
                yield {"owner": batch["owner"], "copies": batch["copies"], "runs": runs}

        partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
        return map_batches(
            partitioned,
            process_partition,
            f"{_OWNER_FIELD}, copies long, runs {_RUNS_TYPE}",
        )


def _with_repeats_removed(
    documents: DataFrame,
    length: int,
    skew_threshold: int,
    whole_characters: bool,
    names: Sequence[str],
) -> DataFrame:
    """Add the repeated spans and remaining bytes as the two columns given by ``names``."""
    if length < 1:
        raise ValueError("a window has at least one byte")
    # Hash the text to distinguish rows with duplicate or null ids.
    row_key = struct(
        coalesce(documents["doc_id"].cast("long"), xxhash64(documents["text"])).alias(
            "id"
        ),
        F.hash(documents["text"]).cast("long").alias("tag"),
    )
    texts = documents.select(row_key.alias("owner"), col("text").cast("binary"))
    texts = repartition_if_few_files(texts.filter(F.length("text") >= length), "owner")
    anchor_sizes = sorted({max(length // 3, 1), length - length // 12, length})
    with ScratchSpace(documents.sparkSession) as scratch:
        repeats = keep(
            _RepeatFinder(length, skew_threshold, scratch).repeated(texts, anchor_sizes)
        )

    @arrow_udf(f"struct<spans: {_RUNS_TYPE}, kept: binary>")
    def strip_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
        spans = _merge_runs(runs, length - 1)
        remaining = _remove_spans(texts, spans, whole_characters)
        return pa.StructArray.from_arrays([spans, remaining], ["spans", "kept"])

    stripped = strip_repeats.asNondeterministic()(
        documents["text"].cast("binary"), repeats["runs"]
    )
    temp_col = f"cuts_{uuid.uuid4().hex}"
    joined = documents.join(repeats, row_key == repeats["owner"], "left")
    joined = joined.select(documents["*"], stripped.alias(temp_col))
    return joined.withColumns(
        dict(zip(names, (joined[temp_col]["spans"], joined[temp_col]["kept"])))
    ).drop(temp_col)


def _find_anchor_positions(
    data: np.ndarray, n_windows: int, n_candidates: int, anchor_bytes: int
) -> np.ndarray:
    """Locate each window's minimizer: the leftmost candidate position with the lowest prefix hash."""
    prefixes = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    # Left-shift the multiplier so that bytes past the end of a short anchor do not affect the hash.
    multiplier = np.uint64((0x9E3779B97F4A7C15 << 8 * max(8 - anchor_bytes, 0)) % 2**64)
    positions = np.empty(n_windows, np.uint32)
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        stop = min(start + _WINDOWS_PER_BATCH, n_windows)
        minima = prefixes[start : stop + n_candidates - 1] * multiplier & np.uint64(
            0xFFFFFFFF00000000
        )
        minima |= np.arange(start, stop + n_candidates - 1, dtype=np.uint64)
        covered = 1
        while step := min(covered, n_candidates - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        positions[start:stop] = minima
    return positions


def _fingerprints(data: np.ndarray, positions: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` bytes at each position. Collisions only cause extra suffix comparisons."""
    chunks = np.zeros((len(positions), -(-size // 8)), np.uint64)
    if len(positions):
        chunks.view(np.uint8)[:, :size] = sliding_window_view(data, size)[positions]
    hashes = np.zeros(len(positions), np.uint64)
    for chunk in chunks.T:
        hashes = splitmix64(hashes + chunk)
    return hashes.view(np.int64)


def _find_repeated_runs(
    segments: pa.Array, copies: np.ndarray, length: int
) -> pa.ListArray:
    """Return each segment's runs of repeated windows, counting every copy of every segment."""
    data, offsets = text_bytes(segments)
    window_counts = np.diff(offsets) - length + 1
    is_window = np.zeros(len(data), bool)
    is_repeated = np.zeros(len(data), bool)
    is_window[concat_ranges(offsets[:-1], window_counts)] = True
    is_repeated[is_window] = np.repeat(copies > 1, window_counts)
    suffix_array = sort_suffixes(data, is_window, length)
    matches_next = compute_lcp_array(data, suffix_array, length) == length
    is_repeated[suffix_array[:-1][matches_next]] = is_repeated[
        suffix_array[1:][matches_next]
    ] = True

    is_boundary = np.append(run_heads(is_repeated), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    is_repeated_run = is_repeated[bounds[:-1]]
    starts = bounds[:-1][is_repeated_run]
    stops = bounds[1:][is_repeated_run]
    rows = np.searchsorted(offsets, starts, "right") - 1
    return _to_span_lists(
        rows, starts - offsets[rows], stops - offsets[rows], len(segments)
    )


def _merge_runs(runs: pa.ListArray, extend_by: int) -> pa.ListArray:
    """Extend each row's runs by ``extend_by``, sort them, and merge overlapping or adjacent runs."""
    rows = _parent_row_indices(runs) << 32
    starts, stops = (
        np.sort(rows + bound.to_numpy()) for bound in runs.flatten().flatten()
    )
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1] + extend_by
    starts = starts[is_gap[:-1]]
    stops = stops[is_gap[1:]] + extend_by
    return _to_span_lists(
        starts >> 32, starts & 0xFFFFFFFF, stops & 0xFFFFFFFF, len(runs)
    )


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray, whole_characters: bool
) -> pa.Array:
    remaining = texts.fill_null(b"").to_pylist()
    starts, stops = (bound.to_pylist() for bound in spans.flatten().flatten())
    for row, (first, last) in enumerate(pairwise(spans.offsets.to_pylist())):
        if first < last:
            gaps = zip([0, *stops[first:last]], [*starts[first:last], None])
            fragments = [remaining[row][start:stop] for start, stop in gaps]
            if whole_characters:
                fragments = [
                    fragment.decode(errors="ignore").encode() for fragment in fragments
                ]
            remaining[row] = b"".join(fragments)
    return pa.array(remaining, pa.binary())


def _parent_row_indices(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_segment_ids(pc.list_value_length(lists).fill_null(0).to_numpy())


def _to_span_lists(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray, n_rows: int
) -> pa.ListArray:
    bounds = [starts.astype(np.int32), stops.astype(np.int32)]
    offsets = lengths_to_offsets(np.bincount(rows, minlength=n_rows)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(bounds, ["start", "stop"])
    )


def _digest(column: str) -> Column:
    """Return a 128-bit content hash that identifies a segment."""
    return struct(xxhash64(column).alias("id"), xxhash64(lit(1), column).alias("tag"))
