"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a substring of `width` bytes. Its *anchor* is its minimizer: the minimum hash over
its shorter, fixed-length substrings. Equal windows have equal anchors, so the corpus can be
sharded by anchor without losing a match. Adjacent windows usually share an anchor and are grouped
into a *segment*.

1. Compute each segment's anchor, digest and location, then group by digest to count duplicates.
2. Mark an anchor as *contested* if a non-duplicated segment could share windows with another
   segment, or with itself. Segment bytes are extracted only for contested anchors.
3. Build a suffix array per shard of those segments and find duplicate windows from the longest
   common prefixes (LCP).
4. Join the runs of unique windows back to their documents and remove everything else.

Emitting unique windows rather than duplicate ones avoids joining back to every occurrence of a
frequent substring.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.functions.names import quoted
from panelwise.llm.arrays import (
    bounded_slices,
    get_binary_buffers,
    concat_ranges,
    run_offsets,
)
from panelwise.llm.frames import (
    expand,
    map_small_groups,
    repartition_small_input,
    text_bytes,
    temp_column_name,
)
from panelwise.llm.suffix_array import permuted_lcp, suffix_array
from panelwise.llm.twins import split_duplicates
from panelwise.operators.lookup import attach
from panelwise.sources.storage import checkpoint, materialise

# Longer anchors are contested less often, but split a text into more segments.
ANCHOR_BYTES = 64
# Building a suffix array takes about 100 bytes of memory per byte of the shard.
SHARD_BYTES = 1 << 19
# All segments of an anchor go to one shard. Anchors over this limit are exploded into windows.
MAX_SEGMENTS_PER_ANCHOR = 2_048
# Long texts are hashed in chunks of this many windows.
WINDOWS_PER_STRETCH = 1 << 16

_SEGMENT = "anchor long, digest binary, start int, n_windows int, periodic boolean"
_UNIQUE_RUN = "id long, checksum long, start int, n_windows int"
_PLACE = ["id", "checksum", "start", "n_windows"]
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_duplicate_substrings(
    docs: DataFrame, width: int = 400, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every byte covered by a substring of `width` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within the same text.
    Matches never span texts and are evaluated on the original input. Adds or replaces three
    columns:

    - `removed_spans`: the maximal removed spans, as byte offsets `(start, end)`, end exclusive;
    - `kept_bytes`: the remaining bytes, concatenated;
    - `kept_text`: the same, without partial UTF-8 characters left at span boundaries.

    Null texts are treated as empty, and texts shorter than `width` are kept intact. No rows are
    dropped. The key is an integer that may be null or non-unique; duplicate rows count as
    separate occurrences.
    """
    if width < 1:
        raise ValueError("width must be positive")
    unique_col = temp_column_name()
    bytes_col = temp_column_name()
    kept_col = temp_column_name()
    run_span = _span(F.col("start"), F.col("start") + F.col("n_windows"))
    unique_df, duplicates_df, distinct_df = split_duplicates(docs, key, text)
    unique_runs = _find_unique_runs(docs, distinct_df, width, key, text)
    # Duplicate rows have no unique windows, so they can skip the join.
    joined = _join_lists(
        unique_df, key, text, unique_runs, run_span, unique_col, "left"
    )
    joined = joined.union(duplicates_df.withColumn(unique_col, F.lit(None)))

    size = F.length(bytes_col)
    duplicate_runs = _complement_spans(
        F.array_sort(F.coalesce(unique_col, F.array())), size - width + 1
    )
    duplicate_spans = F.transform(
        duplicate_runs, lambda run: _span(run["start"], run["end"] + width - 1)
    )
    trimmed_spans = F.transform(
        kept_col, lambda span: _trim_to_char_boundaries(F.col(bytes_col), span)
    )
    output_columns = {
        "removed_spans": _complement_spans(F.col(kept_col), size),
        "kept_bytes": _concat_spans(F.col(bytes_col), F.col(kept_col)).cast("binary"),
        "kept_text": _concat_spans(F.col(bytes_col), trimmed_spans),
    }
    return (
        joined.withColumn(bytes_col, text_bytes(text))
        .withColumn(kept_col, _complement_spans(duplicate_spans, size))
        .withColumns(output_columns)
        .drop(unique_col, bytes_col, kept_col)
    )


def split_into_segments(
    text: bytes, width: int
) -> list[tuple[int, bytes, int, int, bool]]:
    """Split a text into segments of at most `width` consecutive windows that share an anchor.

    A segment is periodic if its anchor recurs as the window slides; only then can it contain
    the same window twice.
    """
    anchor_bytes = min(ANCHOR_BYTES, (width + 1) // 2)
    hashes_per_window = width - anchor_bytes + 1
    data, segments = np.frombuffer(text, np.uint8), []
    for chunk_start in range(0, len(text) - width + 1, WINDOWS_PER_STRETCH):
        chunk = data[
            chunk_start : chunk_start + WINDOWS_PER_STRETCH + width - 1
        ].astype(np.uint64)
        hashes = _rolling_reduce(chunk, anchor_bytes, _mix).view(np.int64)
        anchors = _rolling_reduce(hashes, hashes_per_window, np.minimum)
        offsets = run_offsets(anchors)
        run_starts = offsets[:-1]
        bounds = (chunk_start + offsets).tolist()
        anchor_recurs = hashes[hashes_per_window - 1 :] == anchors
        anchor_recurs[run_starts] = False
        is_periodic = np.logical_or.reduceat(anchor_recurs, run_starts).tolist()
        runs = zip(anchors[run_starts].tolist(), bounds, bounds[1:], is_periodic)
        for anchor, run_start, run_end, periodic in runs:
            for start in range(run_start, run_end, width):
                n_windows = min(width, run_end - start)
                digest = xxhash.xxh3_128_digest(
                    text[start : start + n_windows + width - 1]
                )
                segments.append((anchor, digest, start, n_windows, periodic))
    return segments


def _rolling_reduce(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Reduce each sliding window of `length` values, doubling the covered length at each step."""
    covered = 1
    while step := min(covered, length - covered):
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _ODD_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def _row_identity_columns(key: str, text: str) -> tuple[Column, Column]:
    """Return a row's id and text checksum. The checksum only matters for null or duplicate keys."""
    return F.coalesce(F.col(key).cast("long"), F.lit(0)), F.xxhash64(text)


def _column_pruning_guard(docs: DataFrame) -> Column:
    """Return an always-zero expression that prevents column pruning when added to a join key.

    Both joins with the documents then plan the same shuffle, which Spark runs only once.
    """
    hashable_cols = [
        quoted(name)
        for name, dtype in docs.dtypes
        if not re.search("map<|variant", dtype)
    ]
    return F.hash(F.lit(0), *hashable_cols).bitwiseAND(0)


def _join_lists(
    docs: DataFrame,
    key: str,
    text: str,
    locations: DataFrame,
    item: Column,
    name: str,
    how: str,
) -> DataFrame:
    """Collect `item` from `locations` per document and join it to `docs` as array column `name`."""
    right_id = temp_column_name()
    right_checksum = temp_column_name()
    grouped = locations.groupBy(
        F.col("id").alias(right_id), F.col("checksum").alias(right_checksum)
    )
    doc_id, checksum = _row_identity_columns(key, text)
    checksum += _column_pruning_guard(docs)
    join_condition = (doc_id == F.col(right_id)) & (checksum == F.col(right_checksum))
    joined = docs.join(
        grouped.agg(F.collect_list(item).alias(name)), join_condition, how
    )
    return joined.drop(right_id, right_checksum)


def _find_unique_runs(
    docs: DataFrame, distinct_df: DataFrame, width: int, key: str, text: str
) -> DataFrame:
    """Return the locations of all windows that occur exactly once, as runs of consecutive windows.

    Segment bytes are extracted from `distinct_df` so that duplicate rows cannot inflate a shard.
    """
    doc_id, checksum = _row_identity_columns(key, text)
    texts = docs.select(
        doc_id.alias("id"), checksum.alias("checksum"), F.col(text).alias("text")
    )

    def segment_batch(batch: pa.Array):
        return [[split_into_segments(raw, width) for raw in batch.to_pylist()]]

    # Any occurrence of a segment will do. Materialise to pin the non-deterministic choice.
    segments = materialise(
        expand(
            repartition_small_input(texts),
            text_bytes("text"),
            _SEGMENT,
            lambda: segment_batch,
        )
        .groupBy("digest")
        .agg(
            *(F.first(name).alias(name) for name in ["anchor", "periodic", *_PLACE]),
            (F.count("*") == 1).alias("single"),
        )
        .drop("digest")
    )
    is_contested = F.bool_or("single") & ((F.count("*") > 1) | F.bool_or("periodic"))
    anchors = segments.groupBy("anchor").agg(
        is_contested.alias("contested"),
        (F.count("*") > MAX_SEGMENTS_PER_ANCHOR).alias("crowded"),
    )
    contested_anchors = checkpoint(anchors.filter("contested").drop("contested"))
    segments = attach(segments, contested_anchors, ["anchor"])

    candidates = _add_segment_bytes(
        distinct_df, key, text, segments.filter("crowded IS NOT NULL"), width
    )
    search = partial(_search_shards, width=width)
    runs = segments.filter("single AND crowded IS NULL").select(_PLACE)
    runs = runs.union(
        map_small_groups(
            candidates.filter("NOT crowded"), ["anchor"], search, _UNIQUE_RUN
        )
    )
    if contested_anchors.filter("crowded").count():
        runs = runs.union(
            _find_unique_windows_by_digest(candidates.filter("crowded"), width)
        )
    return runs


def _add_segment_bytes(
    docs: DataFrame, key: str, text: str, segments: DataFrame, width: int
) -> DataFrame:
    """Add a `bytes` column with each segment's content, extracted from its document."""
    segments_col = temp_column_name()
    segment_struct = F.struct("anchor", "single", "crowded", *_PLACE)
    joined = _join_lists(
        docs, key, text, segments, segment_struct, segments_col, "inner"
    )
    segment_bytes = F.substring(
        "bytes", F.col("start") + 1, F.col("n_windows") + width - 1
    )
    contents = joined.select(text_bytes(text).alias("bytes"), segments_col)
    return contents.select("bytes", F.inline(segments_col)).withColumn(
        "bytes", segment_bytes
    )


def _search_shards(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    anchor_offsets = run_offsets(batch["anchor"].to_numpy())
    for anchors in bounded_slices(
        get_binary_buffers(batch["bytes"])[1][anchor_offsets], SHARD_BYTES
    ):
        yield _search_shard(
            batch[anchor_offsets[anchors.start] : anchor_offsets[anchors.stop]], width
        )


def _search_shard(shard: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the runs of unique windows in a shard.

    A window is a duplicate if it is a common prefix of adjacent suffixes in the suffix array.
    """
    data, offsets = get_binary_buffers(shard["bytes"])
    segment_ids = np.arange(len(shard))
    # Append a unique separator to each segment so that matches cannot span segments.
    symbols = np.insert(data.astype(np.int32), offsets[1:], 256 + segment_ids)
    predecessors, lcp = permuted_lcp(symbols, suffix_array(symbols))

    segment_starts = offsets[:-1] + segment_ids
    is_single = shard["single"].to_numpy(zero_copy_only=False)
    is_unique = np.zeros(len(symbols), bool)
    is_unique[
        concat_ranges(
            segment_starts[is_single], shard["n_windows"].to_numpy()[is_single]
        )
    ] = True
    duplicates = np.flatnonzero(lcp >= width)
    is_unique[duplicates] = is_unique[predecessors[duplicates]] = False

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    )
    run_segments = np.searchsorted(segment_starts, run_starts, "right") - 1
    doc_offsets = (
        shard["start"].to_numpy()[run_segments]
        + run_starts
        - segment_starts[run_segments]
    )
    doc_keys = shard.select(["id", "checksum"]).take(run_segments)
    columns = [
        *doc_keys.columns,
        doc_offsets.astype(np.int32),
        (run_ends - run_starts).astype(np.int32),
    ]
    return pa.record_batch(columns, names=_PLACE)


def _find_unique_windows_by_digest(segments: DataFrame, width: int) -> DataFrame:
    """Find unique windows by counting their digests. Used for anchors too large for one shard."""
    windows = segments.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.col("n_windows") - 1))
    )
    digest = F.unhex(F.md5(F.substring("bytes", F.col("at") + 1, F.lit(width))))
    distinct_windows = windows.groupBy(digest).agg(
        F.first("id").alias("id"),
        F.first("checksum").alias("checksum"),
        F.first(F.col("start") + F.col("at")).alias("start"),
        (F.bool_and("single") & (F.count("*") == 1)).alias("single"),
    )
    return (
        distinct_windows.filter("single")
        .withColumn("n_windows", F.lit(1))
        .select(_PLACE)
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _complement_spans(spans: Column, size: Column) -> Column:
    """Return the gaps in `0..size` not covered by `spans`, whose starts and ends must be sorted."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], size)
    return F.filter(
        F.zip_with(starts, ends, _span), lambda gap: gap["start"] < gap["end"]
    )


def _trim_to_char_boundaries(content: Column, span: Column) -> Column:
    """Shrink a byte span so that both ends fall on UTF-8 character boundaries."""

    def find_boundary(position: Column, step: int) -> Column:
        boundary = position + 3 * step
        for candidate in (position + 2 * step, position + step, position):
            byte = F.substring(content, candidate + 1, F.lit(1))
            boundary = F.when(byte.between(b"\x80", b"\xbf"), boundary).otherwise(
                candidate
            )
        return boundary

    return _span(find_boundary(span["start"], 1), find_boundary(span["end"], -1))


def _concat_spans(content: Column, spans: Column) -> Column:
    """Concatenate byte spans into one string. Spark passes the bytes through without decoding."""

    def extract_span(span: Column) -> Column:
        return F.substring(
            content, span["start"] + 1, span["end"] - span["start"]
        ).cast("string")

    return F.array_join(F.transform(spans, extract_span), "")
