"""Exact duplicate substring detection using a partitioned suffix array.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* (minimizer) is the position with
the lowest hash, which depends only on the window's bytes. Identical windows therefore have the same
anchor at the same offset, so the suffix array can be partitioned by anchor. Adjacent windows
usually share an anchor and are shuffled together as one *segment* of text.

1. Shuffle only the anchor hashes. If an anchor occurs once, all of its windows are unique.
2. Partition the remaining segments by anchor. Segments with skewed keys are split and rekeyed on
   more of their bytes, down to single windows, with duplicates combined before the shuffle.
3. Sort each task's suffixes by their actual bytes, so hash collisions cannot affect the result.

Every step reports *unique* windows rather than duplicates. A unique window belongs to exactly one
document, which avoids a skewed join back to all the documents that contain a common passage.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm import arrays
from tillhouse.llm.frames import scratch, stored
from tillhouse.llm.suffix_sort import suffix_ranks
from tillhouse.operators.bags import union_all
from tillhouse.operators.joins import with_keys, without_keys
from tillhouse.session import Store

# ``version`` is a hash of the text that distinguishes rows with the same id.
_DOCUMENT_KEY = ("doc_id", "version")
_RUN_SCHEMA = "doc_id bigint, version int, start bigint, stop bigint"
# ``lead`` is the anchor's offset in the first window. ``start`` is null for duplicated segments.
_SEGMENT_SCHEMA = (
    "doc_id bigint, version int, start bigint, key bigint, lead bigint, bytes binary"
)
# Number of anchor offsets per band in the first and second rounds of splitting a skewed key.
_SPLIT_WIDTHS = (16, 1)
_CHUNK_BYTES = 2**16
_SORT_BATCH_SIZE = 2048


def mark_repeated_spans(
    docs: DataFrame,
    length: int = 200,
    crowd: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``repeated_spans`` column, replacing any existing column of that name.

    Spans are the maximal UTF-8 byte ranges ``[start, stop)`` covered by substrings of ``length``
    bytes that also occur elsewhere, in the same row or another. All occurrences are marked,
    including overlapping ones, and matches never cross a document boundary.

    Null, empty and short texts have no spans. Each row is treated as a separate document, even if
    its id is null or duplicated, so all the text of a duplicate row counts as repeated. Empty input
    produces empty output.

    Args:
        crowd: Maximum number of segments sorted under one key. Does not affect the result.
    """
    if length < 1 or crowd < 1:
        raise ValueError("length and crowd must be positive")
    content = docs[text_column].cast("binary")
    doc_key = [docs[id_column].cast("bigint"), F.hash(content)]
    texts = docs.select(*doc_key, content).toDF(*_DOCUMENT_KEY, "bytes")
    texts = texts.filter(F.length("bytes") >= length)

    with scratch(docs.sparkSession, "repeats") as store:
        regions = store(_candidate_regions(texts, length))
        segments = regions.mapInArrow(
            partial(_extract_segments, length), _SEGMENT_SCHEMA
        )
        unique_runs = (
            _split_skewed_keys(segments, length, crowd, store)
            .repartition("key")
            .sortWithinPartitions("key")
            .mapInArrow(partial(_unique_windows, length), _RUN_SCHEMA)
        )
        spans = stored(_duplicate_spans(regions, unique_runs, length), "repeated-spans")

    join_condition = [
        col.eqNullSafe(spans[name]) for col, name in zip(doc_key, _DOCUMENT_KEY)
    ]
    return (
        docs.drop("repeated_spans")
        .join(spans, join_condition, "left")
        .withColumn("repeated_spans", coalesce(spans["spans"], array()))
        .drop(*(spans[name] for name in spans.columns))
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Remove the spans from a text and return bytes. May split multibyte characters."""
    return _remove_spans(text, spans, whole_characters=False)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove every character that overlaps a span. Nulls are preserved."""
    return _remove_spans(text, spans, whole_characters=True).cast("string")


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_ranges(content: bytes, ranges: list[dict[str, int]]) -> bytes:
        offsets = [
            0,
            *(pos for span in ranges for pos in (span["start"], span["stop"])),
            len(content),
        ]
        parts = [
            content[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
        ]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    @arrow_udf("binary")
    def remove_ranges_udf(contents: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = zip(contents, ranges.to_pylist())
        return pa.array(
            (remove_ranges(c.as_py(), r) if r else None for c, r in rows), pa.binary()
        )

    content = text.cast("binary")
    return coalesce(remove_ranges_udf(when(size(spans) > 0, content), spans), content)


def _candidate_regions(texts: DataFrame, length: int) -> DataFrame:
    """Return the text regions covered by windows whose anchor occurs more than once."""
    anchors = texts.mapInArrow(
        partial(_list_anchors, length), f"{_RUN_SCHEMA}, key bigint, copies bigint"
    )
    unique_runs = (
        anchors.groupBy("key")
        .agg(
            *(F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "start", "stop")),
            F.sum("copies"),
        )
        .filter("`sum(copies)` = 1")
        .groupBy(
            F.col("doc_id").alias("cleared_id"),
            F.col("version").alias("cleared_version"),
        )
        .agg(concat(collect_list("start"), collect_list("stop")).alias("edges"))
    )
    all_windows = array(lit(0), F.length("bytes") - length + 1).cast("array<bigint>")

    # Passing the text as a lambda argument reads it once per row instead of once per run.
    def extract_regions(content: Column) -> Column:
        def extract_region(run: Column) -> Column:
            region_bytes = substring(
                content, run.start + 1, run.stop - run.start + length - 1
            )
            return struct(run.start.alias("start"), region_bytes.alias("bytes"))

        return transform("runs", extract_region)

    return (
        texts.join(
            unique_runs,
            expr("doc_id <=> cleared_id AND version = cleared_version"),
            "left",
        )
        .withColumn(
            "edges", sort_array(concat(all_windows, coalesce("edges", array())))
        )
        .withColumn("runs", _subtract_runs(F.col("edges")))
        .select(*_DOCUMENT_KEY, inline(transform(array("bytes"), extract_regions)[0]))
    )


def _split_skewed_keys(
    segments: DataFrame, length: int, crowd: int, store: Store
) -> DataFrame:
    """Split segments so that at most ``crowd`` share a key, preserving their windows."""
    unskewed_parts = []
    for width in _SPLIT_WIDTHS:
        skewed_keys = store(
            segments.groupBy("key").count().filter(F.col("count") > crowd)
        )
        if skewed_keys.isEmpty():
            break
        unskewed_parts.append(without_keys(segments, skewed_keys, ["key"]))
        segments = store(
            _split(
                with_keys(segments, skewed_keys, ["key"]), min(width, length), length
            )
        )
    return union_all([*unskewed_parts, segments])


def _split(segments: DataFrame, width: int, length: int) -> DataFrame:
    """Split segments into bands of anchor offsets, keyed by the bytes a band's windows share."""
    lead, band = F.col("lead"), F.col("band")
    last_lead = lead - (F.length("bytes") - length)
    max_lead = least(lead, band + width - 1)
    min_lead = greatest(last_lead, band)
    shared_bytes = substring("bytes", lead - band + 1, length - width + 1)
    bands = sequence(last_lead - last_lead % width, lead, lit(width))
    return (
        segments.withColumn("band", explode(bands))
        .select(
            *_DOCUMENT_KEY,
            (F.col("start") + lead - max_lead).alias("start"),
            xxhash64(band, shared_bytes).alias("key"),
            max_lead.alias("lead"),
            substring("bytes", lead - max_lead + 1, length + max_lead - min_lead).alias(
                "bytes"
            ),
        )
        .groupBy("key", "lead", "bytes")
        .agg(
            *(F.min(name).alias(name) for name in _DOCUMENT_KEY),
            when(count("*") == 1, F.min("start")).alias("start"),
        )
    )


def _duplicate_spans(
    regions: DataFrame, unique_runs: DataFrame, length: int
) -> DataFrame:
    """Return each document's byte spans covered by candidate windows that are not unique."""
    stop = F.col("start") + F.length("bytes") - length + 1
    # Duplicate rows produce identical regions, which must be counted only once.
    candidate_runs = regions.select(
        *_DOCUMENT_KEY, "start", stop.alias("stop")
    ).distinct()
    runs, tail_length = F.col("runs"), length - 1

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(earlier.stop + tail_length < later.start, lit(True))

    first_runs = F.filter(runs, lambda run, i: has_gap(get(runs, i - 1), run))
    last_runs = F.filter(runs, lambda run, i: has_gap(run, get(runs, i + 1)))
    spans = zip_with(
        first_runs,
        last_runs,
        lambda first, last: _run_struct(first.start, last.stop + tail_length),
    )
    return (
        candidate_runs.unionByName(unique_runs)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            sort_array(concat(collect_list("start"), collect_list("stop"))).alias(
                "edges"
            )
        )
        .withColumn("runs", _subtract_runs(F.col("edges")))
        .select(*_DOCUMENT_KEY, spans.alias("spans"))
    )


def _subtract_runs(endpoints: Column) -> Column:
    """Subtract nested runs from their enclosing runs, given the sorted endpoints of both."""
    indices = sequence(lit(0), size(endpoints) - 2, lit(2))
    runs = transform(indices, lambda i: _run_struct(endpoints[i], endpoints[i + 1]))
    return F.filter(runs, lambda run: run.start < run.stop)


def _run_struct(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _anchor_length(length: int) -> int:
    """Return an anchor length that keeps chance matches rare but lets many windows share one."""
    return max(length // 3, 1)


def _anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[tuple]:
    """Yield each chunk's runs of windows sharing an anchor: row, start, stop, lead, anchor hash."""
    anchor_length = _anchor_length(length)
    num_positions = length - anchor_length + 1
    for base in range(0, len(data) - length + 1, _CHUNK_BYTES):
        chunk = data[base : base + _CHUNK_BYTES + length - 1]
        prefixes = arrays.sliding_uint64(chunk)[
            : len(chunk) - anchor_length + 1
        ] << 8 * max(8 - anchor_length, 0)
        # Pack the position into the low bits so the minimum also gives its leftmost position.
        minimizers = (prefixes * arrays.GOLDEN_RATIO_64) >> 32 << 32 | np.arange(
            len(prefixes), dtype=np.uint64
        )
        covered = 1
        while covered < num_positions:
            step = min(covered, num_positions - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        local_offsets = (
            offsets[
                offsets.searchsorted(base) : offsets.searchsorted(base + len(chunk))
            ]
            - base
        )
        boundaries = np.clip(
            np.concatenate([local_offsets, local_offsets - length + 1]),
            0,
            len(minimizers),
        )
        run_offsets = arrays.find_run_offsets(minimizers, within=boundaries)
        rows = offsets.searchsorted(base + run_offsets[:-1], "right") - 1
        in_bounds = base + run_offsets[:-1] + length <= offsets[rows + 1]
        rows = rows[in_bounds]
        starts = run_offsets[:-1][in_bounds]
        stops = run_offsets[1:][in_bounds]
        anchors = (minimizers[starts] & 0xFFFFFFFF).view(np.int64)
        keys = arrays.hash_ranges(chunk, anchors, anchors + anchor_length).view(
            np.int64
        )
        shift = base - offsets[rows]
        yield rows, starts + shift, stops + shift, anchors - starts, keys


def _run_blocks(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[list[np.ndarray]]:
    """Buffer runs into blocks large enough for an Arrow batch but bounded for repetitive text."""
    buffer = []
    for runs in _anchored_runs(data, offsets, length):
        buffer.append(runs)
        if sum(len(rows) for rows, *_ in buffer) >= _CHUNK_BYTES // 4:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer = []
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _list_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, starts, stops, _, keys in _run_blocks(
            *arrays.unpack_binary(batch["bytes"]), length
        ):
            keys, first_idx, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            runs = {
                "start": starts[first_idx],
                "stop": stops[first_idx],
                "key": keys,
                "copies": counts,
            }
            yield _with_owner_columns(batch, rows[first_idx], runs)


def _extract_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.unpack_binary(batch["bytes"])
        content, region_starts = data.tobytes(), batch["start"].to_numpy()
        for rows, starts, stops, leads, keys in _run_blocks(data, offsets, length):
            ranges = zip(
                (offsets[rows] + starts).tolist(), (offsets[rows] + stops).tolist()
            )
            segment_bytes = [
                content[start : stop + length - 1] for start, stop in ranges
            ]
            fields = {
                "start": region_starts[rows] + starts,
                "key": keys,
                "lead": leads,
                "bytes": pa.array(segment_bytes, pa.binary()),
            }
            yield _deduplicate_segments(_with_owner_columns(batch, rows, fields))


def _deduplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first occurrence of each segment, setting ``start`` to null if it has duplicates."""
    codes = segments["bytes"].dictionary_encode().indices.to_numpy()
    _, first_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    deduplicated = segments.take(first_idx)
    starts = pc.if_else(counts == 1, deduplicated["start"], None)
    return deduplicated.set_column(
        deduplicated.schema.get_field_index("start"), "start", starts
    )


def _unique_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that occur exactly once in their key's suffix array."""
    for segments in map(_deduplicate_segments, _rebatch_by_key(batches)):
        groups = arrays.offsets_to_row_indices(
            arrays.find_run_offsets(segments["key"].to_numpy())
        )
        is_singleton = segments["start"].is_valid().to_numpy(zero_copy_only=False)
        data, offsets = arrays.unpack_binary(segments["bytes"])
        # Skip keys whose segments are all duplicated, since they have no unique windows.
        counts = (np.diff(offsets) - length + 1) * (
            np.bincount(groups, is_singleton) > 0
        )[groups]
        rows = np.repeat(np.arange(len(counts)), counts)
        shifts = arrays.expand_ranges(0, counts)
        buckets = (groups * length + segments["lead"].to_numpy())[rows] - shifts
        ranks = suffix_ranks(data, offsets[rows] + shifts, buckets, length)

        unique_idx = np.flatnonzero(
            (np.bincount(ranks) == 1)[ranks] & is_singleton[rows]
        )
        rows = rows[unique_idx]
        shifts = shifts[unique_idx]
        run_offsets = arrays.find_run_offsets(
            unique_idx - np.arange(len(unique_idx)),
            within=arrays.find_run_offsets(rows),
        )
        rows = rows[run_offsets[:-1]]
        starts = segments["start"].take(rows).to_numpy() + shifts[run_offsets[:-1]]
        yield _with_owner_columns(
            segments, rows, {"start": starts, "stop": starts + np.diff(run_offsets)}
        )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted rows into small batches without splitting a key across batches."""
    buffer = []
    for batch in batches:
        batch = pa.concat_batches([*buffer, batch])
        key_offsets = arrays.find_run_offsets(batch["key"].to_numpy())
        slices = arrays.slice_by_size(np.diff(key_offsets), _SORT_BATCH_SIZE)
        sub_batches = [
            batch[key_offsets[s.start] : key_offsets[s.stop]] for s in slices
        ]
        yield from sub_batches[:-1]
        buffer = sub_batches[-1:]
    yield from buffer


def _with_owner_columns(
    batch: pa.RecordBatch, rows: np.ndarray, fields: dict
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in _DOCUMENT_KEY} | fields
    )
