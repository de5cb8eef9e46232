"""Exact substring deduplication: remove all long substrings that are repeated in the corpus.

Duplicates are found by sorting suffixes on their first ``length`` bytes only, so the tied groups
are exactly the repeated windows. To sort in parallel without shuffling one row per byte, suffixes
are partitioned by their window's *anchor* (minimizer), the lowest hash of its fixed-width
substrings. Equal windows have equal anchors, and adjacent suffixes usually share an anchor, so they
are shuffled together as one text segment. Segments with a unique anchor are dropped before that
shuffle. Hashes are only used for partitioning; window equality is always checked on the bytes.

A skewed anchor with too many suffixes for one task is salted into slices that are sorted
separately. One representative suffix per group in each slice is forwarded to another level, where
the anchor covers the whole window.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covershift.llm.batches import (
    GOLDEN_GAMMA,
    to_binary_array,
    changes,
    flatten_bytes,
    merge_spans,
    minimizers,
    mix64,
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    runs,
    slice_batches,
    rebatch_by_group,
)
from covershift.llm.frames import (
    DOC_KEY_COLUMNS,
    key_columns,
    staging,
    with_group_aggregates,
)
from covershift.llm.suffix_sort import find_tied_suffixes
from covershift.session import materialize

SLICE_SUFFIXES = 2**19
STEP_WINDOWS = 2**15

_POSITION_SCHEMA = "doc_key bigint, text_key bigint, start bigint"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes using prefix doubling."""
    covered = min(8, width)
    hashes = mix64(
        uint64_windows(data)[: len(data) - covered + 1] << np.uint64(64 - 8 * covered)
    )
    while covered < width:
        step = min(covered, width - covered)
        hashes = (
            hashes[:-step] * (GOLDEN_GAMMA + np.uint64(2 * covered)) + hashes[step:]
        )
        covered += step
    return hashes


def _find_anchored_runs(
    fragments: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Find runs of consecutive suffixes that share an ``anchor`` within each text fragment.

    ``twice`` flags runs in which the anchor recurs, as it must if two of their windows are equal.
    """

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data"):
            data, offsets = flatten_bytes(batch["data"])
            last_starts = offsets[1:] - length
            bounds = np.concatenate([offsets[:-1], last_starts + 1])
            chunk_runs = []
            for base in range(0, len(data) - length + 1, STEP_WINDOWS):
                chunk = data[base : base + STEP_WINDOWS + length - 1]
                hashes = _hash_substrings(chunk, anchor_bytes)
                anchor_pos = minimizers(hashes, length - anchor_bytes + 1)
                anchors = hashes[anchor_pos].view(np.int64)
                is_run_start = changes(anchors)
                is_run_start[
                    bounds[(bounds >= base) & (bounds < base + len(anchor_pos))] - base
                ] = True
                starts, count = runs(is_run_start)
                anchor_recurs = anchor_pos[starts] != anchor_pos[starts + count - 1]
                chunk_runs.append(
                    (base + starts, count, anchors[starts], anchor_recurs)
                )
            if chunk_runs:
                starts, count, anchor, anchor_recurs = map(
                    np.concatenate, zip(*chunk_runs)
                )
                rows = np.searchsorted(offsets, starts, side="right") - 1
                columns = [
                    *batch.select([*DOC_KEY_COLUMNS, "start"]).take(rows).columns
                ]
                columns += [starts - offsets[rows], count, anchor, anchor_recurs]
                names = [*DOC_KEY_COLUMNS, "start", "skip", "count", "anchor", "twice"]
                yield pa.record_batch(columns, names).filter(
                    starts <= last_starts[rows]
                )

    schema = (
        f"{_POSITION_SCHEMA}, skip bigint, count bigint, anchor bigint, twice boolean"
    )
    return fragments.mapInArrow(find_runs, schema)


def _extract_candidate_segments(
    fragments: DataFrame, anchored_runs: DataFrame, length: int
) -> DataFrame:
    """Extract the ``data`` of each run with a non-unique anchor and assign it a sort ``slice``."""
    aggregates = [
        F.sum(1 + F.col("twice").cast("int")).alias("n"),
        F.sum("count").alias("suffixes"),
    ]
    n_slices = F.ceil(F.col("suffixes") / SLICE_SUFFIXES)
    run_key = [*DOC_KEY_COLUMNS, "start", "skip"]
    run = F.struct(
        "skip",
        "count",
        "anchor",
        F.pmod(F.xxhash64(*run_key, "suffixes"), n_slices).alias("slice"),
        (n_slices > 1).alias("is_split"),
    )
    candidate_runs = (
        with_group_aggregates(
            anchored_runs, "anchor", run_key, aggregates, F.col("n") > 1
        )
        .groupBy(*DOC_KEY_COLUMNS, "start")
        .agg(F.sort_array(F.collect_set(run)).alias("runs"))
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data"):
            data, offsets = flatten_bytes(batch["data"])
            rows = batch["runs"].value_parent_indices().to_numpy()
            skip, count, *slice_columns = batch["runs"].flatten().flatten()
            starts = offsets[rows] + skip.to_numpy()
            ends, text = starts + count.to_numpy() + length - 1, data.tobytes()
            columns = [*batch.select(DOC_KEY_COLUMNS).take(rows).columns]
            columns += [
                batch["start"].to_numpy()[rows] + skip.to_numpy(),
                *slice_columns,
            ]
            columns += [
                pa.array([text[a:b] for a, b in zip(starts.tolist(), ends.tolist())])
            ]
            yield pa.record_batch(
                columns,
                [*DOC_KEY_COLUMNS, "start", "anchor", "slice", "is_split", "data"],
            )

    # Two copies of a duplicate row are enough to mark all of its windows as repeated.
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS, "start").orderBy("start")
    )
    capped_fragments = fragments.withColumn("nth", row_number).where(F.col("nth") <= 2)
    schema = f"{_POSITION_SCHEMA}, anchor bigint, slice bigint, is_split boolean, data binary"
    return capped_fragments.join(
        candidate_runs, [*DOC_KEY_COLUMNS, "start"]
    ).mapInArrow(extract_segments, schema)


def _sort_slices(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the spans repeated within these slices and the ``data`` for the next level."""
    encoded = batch["data"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    _, first_rows, n_copies = np.unique(codes, return_index=True, return_counts=True)
    data, offsets = flatten_bytes(encoded.dictionary)
    counts = np.diff(offsets) - length + 1
    suffixes = concat_ranges(offsets[:-1], counts)
    segments = np.repeat(np.arange(len(counts)), counts)
    # Duplicate segments are sorted once, with each suffix representing a tied group.
    tied, is_first = find_tied_suffixes(data, suffixes, length)
    repeated_mask = np.zeros(len(suffixes), bool)
    repeated_mask[tied] = True
    forward_mask = batch["is_split"].to_numpy(zero_copy_only=False)[first_rows][
        segments
    ]
    forward_mask[tied[~is_first]] = False

    def build_span_batch(
        rows: np.ndarray, skip: np.ndarray, size: np.ndarray, content: pa.Array | None
    ):
        start = batch["start"].to_numpy()[rows] + skip
        content = pa.nulls(len(rows), pa.binary()) if content is None else content
        columns = [
            *batch.select(DOC_KEY_COLUMNS).take(rows).columns,
            start,
            start + size,
            content,
        ]
        return pa.record_batch(columns, [*DOC_KEY_COLUMNS, "start", "end", "data"])

    duplicate_rows = np.flatnonzero(n_copies[codes] > 1)
    yield build_span_batch(
        duplicate_rows, 0, np.diff(offsets)[codes[duplicate_rows]], None
    )
    for mask in (repeated_mask, forward_mask):
        starts, count = runs(changes(segments, mask))
        starts, size = starts[mask[starts]], count[mask[starts]] + length - 1
        segment, content = segments[starts], None
        if mask is forward_mask:
            content = to_binary_array(
                data[concat_ranges(suffixes[starts], size)], lengths_to_offsets(size)
            )
        yield build_span_batch(
            first_rows[segment], suffixes[starts] - offsets[segment], size, content
        )


def _sort_segments(segments: DataFrame, length: int) -> DataFrame:
    partition_keys = ["anchor", "slice"]

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(slice_batches(batches, "data"), partition_keys):
            yield from _sort_slices(batch, length)

    partitioned = segments.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys
    )
    return partitioned.mapInArrow(
        sort_partition, f"{_POSITION_SCHEMA}, end bigint, data binary"
    )


def _encode_docs(docs: DataFrame) -> DataFrame:
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(
        *key_columns(), F.col("doc_id").cast("bigint"), data.alias("data")
    )


def find_repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and the repeated byte ``spans`` for each document that has any."""
    if length < 1:
        raise ValueError("The length of a repeated string must be positive")
    fragments = _encode_docs(docs).select(
        *DOC_KEY_COLUMNS, F.lit(0).cast("bigint").alias("start"), "data"
    )
    anchor_bytes, levels = -(-length // 4), []
    with staging(docs.sparkSession) as stage:
        while not levels or not fragments.isEmpty():
            anchored_runs = stage(_find_anchored_runs(fragments, length, anchor_bytes))
            segments = stage(
                _extract_candidate_segments(fragments, anchored_runs, length)
            )
            levels.append(stage(_sort_segments(segments, length)))
            fragments, anchor_bytes = (
                levels[-1].where(F.col("data").isNotNull()).drop("end"),
                length,
            )
        spans = reduce(DataFrame.union, levels).where(F.col("data").isNull())
        return materialize(
            spans.groupBy(*DOC_KEY_COLUMNS).agg(
                F.collect_list(F.struct("start", "end")).alias("spans")
            )
        )


def remove_repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, merged ``removed`` spans and ``kept`` bytes.

    Text is processed as UTF-8 bytes, so ``kept`` can end mid-character. A substring is repeated if
    it starts at two positions, within or across documents, and every occurrence is removed. Null
    text is treated as empty. Each row is a separate document, so duplicate rows match each other
    regardless of their ids. Other columns are ignored, and an empty table gives an empty result.
    """

    def remove_spans(
        text: bytes, spans: pa.ListScalar
    ) -> tuple[list[tuple[int, int]], bytes]:
        if not spans.is_valid:
            return [], text
        merged = merge_spans(*(bounds.to_numpy() for bounds in spans.values.flatten()))
        starts, ends = (bounds.tolist() for bounds in merged)
        kept = b"".join(
            text[end:start] for end, start in zip([0, *ends], [*starts, len(text)])
        )
        return list(zip(starts, ends)), kept

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data"):
            texts = batch["data"].to_pylist()
            removed, kept = zip(*map(remove_spans, texts, batch["spans"]))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "removed": pa.array(removed, _SPANS_TYPE),
                    "kept": pa.array(kept, pa.binary()),
                }
            )

    docs_with_spans = _encode_docs(docs).join(
        find_repeated_spans(docs, length), DOC_KEY_COLUMNS, "left"
    )
    return docs_with_spans.mapInArrow(
        deduplicate_batches,
        "doc_id bigint, n_bytes bigint, removed array<struct<start bigint, end bigint>>, "
        "kept binary",
    )
