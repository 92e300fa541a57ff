"""Exact substring deduplication using a distributed suffix sort (based on Lee et al., "Deduplicating Training Data
Makes Language Models Better", 2022).

1. Bucket every suffix with a full window by its anchor (:mod:`anchors`). Identical windows share a bucket, so the
   suffixes of an anchor that occurs only once need no sorting and their bytes are never extracted.
2. Extract the remaining regions as *excerpts*, and collapse identical excerpts into one weighted row.
3. Sort each bucket's suffixes within one task using hash comparisons (:mod:`suffix_sort`). A window is repeated if it
   equals a neighbour in sorted order or its excerpt occurs more than once.
4. Join each excerpt's repeated spans back to all its occurrences and merge them per text.

Hot anchors, which are too frequent for one task, are handled separately to avoid skew. Their distinct excerpts go
through the same four steps again with the whole window as the anchor, giving one bucket per distinct window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alarmweave.llm.anchors import AnchorFinder
from alarmweave.llm.arrays import (
    flatten_bytes,
    concat_ranges,
    run_bounds,
    rebatch_by_key,
)
from alarmweave.llm.rows import (
    wrap_with_key,
    content_digest,
    text_or_empty,
    unwrap_documents,
)
from alarmweave.llm.runtime import workspace
from alarmweave.llm.suffix_sort import MAX_DEPTH, sort_suffixes
from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.operators.hot_keys import join_summary_with_salting
from alarmweave.scratch import materialize, materialize_with_metrics, release

_EXCERPTS_PER_SORT = 2048
_SPANS = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class RepeatRule:
    """Settings for substring deduplication.

    A byte is repeated if it is in a window of ``window_bytes`` bytes that also occurs at another position.
    ``crowded_anchor`` is the maximum number of occurrences of an anchor sorted in one task, and texts are processed in
    sections of ``section_windows`` windows. These two only limit memory use and do not affect the result.
    """

    window_bytes: int = 200
    crowded_anchor: int = 8192
    section_windows: int = 65_536

    def __post_init__(self) -> None:
        if not 1 <= self.window_bytes <= MAX_DEPTH:
            raise ValueError(f"window_bytes must be between 1 and {MAX_DEPTH}")


def mark_repeats(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Add ``spans``, the maximal ``[start, end)`` ranges of repeated UTF-8 bytes, and ``kept``, the remaining bytes.

    Every occurrence of a repeated window is marked, including overlapping ones and those within the same text. Windows
    never cross text boundaries. Null text is treated as empty. Each row is a separate text regardless of its id, so
    duplicate rows count as repeats. Existing ``spans`` and ``kept`` columns are replaced; other columns pass through.
    Empty input produces empty output.
    """
    return unwrap_documents(
        _with_spans(docs, rule),
        docs,
        spans=F.col("spans"),
        kept=_remove_spans(F.col("spans")).cast("binary"),
    )


def remove_repeats(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Remove the spans found by :func:`mark_repeats` from ``text``, keeping every row.

    A whole character is removed if any of its bytes is repeated, so the output stays valid UTF-8. Null text stays
    null, and a fully repeated text becomes empty.
    """

    def is_continuation_byte(position: Column) -> Column:
        return F.substring("content", position + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )

    def align_to_char(position: Column, step: int) -> Column:
        candidates = (
            F.when(~is_continuation_byte(position + step * n), position + step * n)
            for n in range(3)
        )
        return F.coalesce(*candidates, position + step * 3)

    aligned_spans = F.transform(
        "spans",
        lambda span: _span_struct(
            align_to_char(span.start, -1), align_to_char(span.end, 1)
        ),
    )
    marked = with_non_inlined_columns(_with_spans(docs, rule), spans=aligned_spans)
    return unwrap_documents(
        marked,
        docs,
        text=F.when(F.size("spans") > 0, _remove_spans(F.col("spans"))).otherwise(
            F.col("text")
        ),
    )


def _with_spans(docs: DataFrame, rule: RepeatRule) -> DataFrame:
    content = text_or_empty().cast("binary")
    with workspace(docs.sparkSession) as persist_result:
        sections = _split_into_sections(
            wrap_with_key(docs).select("key", content.alias("content")), rule
        )
        section_spans = _find_repeated_spans(
            sections, rule, anchor_bytes=-(-rule.window_bytes // 4)
        )
        key = F.col("key").dropFields("offset").alias("key")
        spans = persist_result(
            _merge_spans(section_spans.select(key, "key.offset", F.inline("spans")))
        )
    marked = wrap_with_key(docs).join(spans, "key", "left")
    return with_non_inlined_columns(
        marked, content=content, spans=F.coalesce("spans", F.array().cast(_SPANS))
    )


def _split_into_sections(texts: DataFrame, rule: RepeatRule) -> DataFrame:
    """Split texts into overlapping sections that contain each window exactly once, adding ``offset`` to ``key``."""
    last_start = F.col("last_start")
    offset = F.col("offset")
    return (
        with_non_inlined_columns(
            texts, last_start=F.length("content") - rule.window_bytes
        )
        .filter(last_start >= 0)
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), last_start, F.lit(rule.section_windows))),
        )
        .select(
            F.col("key").withField("offset", offset).alias("key"),
            F.substring(
                "content", offset + 1, rule.section_windows + rule.window_bytes - 1
            ).alias("content"),
            F.lit(1).alias("weight"),
        )
    )


def _find_repeated_spans(
    texts: DataFrame, rule: RepeatRule, anchor_bytes: int
) -> DataFrame:
    """Return the repeated ``spans`` for each ``key`` that has any. A ``weight`` above 1 marks duplicate ``content``."""
    occurrences = _extract_shared_anchor_excerpts(texts, rule, anchor_bytes)
    # A single shuffle by anchor could serve both deduplication and sorting, but would send a hot anchor to one task.
    deduped = occurrences.groupBy(
        "excerpt", "content", "anchor", "lead", "is_crowded"
    ).agg(
        F.least(F.sum("weight"), F.lit(2)).cast("int").alias("weight"),
        F.count("*").alias("n_rows"),
    )
    excerpts, metrics = materialize_with_metrics(
        deduped, n_crowded=F.count_if("is_crowded")
    )
    repeats = materialize(
        _find_excerpt_repeats(excerpts.filter(~F.col("is_crowded")), rule.window_bytes)
    )
    if metrics["n_crowded"]:
        hot_excerpts = excerpts.filter("is_crowded").select(
            F.struct("excerpt", "n_rows").alias("key"), "content", "weight"
        )
        hot_spans = _find_repeated_spans(
            hot_excerpts, rule, anchor_bytes=rule.window_bytes
        )
        repeats = repeats.union(
            materialize(hot_spans.select("key.*", F.inline("spans")))
        )
    release(excerpts)
    return _merge_spans(
        join_summary_with_salting(occurrences, repeats, "excerpt", spread=["key"])
    )


def _extract_shared_anchor_excerpts(
    texts: DataFrame, rule: RepeatRule, anchor_bytes: int
) -> DataFrame:
    """Extract the regions whose anchor occurs more than once, with their ``content`` and its digest as ``excerpt``."""
    window_bytes = rule.window_bytes

    def find_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = AnchorFinder(window_bytes, anchor_bytes)
        for batch in batches:
            columns = finder.stretches(batch["content"])
            rows = columns.pop("row")
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "weight": batch["weight"].take(rows),
                    **columns,
                }
            )

    fields = StructType.fromDDL(
        "weight int, anchor long, start int, n_windows int, lead int"
    )
    regions = materialize(
        texts.mapInArrow(find_regions, StructType([texts.schema["key"], *fields]))
    )
    shared_anchors = materialize(
        regions.groupBy("anchor")
        .agg(F.sum("weight").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    is_hot_anchor = (F.col("n_rows") > rule.crowded_anchor) & F.lit(
        anchor_bytes < window_bytes
    )
    region = F.struct(
        F.col("start").alias("offset"),
        "n_windows",
        "lead",
        "anchor",
        is_hot_anchor.alias("is_crowded"),
    )
    candidate_regions = materialize(
        join_summary_with_salting(regions, shared_anchors, "anchor", spread=["key"])
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(region)).alias("stretches"))
    )
    release(regions, shared_anchors)
    content = F.substring(
        "content", F.col("offset") + 1, F.col("n_windows") + window_bytes - 1
    )
    occurrences = materialize(
        texts.join(candidate_regions, "key")
        .select("key", "weight", "content", F.inline("stretches"))
        .select(
            "key",
            "weight",
            "anchor",
            "lead",
            "is_crowded",
            "offset",
            content.alias("content"),
        )
        .withColumn("excerpt", content_digest("content"))
    )
    release(candidate_regions)
    return occurrences


def _find_excerpt_repeats(excerpts: DataFrame, window_bytes: int) -> DataFrame:
    """Return the repeated ``[start, end)`` spans in each ``excerpt``, along with its occurrence count ``n_rows``."""

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor", _EXCERPTS_PER_SORT):
            yield _find_repeats_in_batch(batch, window_bytes)

    by_anchor = (
        excerpts.drop("is_crowded").repartition("anchor").sortWithinPartitions("anchor")
    )
    return by_anchor.mapInArrow(
        find_repeats, "excerpt binary, n_rows long, start int, end int"
    )


def _find_repeats_in_batch(
    excerpts: pa.RecordBatch, window_bytes: int
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(excerpts["content"])
    n_windows = np.diff(offsets) - window_bytes + 1
    starts = concat_ranges(offsets[:-1], n_windows)
    # A bucket holds the suffixes that have the same anchor at the same relative offset.
    group_sizes = np.diff(run_bounds(excerpts["anchor"].to_numpy()))
    anchor_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    buckets = (
        np.repeat(
            anchor_ids * window_bytes + offsets[:-1] + excerpts["lead"].to_numpy(),
            n_windows,
        )
        - starts
    )
    bucket_order = np.argsort(buckets, kind="stable")
    suffixes, lcp = sort_suffixes(
        data, starts[bucket_order], buckets[bucket_order], window_bytes
    )

    is_repeated = np.zeros(len(data), bool)
    is_repeated[starts] = np.repeat(excerpts["weight"].to_numpy() > 1, n_windows)
    matches = np.flatnonzero(lcp == window_bytes)
    is_repeated[suffixes[matches]] = is_repeated[suffixes[matches - 1]] = True

    positions = np.flatnonzero(is_repeated)
    rows = np.searchsorted(offsets, positions, side="right") - 1
    runs = run_bounds(positions - np.arange(len(positions)) + rows)
    first_positions = positions[runs[:-1]]
    last_positions = positions[runs[1:] - 1]
    rows = rows[runs[:-1]]
    return pa.record_batch(
        {
            "excerpt": excerpts["excerpt"].take(rows),
            "n_rows": excerpts["n_rows"].take(rows),
            "start": (first_positions - offsets[rows]).astype(np.int32),
            "end": (last_positions - offsets[rows] + window_bytes).astype(np.int32),
        }
    )


def _span_struct(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Shift each ``[start, end)`` span by its ``offset`` and merge overlapping or adjacent spans per ``key``.

    The spans cover distinct windows of equal length, so sorting by start also sorts them by end.
    """
    shifted = _span_struct(
        F.col("offset") + F.col("start"), F.col("offset") + F.col("end")
    )
    grouped = spans.groupBy("key").agg(
        F.sort_array(F.collect_set(shifted)).alias("listed")
    )
    merged_starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    bounds = with_non_inlined_columns(
        grouped, starts=F.col("listed.start"), ends=F.col("listed.end")
    )
    return bounds.select(
        "key", F.zip_with(merged_starts, merged_ends, _span_struct).alias("spans")
    )


def _remove_spans(spans: Column) -> Column:
    """Remove the sorted ``spans`` from ``content``. Casts between binary and string preserve the bytes."""
    gap_starts = F.array_prepend(spans["end"], 0)
    gap_ends = F.array_append(spans["start"], F.length("content"))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.substring("content", start + 1, end - start),
    )
    return F.array_join(gaps.cast("array<string>"), "")
