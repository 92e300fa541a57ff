"""Tests that suffix sorting and substring deduplication match a brute-force comparison of all windows."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from alarmweave.llm.queries import deduplicated_passages
from alarmweave.llm.suffix_dedup import RepeatRule, mark_repeats, remove_repeats
from alarmweave.llm.suffix_sort import HASH_BASES, sort_suffixes
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    documents,
    replace_random_words,
    generate_edge_case_texts,
    generate_text,
)


def find_repeated_spans(
    texts: list[str | None], window_bytes: int
) -> list[list[tuple[int, int]]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[i : i + window_bytes]) for i in range(len(data) - window_bytes + 1)]
        for data in encoded_texts
    ]
    counts = Counter(value for doc_hashes in window_hashes for value in doc_hashes)
    spans = []
    for data, doc_hashes in zip(encoded_texts, window_hashes):
        covered = bytearray(len(data))
        for i, value in enumerate(doc_hashes):
            if counts[value] > 1:
                covered[i : i + window_bytes] = b"x" * window_bytes
        spans.append([match.span() for match in re.finditer(b"x+", covered)])
    return spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = (text or "").encode()
    return b"".join(
        data[end:start]
        for (_, end), (start, _) in pairwise([(0, 0), *spans, (len(data), 0)])
    )


@pytest.mark.parametrize("depth", [1, 7, 200])
def test_sorts_suffixes_within_buckets_and_returns_lcp_lengths(depth):
    rng = Random(depth)
    text = b"".join(
        rng.choices([b"a", b"b", b"ab" * 150, b"\xff\x00"], [20, 20, 1, 5], k=500)
    )
    starts = np.arange(len(text) - depth + 1)
    buckets = np.searchsorted([1, 3, 6, 70, 400], starts, side="right")
    suffixes, lcp_lengths = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, buckets, depth
    )
    expected = sorted((buckets[i], text[i : i + depth], i) for i in starts)
    assert list(suffixes) == [i for *_, i in expected]
    assert list(lcp_lengths[1:]) == [
        len(commonprefix([a[1], b[1]])) * (a[0] == b[0]) for a, b in pairwise(expected)
    ]


def test_detects_hash_collision_and_retries_sort():
    # With base 1 the hash is the sum of the bytes, so all anagrams collide.
    text = bytes(Random(1).choices(b"ab", k=400))
    args = np.frombuffer(text, np.uint8), np.arange(390), np.zeros(390), 8
    with pytest.raises(RuntimeError, match="collided"):
        sort_suffixes(*args, bases=[1])
    suffixes, _ = sort_suffixes(*args, bases=[1, HASH_BASES[0]])
    assert list(suffixes) == sorted(range(390), key=lambda i: text[i : i + 8])


def test_query_matches_brute_force_on_sample_synthetic_and_edge_case_rows(
    spark, sample_dir, folder_with
):
    rng = Random(2)
    passage = "".join(rng.choices("abcdefgh ", k=1000))
    text_to_split = generate_text(rng, 25)
    synthetic_texts = [
        f"<{passage[:200]}>",
        f"({passage[:200]})",
        f"<{passage[300:499]}>",
        f"({passage[300:499]})",
        f"{passage[500:750]} within one text {passage[500:750]}",
        "z" * 200,
        "y" * 201,
        "ab" * 9000,
        text_to_split[:120],
        text_to_split[120:],
        text_to_split,
    ]
    sample = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    rows = [*sample, *enumerate(synthetic_texts, 5000), *generate_edge_case_texts(rng)]
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            sum(b - a for a, b in spans),
            len(spans),
            sha256(remove_spans(text, spans)),
        )
        for (doc_id, text), spans in zip(
            rows, find_repeated_spans([text for _, text in rows], 200)
        )
    ]
    assert [row[2] for row in expected[len(sample) :][:11]] == [
        200,
        200,
        0,
        0,
        500,
        0,
        201,
        18000,
        0,
        0,
        0,
    ]
    result = deduplicated_passages(spark, folder_with(documents=documents(spark, rows)))
    assert_rows_equal(result, [(*row[:4], row[4].hexdigest()) for row in expected])


@pytest.mark.parametrize(
    "rule", [RepeatRule(40, crowded_anchor=3, section_windows=25), RepeatRule(1)]
)
def test_matches_brute_force_with_skewed_anchors_short_sections_and_small_windows(
    spark, many_partitions, rule
):
    rng = Random(3)
    shared_text = generate_text(rng, 60)
    rows = [
        (
            i,
            f"{generate_text(rng, 5)} {replace_random_words(rng, shared_text, 6)} {chr(300 + i)}",
        )
        for i in range(60)
    ]
    marked = mark_repeats(documents(spark, rows), rule)
    spans = find_repeated_spans([text for _, text in rows], rule.window_bytes)
    expected = [
        (doc_id, doc_spans, remove_spans(text, doc_spans))
        for (doc_id, text), doc_spans in zip(rows, spans)
    ]
    assert_rows_equal(marked.select("doc_id", "spans", "kept"), expected)


def test_remove_repeats_drops_partial_utf8_characters(spark):
    # 告 and 晊 share their last byte, and é and è their first.
    rows = [
        (1, "a告0123456789éb"),
        (2, "c晊0123456789èd"),
        (3, None),
        (4, ""),
        (5, "untouched 🔥"),
    ]
    cleaned = remove_repeats(documents(spark, rows), RepeatRule(10))
    assert_rows_equal(
        cleaned.select("doc_id", "text"), [(1, "ab"), (2, "cd"), *rows[2:]]
    )
    assert_preserves_conflicting_columns(cleaned)


def test_rejects_windows_too_large_to_hash_reliably():
    with pytest.raises(ValueError, match="window_bytes"):
        RepeatRule(2048)
