"""Document fingerprinting with SpotSigs (Theobald et al., "Robust and Efficient Near Duplicate Detection", 2008).

Stopwords are frequent in prose but rare in boilerplate such as menus and ads. A *spot signature* combines a stopword,
the anchor, with a chain of the content words that follow it. A text's fingerprint is the set of its signatures, and
fingerprints are compared by Jaccard similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest, xxh64_intdigest

from alarmweave.llm.arrays import concat_ranges
from alarmweave.llm.runtime import share
from alarmweave.llm.segments import SegmentMapper, build_word_split_table

SIGNATURE_BYTES = 8
# Articles, forms of "to be" and the most common conjunctions and prepositions in English, German, French and Spanish.
COMMON_WORDS = frozenset("""
    a an the is are was were be and of to in that it
    der die das den dem des ein eine ist sind und von zu mit
    le la les un une du est sont et de en que pour
    el los las una es son y del por con
    """.split())

_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SpotRule:
    """Settings for spot signature extraction.

    Each of the ``anchors`` starts a chain of ``chain_length`` words, taking every ``spot_distance``-th content word.
    A span without anchors counts as long if at least ``stretch_words`` of its words, or more than ``stretch_share`` of
    the text's words, are not covered by those chains. Every word in a long span starts a chain confined to that span.
    """

    anchors: frozenset[str] = COMMON_WORDS
    spot_distance: int = 1
    chain_length: int = 2
    stretch_words: int = 32
    stretch_share: float = 1 / 3

    def __post_init__(self) -> None:
        if self.spot_distance < 1 or self.chain_length < 1:
            raise ValueError("spot_distance and chain_length must be positive")


class SpotSigs:
    """Column functions for SpotSigs fingerprints. Results are independent of other rows and columns.

    A fingerprint is a binary value of sorted 64-bit signatures. Case and punctuation are ignored. If no anchor is
    followed by a content word, every word starts a chain. A text without words has the hash of its bytes as its only
    signature, and a null or empty text has none. Two empty fingerprints have similarity 1. Long spans without anchors
    get their own chains, so that a single line with an anchor cannot determine the whole fingerprint.
    """

    def __init__(self, spark: SparkSession, rule: SpotRule = SpotRule()) -> None:
        self._spotter = share(spark, SignatureExtractor(rule))

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the whole text."""
        extractor = self._spotter

        @F.arrow_udf("binary")
        def fingerprint_udf(texts: pa.Array) -> pa.Array:
            return pa.array(extractor.value.fingerprints(texts), pa.binary())

        return fingerprint_udf(text)

    def compare(
        self, text: Column | str, *others: Column | str, threshold: float = 0.0
    ) -> Column:
        """Return an array of (``fingerprint``, ``likeness``) structs for ``text`` followed by each of ``others``.

        ``likeness`` is the Jaccard similarity to ``text``, or zero if it is below ``threshold``.
        """
        extractor = self._spotter

        @F.arrow_udf("array<struct<fingerprint: binary, likeness: double>>")
        def compare_udf(*columns: pa.Array) -> pa.Array:
            n_rows = len(columns[0])
            extracted = extractor.value.fingerprints(pa.concat_arrays(columns))
            pairs = [
                (extracted[row], other)
                for row in range(n_rows)
                for other in extracted[row::n_rows]
            ]
            fingerprints = pa.array([other for _, other in pairs], pa.binary())
            similarities = pa.array(
                [pruned_jaccard(query, other, threshold) for query, other in pairs],
                pa.float64(),
            )
            entries = pa.StructArray.from_arrays(
                [fingerprints, similarities], ["fingerprint", "likeness"]
            )
            return pa.ListArray.from_arrays(
                np.arange(n_rows + 1, dtype=np.int32) * len(columns), entries
            )

        return compare_udf(text, *others)


def likeness(left: Column | str, right: Column | str, threshold: float = 0.0) -> Column:
    """Apply :func:`pruned_jaccard` to two fingerprint columns, treating null as an empty fingerprint."""

    @F.arrow_udf("double")
    def jaccard_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(
            left_batch.fill_null(b"").to_pylist(),
            right_batch.fill_null(b"").to_pylist(),
        )
        return pa.array(
            [pruned_jaccard(a, b, threshold) for a, b in pairs], pa.float64()
        )

    return jaccard_udf(left, right)


def pruned_jaccard(left: bytes, right: bytes, threshold: float) -> float:
    """Return the Jaccard similarity of two fingerprints, or zero if it is below ``threshold``.

    Most dissimilar pairs are rejected early by length, or because too few of their leading signatures match.
    """
    if left == right:
        return 1.0
    small, large = (
        np.frombuffer(side, ">u8").astype(np.uint64)
        for side in sorted((left, right), key=len)
    )
    if len(small) / len(large) < threshold:
        return 0.0

    def count_overlap(signatures: np.ndarray) -> int:
        return np.count_nonzero(
            large.take(large.searchsorted(signatures), mode="clip") == signatures
        )

    def jaccard(overlap: int) -> float:
        return overlap / (len(small) + len(large) - overlap)

    prefix_length = math.ceil((1 - threshold) * len(small)) + 1
    overlap, suffix = count_overlap(small[:prefix_length]), small[prefix_length:]
    if len(suffix) and jaccard(overlap + len(suffix)) >= threshold:
        overlap += count_overlap(suffix)
    return jaccard(overlap) if jaccard(overlap) >= threshold else 0.0


class SignatureExtractor:
    """Extracts signatures from batches of texts. Each word is encoded as a hash whose lowest bit flags anchors."""

    def __init__(self, rule: SpotRule) -> None:
        self._rule = rule

    def fingerprints(self, texts: pa.Array) -> list[bytes]:
        encoded = texts.cast(pa.binary()).fill_null(b"").dictionary_encode()
        data, offsets = self._mapper(encoded.dictionary).concatenated()
        words = data.view("<u8")
        bounds = offsets // SIGNATURE_BYTES
        is_anchor = (words & np.uint64(1)).astype(bool)
        anchors = np.flatnonzero(is_anchor)
        ends = np.repeat(bounds[1:], np.diff(np.searchsorted(anchors, bounds)))
        signatures, has_chain = self._chains(words, anchors, ~is_anchor, ends)
        signatures, signature_bounds = signatures[has_chain], np.searchsorted(
            anchors[has_chain], bounds
        )
        starts, ends = self._long_stretches(anchors, bounds)
        unanchored = np.split(
            self._chains(words, starts, ~is_anchor, ends)[0],
            np.searchsorted(starts, bounds[1:-1]),
        )
        fingerprints = [
            (
                _pack_signatures(
                    np.concatenate([signatures[start:end], unanchored[row]])
                )
                if start < end
                else self._without_spots(words[bounds[row] : bounds[row + 1]], text)
            )
            for row, (text, (start, end)) in enumerate(
                zip(encoded.dictionary, pairwise(signature_bounds.tolist()))
            )
        ]
        return [fingerprints[row] for row in encoded.indices.to_pylist()]

    def _long_stretches(
        self, anchors: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of every word in a long span without anchors, and the end of that span."""
        rule = self._rule
        anchor_bounds = np.searchsorted(anchors, bounds)
        starts = np.insert(anchors + 1, anchor_bounds[:-1], bounds[:-1])
        ends = np.insert(anchors, anchor_bounds[1:], bounds[1:])
        n_uncovered = ends - np.insert(
            anchors + 1 + rule.chain_length * rule.spot_distance,
            anchor_bounds[:-1],
            bounds[:-1],
        )
        n_text_words = np.repeat(np.diff(bounds), np.diff(anchor_bounds) + 1)
        is_long = (n_uncovered >= rule.stretch_words) | (
            n_uncovered > rule.stretch_share * n_text_words
        )
        starts, ends = starts[is_long], ends[is_long]
        return concat_ranges(starts, ends - starts), np.repeat(ends, ends - starts)

    def _chains(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        is_chain_word: np.ndarray,
        ends: np.ndarray | int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each start word and its chain, truncated at ``ends``, and a mask of non-empty chains."""
        chain_positions = np.append(np.flatnonzero(is_chain_word), len(words))
        base_indices = np.cumsum(is_chain_word)[starts] - 1
        signatures = words[starts]
        has_chain = np.zeros(len(starts), bool)
        for step in range(1, self._rule.chain_length + 1):
            positions = chain_positions.take(
                base_indices + step * self._rule.spot_distance, mode="clip"
            )
            signatures = signatures * _HASH_MULTIPLIER + words.take(
                positions, mode="clip"
            ) * (positions < ends)
            has_chain |= positions < ends
        return signatures, has_chain

    def _without_spots(self, words: np.ndarray, text: pa.BinaryScalar) -> bytes:
        if len(words):
            return _pack_signatures(
                self._chains(
                    words, np.arange(len(words)), np.ones(len(words), bool), len(words)
                )[0]
            )
        return text.as_py() and xxh64_digest(text.as_py())

    @cached_property
    def _mapper(self) -> SegmentMapper:
        anchors = self._rule.anchors

        def hash_word(word: str) -> bytes:
            return (xxh64_intdigest(word.encode()) & ~1 | (word in anchors)).to_bytes(
                SIGNATURE_BYTES, "little"
            )

        def hash_segments(segments: list[str]) -> list[bytes]:
            return [
                b"".join(map(hash_word, _WORD_PATTERN.findall(segment.lower())))
                for segment in segments
            ]

        return SegmentMapper(build_word_split_table(), hash_segments)


def _pack_signatures(signatures: np.ndarray) -> bytes:
    ordered = np.sort(signatures)
    is_first = np.ones(len(ordered), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    return ordered[is_first].astype(">u8").tobytes()
