"""Streaming Viterbi segmentation of text into vocabulary pieces.

Characters are consumed one at a time. A sliding *window* holds the active trie prefix matches, so it is bounded by
the maximum piece length. Each entry points to the best path up to its start position. Once all of these paths
converge on one boundary, the segmentation before it is final: its pieces are emitted and their state is freed.

A unigram model scores a path by the sum of its pieces' log probabilities. BPE scores are merge ranks, which cannot
be meaningfully summed. Instead, the BPE segmentation is the unique path on which re-encoding any two adjacent pieces
reproduces the same two pieces. For BPE, a step scores zero if this holds and is invalid otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

# SentencePiece scores an out-of-vocabulary character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

_NEG_INF = float("-inf")
_MAX_CACHED_PAIRS = 250_000
# Sentinel key under which a terminal trie node stores its piece.
_COMPLETE = ""


class _Step:
    """The last piece of the best path to the boundary ``end``, with a backpointer."""

    __slots__ = ("end", "piece", "previous", "score")

    def __init__(
        self, piece: str, end: int, score: float, previous: _Step | None
    ) -> None:
        self.piece = piece
        self.end = end
        self.score = score
        self.previous = previous


class StreamingViterbi:
    """Segment text using per-piece ``scores``. Characters not covered by any piece are emitted individually."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool) -> None:
        self._scores = dict(scores)
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._longest = max(map(len, scores), default=1)
        self._best_step = self._merge_step if is_bpe else self._likeliest_step
        self._stable_pairs: dict[tuple[str, str], bool] = {}
        self._trie: dict = {}
        for piece in scores:
            node = self._trie
            for char in piece:
                node = node.setdefault(char, {})
            node[_COMPLETE] = piece

    def segment(self, chars: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path, checking for convergence each time the window advances by its length."""
        trie, best_step = self._trie, self._best_step
        path, window, next_check = _Step("", 0, 0.0, None), [], self._longest
        for end, char in enumerate(chars, start=1):
            window.append((trie, path))
            window = [(node[char], start) for node, start in window if char in node]
            path = best_step(window, path, char, end)
            if end == next_check:
                boundary = _find_common_ancestor(
                    {path, *(start for _, start in window)}
                )
                yield from _commit(boundary)
                # Back off while the paths have not converged, to keep the running time linear.
                next_check = end + max(self._longest, end - boundary.end)
        yield from _commit(path)

    def _likeliest_step(
        self, window: list[tuple[dict, _Step]], path: _Step, char: str, end: int
    ) -> _Step:
        """Return the highest-scoring unigram step, breaking ties by the longest last piece."""
        candidates = [
            (start.score + self._scores[node[_COMPLETE]], node[_COMPLETE], start)
            for node, start in window
            if _COMPLETE in node
        ]
        if char not in self._scores:
            candidates.append((path.score + self._unknown_score, char, path))
        score, piece, previous = max(candidates, key=lambda candidate: candidate[0])
        return _Step(piece, end, score, previous)

    def _merge_step(
        self, window: list[tuple[dict, _Step]], path: _Step, char: str, end: int
    ) -> _Step:
        for node, start in window:
            if _COMPLETE in node:
                pair = (start.piece, node[_COMPLETE])
                is_stable = self._stable_pairs.get(pair)
                if is_stable or is_stable is None and self._learn_stability(pair):
                    return _Step(pair[1], end, 0.0, start)
        return _Step(char, end, 0.0, path)

    def _learn_stability(self, pair: tuple[str, str]) -> bool:
        """Compute and cache whether BPE re-encoding (best-ranked, then leftmost merge first) reproduces ``pair``."""
        symbols = list("".join(pair))
        while ranks := [
            self._scores.get(left + right, _NEG_INF)
            for left, right in pairwise(symbols)
        ]:
            if (best_rank := max(ranks)) == _NEG_INF:
                break
            merge_index = ranks.index(best_rank)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        if len(self._stable_pairs) >= _MAX_CACHED_PAIRS:
            self._stable_pairs.clear()
        self._stable_pairs[pair] = symbols == [piece for piece in pair if piece]
        return self._stable_pairs[pair]


def _find_common_ancestor(paths: set[_Step]) -> _Step:
    """Return the most recent step shared by all paths."""
    while len(paths) > 1:
        latest = max(paths, key=lambda step: step.end)
        paths.remove(latest)
        paths.add(latest.previous)
    return paths.pop()


def _commit(boundary: _Step) -> list[str]:
    """Return the pieces since the last commit and clear the backpointer so their steps can be garbage collected."""
    pieces, step = [], boundary
    while step.previous is not None:
        pieces.append(step.piece)
        step = step.previous
    boundary.previous = None
    return pieces[::-1]
