"""Tests that SpotSigs fingerprints and clusters match a brute-force pairwise comparison of signature sets."""

from __future__ import annotations

import re
from itertools import combinations, groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from alarmweave.llm.queries import spot_signature_duplicates
from alarmweave.llm.spotsig_matcher import spot_signature_classes
from alarmweave.llm.spotsigs import (
    SIGNATURE_BYTES,
    SpotRule,
    SpotSigs,
    SignatureExtractor,
    pruned_jaccard,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_edge_case_texts,
    generate_text,
    min_reachable_ids,
)


def reference_spot_signatures(text: str | None, rule: SpotRule = SpotRule()) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    signatures = set()
    for pos, word in enumerate(words):
        if word in rule.anchors:
            content_words = [
                token
                for token in words[pos + 1 : pos + 60]
                if token not in rule.anchors
            ]
            if chain := content_words[rule.spot_distance - 1 :: rule.spot_distance][
                : rule.chain_length
            ]:
                signatures.add((word, *chain))

    def build_shingles(run: list[str]) -> set:
        return {
            tuple(run[i : i + 60 : rule.spot_distance][: 1 + rule.chain_length])
            for i in range(len(run))
        }

    if not signatures:
        return build_shingles(words) or ({text} if text else set())
    for run_index, (is_anchor, group) in enumerate(
        groupby(words, rule.anchors.__contains__)
    ):
        run = list(group)
        n_uncovered = len(run) - (
            rule.spot_distance * rule.chain_length if run_index else 0
        )
        if not is_anchor and (
            n_uncovered >= rule.stretch_words
            or n_uncovered > rule.stretch_share * len(words)
        ):
            signatures |= build_shingles(run)
    return signatures


def jaccard(a: set, b: set) -> float:
    intersection_size = len(a & b)
    return 1.0 if a == b else intersection_size / (len(a) + len(b) - intersection_size)


def generate_near_duplicates(rng: Random, count: int) -> list[str]:
    originals = [generate_text(rng, n_words) for n_words in (30, 100, 100, 250)]
    truncated = (
        text[: rng.randint(len(text) * 3 // 4, len(text))]
        for text in rng.choices(originals, k=count)
    )
    return [
        replace_random_words(rng, text, rng.choice([0, 1, 3, 8])) for text in truncated
    ]


@pytest.mark.parametrize(
    "rule", [SpotRule(), SpotRule(spot_distance=2, chain_length=3)]
)
@pytest.mark.parametrize("floor", [0, 0.5, 0.8])
def test_similarity_matches_jaccard_of_reference_signatures(rule, floor):
    texts = [
        *generate_near_duplicates(Random(12), 40),
        None,
        "",
        "!?",
        "?!",
        "no anchor here",
        "no anchor",
        "the",
        "the end",
        "x the",
    ]
    fingerprints = SignatureExtractor(rule).fingerprints(pa.array(texts))
    signature_sets = [reference_spot_signatures(text, rule) for text in texts]
    assert [
        len(fingerprint) // SIGNATURE_BYTES for fingerprint in fingerprints
    ] == list(map(len, signature_sets))
    for (a, set_a), (b, set_b) in combinations(zip(fingerprints, signature_sets), 2):
        exact = jaccard(set_a, set_b)
        assert pruned_jaccard(a, b, floor) == (exact if exact >= floor else 0)


@pytest.mark.parametrize("n_words", [12, 500])
def test_anchored_footer_does_not_dominate_text_without_anchors(n_words):
    # Synthetic words simulate text in a language that has none of the anchor words.
    body, other_body = (
        " ".join(f"{stem}{i}" for i in range(n_words)) for stem in ("sana", "kata")
    )
    footer = "\nThe end of the page."
    without_footer, with_footer, unrelated = SignatureExtractor(
        SpotRule()
    ).fingerprints(pa.array([body, body + footer, other_body + footer]))
    assert pruned_jaccard(with_footer, unrelated, 0) == 3 / (2 * n_words + 3)
    assert pruned_jaccard(with_footer, without_footer, 0) == n_words / (n_words + 3)


@pytest.mark.parametrize(
    "rule", [SpotRule(), SpotRule(spot_distance=2, chain_length=3)]
)
def test_shingles_long_unanchored_runs_at_any_position_within_document_boundaries(rule):
    context = generate_text(Random(14), 300)
    runs = [
        " ".join(f"w{i}" for i in range(n_words))
        for n_words in (20, 31, 32, 33, 34, 37, 38, 90)
    ]
    texts = [
        text
        for run in runs
        for text in (
            f"{context} a {run}",
            "",
            f"{run} a {context}",
            f"a {run} a {context}",
        )
    ]
    extractor = SignatureExtractor(rule)
    fingerprints = extractor.fingerprints(pa.array(texts))
    assert [len(fingerprint) // SIGNATURE_BYTES for fingerprint in fingerprints] == [
        len(reference_spot_signatures(text, rule)) for text in texts
    ]
    assert fingerprints == [
        extractor.fingerprints(pa.array([text]))[0] for text in texts
    ]


def test_ignores_navigation_menus_case_and_punctuation(spark):
    rows = [
        (
            1,
            "The cat sat in a warm room",
            "Home | Login\nTHE cat, sat in a warm room! Imprint",
        ),
        (2, None, ""),
    ]
    spotsigs = SpotSigs(spark)
    compared = documents(spark, rows, "doc_id bigint, text string, page string").select(
        "doc_id",
        spotsigs.compare("text", "page", F.lit("the cat sat")).alias("all"),
        spotsigs.fingerprint("page").alias("own"),
    )
    actual = compared.select(
        "doc_id", "all.likeness", F.col("all.fingerprint")[0] == F.col("own")
    )
    assert_rows_equal(
        actual, [(1, [1.0, 1.0, 1 / 3], True), (2, [1.0, 1.0, 0.0], True)]
    )


def test_clusters_match_brute_force_on_near_duplicates_and_edge_cases(
    spark, folder_with
):
    rng = Random(13)
    rows = [
        *enumerate(generate_near_duplicates(rng, 150)),
        *generate_edge_case_texts(rng),
    ]
    ids = [doc_id for doc_id, _ in rows]
    signature_sets = [reference_spot_signatures(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if jaccard(signature_sets[a], signature_sets[b]) >= 0.8
    ]
    cluster_ids = min_reachable_ids(ids, edges)
    assert 15 < len(set(cluster_ids)) < 100
    assert_rows_equal(
        spot_signature_duplicates(spark, folder_with(documents=documents(spark, rows))),
        zip(ids, cluster_ids),
    )


def test_empty_input_returns_no_clusters(spark):
    assert spot_signature_classes(documents(spark, [])).isEmpty()
