"""Near-duplicate detection with SimHash (Charikar, 2002), using exact search over Gray-order indexes.

Fingerprints are deduplicated first, so any number of copies costs one index entry. The index is sharded:
fingerprints within Hamming distance ``d`` match on at least one of ``d + 1`` disjoint bit fields, so each is assigned
to one shard per field. Fields are just wide enough to reach the target shard size, and shards that are still too
large are split into tiles. Each task indexes and searches a tile, then emits a spanning forest of the matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from alarmweave.llm.components import UnionFind, label_components
from alarmweave.llm.gray_index import GrayIndex
from alarmweave.llm.rows import wrap_with_key, unwrap_documents
from alarmweave.llm.runtime import workspace
from alarmweave.operators.frames import top_n_per_group
from alarmweave.operators.hot_keys import join_summary_with_salting
from alarmweave.operators.tiling import assign_self_join_tiles
from alarmweave.scratch import materialize, materialize_with_count

_SHINGLE_BATCH_SIZE = 65_535


@dataclass(frozen=True)
class SimHashRule:
    """SimHash settings: ``shingle_words`` words per shingle, and matches within Hamming distance ``max_distance``.

    ``shard_size`` is the target number of fingerprints per index. It does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    shard_size: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "shingle_words must be positive, and max_distance between 0 and 63"
            )


def simhash(text: Column | str, rule: SimHashRule = SimHashRule()) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a long.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates. Words are split on
    ASCII whitespace and only A-Z is lowercased. A text shorter than one shingle is treated as a single shingle, and a
    text that is null or has no words hashes to zero.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        values = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            np.frombuffer(
                b"".join(_compute_fingerprint(value, rule) for value in values), "<i8"
            )
        )

    return simhash_udf(text)


def simhash_components(docs: DataFrame, rule: SimHashRule = SimHashRule()) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts without words have fingerprint zero and are matched like any other. Rows with a duplicate or null id are
    matched on their own text; ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input produces empty output.
    """
    with workspace(docs.sparkSession) as persist_result:
        clustered = _with_representatives(docs, rule)
        return persist_result(
            clustered.select(
                "key.doc_id",
                "fingerprint",
                F.col("leader.doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Keep exactly one unchanged row per component of :func:`simhash_components`, choosing the smallest id.

    Null ids sort last. Ties are broken by a hash of the text, then by the other columns.
    """
    with workspace(docs.sparkSession) as persist_result:
        representatives = persist_result(
            _with_representatives(docs, rule)
            .filter(F.col("key") == F.col("leader"))
            .select("key")
        )
    # Duplicate rows share a key. They are pruned before the shuffle, which the join then reuses.
    keyed = wrap_with_key(docs)
    deduped = top_n_per_group(
        keyed,
        ["key"],
        [F.struct(*keyed.drop("key", "text").columns).cast("string")],
        1,
        "copy",
    )
    return unwrap_documents(deduped.join(representatives, "key", "left_semi"), docs)


def fingerprint_links(
    fingerprints: DataFrame, count: int, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return edges (``left``, ``right``) spanning the components of ``count`` distinct ``fingerprint`` values."""
    n_fields = rule.max_distance + 1
    stride = 64 // n_fields
    field_bits = min(stride, math.ceil(math.log2(max(1, count / rule.shard_size))))
    fields = [
        F.shiftrightunsigned("fingerprint", field * stride).bitwiseAND(
            (1 << field_bits) - 1
        )
        for field in range(n_fields if field_bits else 1)
    ]
    sharded = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*fields)).alias("field", "shard")
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, rule.max_distance)

    tiles = assign_self_join_tiles(
        sharded, ["field", "shard"], "fingerprint", block_rows=16 * rule.shard_size
    )
    return tiles.groupBy("field", "shard", "_tile").applyInArrow(
        search, "left long, right long"
    )


def _with_representatives(docs: DataFrame, rule: SimHashRule) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the key of the first row in its component."""
    hashed = materialize(
        wrap_with_key(docs).select("key", simhash("text", rule).alias("fingerprint"))
    )
    min_label = F.min(
        F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    ).alias("label")
    distinct, count = materialize_with_count(
        hashed.groupBy("fingerprint").agg(min_label, F.count("*").alias("n_rows"))
    )
    # XXH64 of a single long is bijective, so it scrambles the fingerprint order without collisions.
    edges = fingerprint_links(distinct, count, rule).select(
        F.xxhash64("left"), F.xxhash64("right")
    )
    nodes = distinct.withColumn("node", F.xxhash64("fingerprint"))
    labelled = materialize(label_components(nodes, edges.toDF("node", "other")))
    joined = join_summary_with_salting(hashed, labelled, "fingerprint", spread=["key"])
    return joined.select("key", "fingerprint", F.col("label.key").alias("leader"))


def _search_tile(tile: pa.Table, max_distance: int) -> pa.Table:
    fingerprints = tile["fingerprint"].to_numpy()
    sides = tile["_side"].to_numpy()
    codes = fingerprints.view(np.uint64)
    index_rows = np.flatnonzero(sides <= 0)
    query_rows = np.flatnonzero(sides >= 0)
    index = GrayIndex(codes[index_rows])
    forest = UnionFind(len(codes))
    for queries, matches in (
        index.search(codes[query_rows], max_distance)
        if sides.any()
        else index.close_pairs(max_distance)
    ):
        forest.link(query_rows[queries], index_rows[matches])
    is_non_root = forest.roots != np.arange(len(codes))
    return pa.table(
        {
            "left": fingerprints[is_non_root],
            "right": fingerprints[forest.roots[is_non_root]],
        }
    )


def _compute_fingerprint(text: bytes, rule: SimHashRule) -> bytes:
    # bytes.lower() and bytes.split() only handle ASCII.
    words = text.lower().split()
    shingle_size = max(1, min(rule.shingle_words, len(words)))
    n_shingles = len(words) - shingle_size + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(rule.seed)), "<u8", n_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
