"""Pack documents into training sequences using hierarchical best-fit bin packing.

Document pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing.
Nearly full bins are finalized as sequences immediately. Underfull bins from several groups are promoted to the next
level of a merge tree and repacked as items, until the root packs the remainder. Packing uses only ids and lengths.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmweave.llm.rows import passthrough_aliases
from alarmweave.llm.tokens import ID_BYTES, token_ids
from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: a sequence holds ``capacity`` tokens and is nearly full with at most ``slack`` unused.

    Each task packs about ``group_items`` items, and ``fan_in`` groups are merged at each level of the tree.
    """

    capacity: int = 1024
    slack: int = 1
    group_items: int = 32_768
    fan_in: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_items:
            raise ValueError(
                "capacity must be positive, and fan_in between 2 and group_items"
            )


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32 values). Only a document's
    first piece may be shorter than ``capacity``. Null or empty text yields only ``end_id``. Each row is a separate
    document, including duplicate rows and rows with a null id. Other columns are ignored.
    """
    encoded = token_ids(docs.sparkSession, "text", tokenizer_path)
    tokenized = docs.select(
        "doc_id",
        F.concat(encoded, F.lit(end_id.to_bytes(ID_BYTES, "little"))).alias("ids"),
    )
    n_ids = F.col("n_ids")
    n_full = F.col("n_full")
    piece = F.col("piece")
    with_token_counts = with_non_inlined_columns(
        tokenized, n_ids=(F.length("ids") / ID_BYTES).cast("int")
    )
    end = n_ids - (n_full - piece) * capacity
    start = F.greatest(end - capacity, F.lit(0))
    return (
        with_token_counts.withColumn("n_full", ((n_ids - 1) / capacity).cast("int"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), n_full)))
        .select(
            "doc_id",
            "piece",
            start.cast("long").alias("start"),
            (end - start).cast("long").alias("length"),
            F.substring("ids", start * ID_BYTES + 1, (end - start) * ID_BYTES).alias(
                "ids"
            ),
        )
    )


def pack(pieces: DataFrame, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, leaving no gaps between pieces.

    Existing columns with these two names are replaced; all others pass through. Duplicate rows are packed
    separately, and ties in length are broken by storage order. Rows whose length is null, negative or above the
    capacity get null in both columns. Empty input yields empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    aliases = passthrough_aliases(pieces)
    length = F.col(aliases[pieces.columns.index("length")]).cast("long")
    needs_packing = F.coalesce(length.between(0, config.capacity - 1), F.lit(False))
    with_item_ids = pieces.toDF(*aliases).withColumn(
        "item", F.monotonically_increasing_id()
    )
    materialized, metrics = materialize_with_metrics(
        with_item_ids, n_items=F.count_if(needs_packing)
    )
    n_groups = max(1, math.ceil(metrics["n_items"] / config.group_items))

    packable = materialized.filter(needs_packing)
    items = packable.select(
        F.pmod(F.xxhash64("item"), F.lit(n_groups)).alias("group"),
        "item",
        length.alias("size"),
    )
    packed = packable.join(_place(items, n_groups, config), "item").select(
        *aliases, "bin", "offset"
    )
    is_full = length == config.capacity
    full_or_invalid = materialized.filter(~needs_packing).select(
        *aliases, F.when(is_full, F.col("item")), F.when(is_full, 0)
    )
    return packed.union(full_or_invalid).toDF(*pieces.columns, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _place(items: DataFrame, n_groups: int, config: PackingConfig) -> DataFrame:
    """Recursively assign each ``item`` its final ``bin`` and ``offset``. A bin's id is the id of its first item."""

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group, config)

    schema = "group long, item long, bin long, offset long, residual long"
    assignments = materialize(items.groupBy("group").applyInArrow(pack_group, schema))
    if n_groups == 1:
        return assignments.select("item", "bin", "offset")
    residuals = assignments.filter(F.col("residual").isNotNull()).select(
        F.floor(F.col("group") / config.fan_in).alias("group"),
        "item",
        F.col("residual").alias("size"),
    )
    bin_mapping = _place(residuals, math.ceil(n_groups / config.fan_in), config).toDF(
        "bin", "merged_bin", "shift"
    )
    return assignments.join(bin_mapping, "bin", "left").select(
        "item",
        F.coalesce("merged_bin", "bin").alias("bin"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def _pack_group(group: pa.Table, config: PackingConfig) -> pa.Table:
    """Pack one group. For each bin promoted to the next level, store its load in its first item's ``residual``."""
    group = group.sort_by([("size", "descending"), ("item", "ascending")])
    sizes = group["size"].to_numpy()
    bin_ids, offsets = best_fit(sizes.tolist(), config.capacity)
    loads = np.bincount(bin_ids, sizes, len(sizes)).astype(np.int64)
    unique_bins = np.unique(bin_ids)
    underfull = unique_bins[loads[unique_bins] < config.capacity - config.slack]
    # Best fit leaves at most one bin half empty, and two bins over half full can never merge. Promote only the
    # least-loaded bins and finalize the rest, so the parent group stays within the same size bound.
    is_promoted = np.zeros(len(sizes), bool)
    is_promoted[
        underfull[
            np.argsort(loads[underfull], kind="stable")[
                : config.group_items // config.fan_in
            ]
        ]
    ] = True
    return pa.table(
        {
            "group": group["group"],
            "item": group["item"],
            "bin": group["item"].take(bin_ids),
            "offset": offsets,
            "residual": pa.array(loads, mask=~is_promoted),
        }
    )


def best_fit(sizes: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item to the fullest bin it fits. Return its bin id (the bin's first item index) and its offset."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    bin_ids, offsets = [], []
    for item, size in enumerate(sizes):
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)
