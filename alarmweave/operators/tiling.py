"""Many-to-many joins that use salting to handle skewed join keys.

Join output grows quadratically with the row count of a key, so a hot key can overload a task long before its
input is large enough for adaptive query execution to detect skew. These joins find hot keys up front with a
pre-aggregated count. Each hot key is salted into as many blocks as it needs, and each pair of blocks is joined
as a separate tile. Rows with other keys are not replicated.

The count costs an extra evaluation of the inputs. It is skipped when ``max_crowd``, the caller's upper bound on
rows per key on either side, fits in one block. Both joins alias the two sides as ``a`` and ``b``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmweave.scratch import materialize_with_count

BLOCK_ROWS = 2048


def tiled_self_join(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    block_rows: int = BLOCK_ROWS,
    max_crowd: float = math.inf,
) -> DataFrame:
    """Self-join on ``keys``, returning each pair once, with the smaller ``id_col`` value on side ``a``."""
    is_ordered = F.col(f"a.{id_col}") < F.col(f"b.{id_col}")
    tiled_df = (
        _assign_hot_key_tiles(df, keys, id_col, block_rows)
        if max_crowd > block_rows
        else None
    )
    if tiled_df is None:
        return _sort_merge_join(df, df, keys).filter(is_ordered)
    # Both sides use the same columns, so Spark shuffles the tiles once and reuses the exchange.
    sides_match = F.col("a._side") + F.col("b._side") == 0
    return _sort_merge_join(tiled_df, tiled_df, [*keys, "_tile"]).filter(
        sides_match & is_ordered
    )


def assign_self_join_tiles(
    df: DataFrame, keys: Sequence[str], id_col: str, block_rows: int
) -> DataFrame:
    """Add ``_tile`` and ``_side`` so that each pair of rows with equal ``keys`` is matched in exactly one tile.

    A tile holds at most about two blocks. In a single-block tile, ``_side`` is 0 and all rows pair with each other.
    Otherwise, rows with a negative ``_side`` pair with rows with a positive one.
    """
    tiled_df = _assign_hot_key_tiles(df, keys, id_col, block_rows)
    return (
        df.withColumns({"_tile": F.lit(0), "_side": F.lit(0)})
        if tiled_df is None
        else tiled_df
    )


def _assign_hot_key_tiles(
    df: DataFrame, keys: Sequence[str], id_col: str, block_rows: int
) -> DataFrame | None:
    n_blocks = F.col("_blocks")
    own_block = F.col("_own")
    other_block = F.col("_other")
    block_counts = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    hot_keys, n_hot_keys = materialize_with_count(block_counts.filter(n_blocks > 1))
    if not n_hot_keys:
        return None
    return (
        _with_block_counts(df, hot_keys, keys)
        .select(
            "*",
            _block_salt([id_col], n_blocks).alias("_own"),
            _explode_block_ids(n_blocks).alias("_other"),
        )
        .withColumns(
            {
                "_tile": F.least(own_block, other_block) * n_blocks
                + F.greatest(own_block, other_block),
                "_side": own_block - other_block,
            }
        )
        .select(*df.columns, "_tile", "_side")
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    block_rows: int = BLOCK_ROWS,
    max_crowd: float = math.inf,
) -> DataFrame:
    """Inner join ``left`` (as ``a``) and ``right`` (as ``b``) on ``keys``, salting hot keys."""
    return _sort_merge_join(
        *assign_join_tiles(left, right, keys, block_rows, max_crowd)
    )


def assign_join_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    block_rows: int,
    max_crowd: float = math.inf,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides, salted if needed, and the join keys that identify a tile.

    Each pair of left and right rows with equal ``keys`` shares exactly one tile.
    """
    is_left = F.col("_is_left")
    left_blocks = F.col("_left_blocks")
    right_blocks = F.col("_right_blocks")
    n_hot_keys = 0
    if max_crowd > block_rows:
        all_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
            right.select(*keys, F.lit(False))
        )
        block_counts = all_keys.groupBy(*keys).agg(
            F.ceil(F.count_if(is_left) / block_rows).alias("_left_blocks"),
            F.ceil(F.count_if(~is_left) / block_rows).alias("_right_blocks"),
        )
        hot_keys, n_hot_keys = materialize_with_count(
            block_counts.filter(left_blocks * right_blocks > 1)
        )
    if not n_hot_keys:
        return left, right, list(keys)

    def replicate_to_tiles(
        df: DataFrame, other_blocks: Column, tile_id: Column
    ) -> DataFrame:
        replicated_df = _with_block_counts(df, hot_keys, keys).withColumn(
            "_other", _explode_block_ids(other_blocks)
        )
        return replicated_df.select(*df.columns, tile_id.alias("_tile"))

    left_tile = _block_salt(left.columns, left_blocks) * right_blocks + F.col("_other")
    right_tile = F.col("_other") * right_blocks + _block_salt(
        right.columns, right_blocks
    )
    return (
        replicate_to_tiles(left, right_blocks, left_tile),
        replicate_to_tiles(right, left_blocks, right_tile),
        [*keys, "_tile"],
    )


def _with_block_counts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return df.join(hot_keys, list(keys), "left").fillna(
        1, [name for name in hot_keys.columns if name not in keys]
    )


def _block_salt(columns: Sequence[str], n_blocks: Column) -> Column:
    """Return a deterministic hash-based salt, so a retried task assigns each row to the same block."""
    return F.pmod(F.xxhash64(*columns), n_blocks)


def _explode_block_ids(n_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_blocks - 1))


def _sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Spark's size estimates ignore explode; without the hint it could broadcast a very large side.
    return left.alias("a").hint("merge").join(right.alias("b"), list(keys))
