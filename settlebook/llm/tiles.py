"""Tiled pairwise comparison of arbitrarily large groups with bounded task size.

Each group is split into blocks, and each pair of blocks forms a tile. A task compares a tile's rows in
memory and returns a spanning forest of the matches. A group of a million duplicates therefore produces
about a million edges instead of all pairs, with the same connected components.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.operators.components import connected_components
from settlebook.operators.frames import prepare_skew_join_lookup
from settlebook.scratch import materialize

TILE_COLUMNS = ("low_block", "high_block")


def replicate_to_tiles(
    members: DataFrame,
    group_cols: Sequence[str],
    block_fraction: Column,
    settled: Column | None = None,
) -> DataFrame:
    """Hash each member by `id` to a block and replicate it to that block's tiles, adding `block` and `TILE_COLUMNS`.

    `block_fraction` is the fraction of a block that a member occupies. Every pair in a group shares a tile,
    and pairs from different blocks share exactly one. `settled` members need not be compared with each
    other, so the cost is only linear in their count. Single-member groups produce no tiles.
    """
    members = members.withColumns(
        {
            "_load": block_fraction,
            "_settled": F.lit(False) if settled is None else settled,
        }
    )
    is_settled = F.col("_settled")
    n_open_blocks = F.col("_open_blocks")

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, F.col("_load")).otherwise(0))),
            F.count_if(condition),
        ).cast("int")

    group_sizes = members.groupBy(*group_cols).agg(
        count_blocks(~is_settled).alias("_open_blocks"),
        count_blocks(is_settled).alias("_settled_blocks"),
        F.count("*").alias("_members"),
    )
    group_sizes = prepare_skew_join_lookup(
        group_sizes.filter((F.col("_members") > 1) & (n_open_blocks > 0))
    )
    member_hash = F.xxhash64("id", *group_cols)
    block = F.when(
        is_settled, n_open_blocks + F.pmod(member_hash, "_settled_blocks")
    ).otherwise(F.pmod(member_hash, n_open_blocks))
    n_replicas = F.when(is_settled, n_open_blocks).otherwise(
        n_open_blocks + F.col("_settled_blocks")
    )
    replicated = (
        members.join(group_sizes, list(group_cols))
        .withColumn("block", block.cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "_other"),
                "high_block": F.greatest("block", "_other"),
            }
        )
    )
    return replicated.drop(
        "_load", "_settled", "_open_blocks", "_settled_blocks", "_members", "_other"
    )


def merge_trees(roots: np.ndarray, rows: Sequence[int]) -> None:
    """Merge the union-find trees containing `rows` in place. `roots` maps each row to the first row of its tree."""
    is_merged_root = np.zeros(len(roots), bool)
    is_merged_root[roots[rows]] = True
    roots[is_merged_root[roots]] = is_merged_root.argmax()


def min_id_components(edges: DataFrame) -> DataFrame:
    """Return each vertex of `edges` (`a`, `b`) as `id`, with its connected component's minimum id as `component_id`."""
    labels = connected_components(edges.filter(F.col("a") != F.col("b")), "id")
    min_ids = labels.groupBy("component").agg(F.min("id").alias("component_id"))
    return materialize(
        labels.join(prepare_skew_join_lookup(min_ids), "component").select(
            "id", "component_id"
        )
    )
