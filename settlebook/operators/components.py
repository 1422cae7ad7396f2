"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
node selects the lowest-hashing node among itself and its neighbours as its leader. Edges are then
contracted onto those leaders, repeating until none remain. The graph shrinks by a constant factor
per iteration, so even a chain of millions of edges takes at most a few dozen iterations. The first
iterations order by node ID instead of hash, so stars centred on their smallest node contract immediately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.operators.frames import prepare_skew_join_lookup
from settlebook.scratch import materialize

_STEPS_IN_NODE_ORDER = 2


def build_star_edges(
    memberships_df: DataFrame, node_col: str, link_col: str
) -> DataFrame:
    """Connect nodes that share a `link_col` value, using n - 1 edges per value instead of all pairs.

    Each edge runs from the group's smallest node `a` to another node `b`; `links` counts the
    membership rows that produced it. `memberships_df` is scanned twice and must not contain nulls.
    """
    hubs_df = (
        memberships_df.groupBy(link_col)
        .agg(F.min(node_col).alias("a"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    edges_df = memberships_df.select(link_col, F.col(node_col).alias("b")).join(
        prepare_skew_join_lookup(hubs_df), link_col
    )
    return materialize(
        edges_df.filter(F.col("a") != F.col("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("links"))
    )


def connected_components(edges_df: DataFrame, node_col: str) -> DataFrame:
    """Return each endpoint of the edges (`a`, `b`) as `node_col`, labelled with a representative node as `component`."""
    edges_df = edges_df.select("a", "b")
    leader_mappings = []
    while not edges_df.isEmpty():
        leaders_df = materialize(_choose_leaders(edges_df, step=len(leader_mappings)))
        edges_df = materialize(_contract_edges(edges_df, leaders_df))
        leader_mappings.append(leaders_df)

    labels_df = (
        leader_mappings.pop() if leader_mappings else edges_df.toDF("node", "leader")
    )
    for leaders_df in reversed(leader_mappings):
        joined_df = leaders_df.join(labels_df.toDF("leader", "final"), "leader", "left")
        labels_df = joined_df.select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    return materialize(labels_df.toDF(node_col, "component"))


def _choose_leaders(edges_df: DataFrame, step: int) -> DataFrame:
    def build_sort_key(endpoint_col: str) -> Column:
        node_hash = (
            F.lit(0)
            if step < _STEPS_IN_NODE_ORDER
            else F.xxhash64(F.lit(step), endpoint_col)
        )
        return F.struct(node_hash.alias("hash"), F.col(endpoint_col).alias("node"))

    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_sort_key("a"), build_sort_key("b")).alias("best"),
    )
    return candidates_df.groupBy("node").agg(F.min("best")["node"].alias("leader"))


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    joined_df = edges_df.join(leaders_df.toDF("a", "leader_a"), "a").join(
        leaders_df.toDF("b", "leader_b"), "b"
    )
    endpoints = F.col("leader_a"), F.col("leader_b")
    return (
        joined_df.filter(endpoints[0] != endpoints[1])
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .distinct()
    )
