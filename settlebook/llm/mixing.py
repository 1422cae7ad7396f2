"""Weighted source mixing using hierarchical token budgets.

Documents are grouped into a hierarchy such as domain, language, source. The token budget is allocated
top-down in proportion to sibling weights. Each node is capped at the capacity of its leaves, and any
excess is redistributed to its siblings. A shortfall propagates to the parent only when all siblings
are at capacity. Each leaf then samples its documents in epochs, each in a seeded order, until it
reaches its quota. Texts are never shuffled, and no window partition holds all of a leaf's documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from math import isfinite
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlebook.llm.frames import with_struct_fields
from settlebook.operators.frames import unique_column_name
from settlebook.operators.groups import WindowGroups, apply_per_group
from settlebook.scratch import materialize

WILDCARD = "*"

_SAMPLING_HASH_BITS = 62


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    `weights` maps node paths, such as `("web",)` or `("web", "en")`, to weights relative to their siblings.
    `WILDCARD` in a path matches any value, and the path with the fewest wildcards takes precedence. The
    default weight is 1, and 0 excludes a branch. The budget is `tokens` if set, otherwise the fraction
    `share` of all tokens in the corpus. Each document is sampled at most `max_epochs` times.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        amounts = [*self.weights.values(), self.tokens or 0, self.share]
        if self.max_epochs < 1 or not all(
            isfinite(amount) and amount >= 0 for amount in amounts
        ):
            raise ValueError(
                "weights and budgets must be finite and not negative, and max_epochs at least 1"
            )

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node at `depth` along `path`."""
        weight = F.lit(1.0)
        for pattern in sorted(
            (p for p in self.weights if len(p) == depth),
            key=lambda p: -p.count(WILDCARD),
        ):
            conditions = [
                path[i] == value for i, value in enumerate(pattern) if value != WILDCARD
            ]
            weight = F.when(
                reduce(and_, conditions, F.lit(True)), float(self.weights[pattern])
            ).otherwise(weight)
        return weight


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace. Used as the default token count."""
    return F.regexp_count(F.col(text_col), F.lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Column | str],
    config: MixtureConfig,
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per sampled occurrence of a document, with its `n_tokens` and zero-based `epoch`.

    `levels` lists the hierarchy columns from the top down; null is treated as a regular value.
    `token_count` gives a document's size and defaults to its word count. The document that crosses a leaf's
    quota is included if at least half of it fits, so each leaf is within half a document of its quota.

    Documents with no tokens, such as null or empty texts, are never sampled. Rows with the same id and
    text all count towards the quota and are included or excluded together. If the budget exceeds capacity,
    everything is sampled `max_epochs` times. Empty input produces empty output. Other columns are
    preserved unless an output column has the same name.
    """
    path = F.array(
        *[
            (F.col(level) if isinstance(level, str) else level).cast("string")
            for level in levels
        ]
    )
    token_count = (word_count() if token_count is None else token_count).cast("long")
    doc_hash = F.xxhash64("doc_id", "text")
    doc_tokens = materialize(
        docs.select(
            path.alias("path"), doc_hash.alias("ticket"), token_count.alias("tokens")
        )
    )
    doc_tokens = doc_tokens.filter(F.col("tokens") > 0)
    leaf_totals = doc_tokens.groupBy("path").agg(
        F.sum("tokens").alias("supply"), F.count("*").alias("documents")
    )
    plans = _plan_epochs(
        doc_tokens, compute_leaf_quotas(leaf_totals, len(levels), config), config.seed
    )

    plan_col = unique_column_name(docs, "plan")
    plan = F.col(plan_col)
    epochs = plan["full_epochs"] + (
        _sampling_hash(config.seed, plan["full_epochs"], doc_hash) < plan["cutoff"]
    ).cast("int")
    sampled = docs.join(
        plans.select(F.struct("*").alias(plan_col)), path == plan["path"]
    ).filter(epochs > 0)
    with_counts = with_struct_fields(
        sampled, F.struct(token_count.alias("n_tokens"), epochs.alias("epoch"))
    ).filter(F.col("n_tokens") > 0)
    return with_counts.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("epoch") - 1))
    ).drop(plan_col)


def compute_leaf_quotas(
    leaves: DataFrame, depth: int, config: MixtureConfig
) -> DataFrame:
    """Add a token `quota` to each leaf. Leaves must have a `path` of length `depth` and a positive `supply`."""
    leaves = materialize(leaves)
    path = F.col("path")
    included = leaves.filter(
        reduce(and_, [config.weight(path, level) > 0 for level in range(1, depth + 1)])
    )
    budget = (
        F.sum("supply") * config.share
        if config.tokens is None
        else F.max(F.lit(float(config.tokens)))
    )
    quotas = leaves.groupBy(F.slice(path, 1, 0).alias("path")).agg(
        budget.alias("quota")
    )
    for level in range(1, depth + 1):
        parent = F.slice(path, 1, level - 1).alias("parent")
        nodes = included.groupBy(F.slice(path, 1, level).alias("path")).agg(
            F.sum("supply").alias("supply")
        )
        capacity = F.col("supply") * config.max_epochs
        siblings = nodes.select(
            path,
            parent,
            capacity.alias("capacity"),
            config.weight(path, level).alias("weight"),
        )
        budgeted = siblings.join(quotas.toDF("parent", "budget"), "parent")
        quotas = materialize(
            apply_per_group(
                budgeted,
                ["parent"],
                _allocate_sibling_quotas,
                sized_by=included.select(parent),
            )
        )
    return leaves.join(quotas, "path", "left").withColumn(
        "quota", F.coalesce(F.round("quota"), F.lit(0)).cast("long")
    )


def _allocate_sibling_quotas(siblings: DataFrame, groups: WindowGroups) -> DataFrame:
    """Allocate quotas by water-filling: siblings get equal tokens per unit of weight, up to their capacity.

    Siblings are sorted by capacity / weight. Each one's candidate rate assumes that only the preceding
    siblings are at capacity. The maximum candidate is the actual rate.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    ordered = groups.running(
        siblings,
        [capacity / weight, "path"],
        sums={"drained": capacity, "passed": weight},
    )
    ordered = groups.totals(ordered, all_weight=F.max("passed"))
    candidate_rate = (F.col("budget") - (F.col("drained") - capacity)) / (
        F.col("all_weight") - F.col("passed") + weight
    )
    with_rate = groups.totals(ordered, rate=F.max(candidate_rate))
    return with_rate.select(
        "path", F.least(capacity, F.col("rate") * weight).alias("quota")
    )


def _plan_epochs(doc_tokens: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Compute each leaf's `full_epochs` and the exclusive sampling hash `cutoff` for its final partial epoch.

    The hashes of a leaf's n documents are bucketed into sqrt(n) ranges. One running sum finds the range where
    the quota is reached and a second finds the document, so neither sorts more than about sqrt(n) rows.
    """
    leaves = materialize(
        quotas.select(
            "path",
            F.expr("quota div supply").cast("int").alias("full_epochs"),
            (F.col("quota") % F.col("supply")).alias("wanted"),
            F.ceil(
                F.lit(float(1 << _SAMPLING_HASH_BITS)) / F.ceil(F.sqrt("documents"))
            ).alias("range_width"),
        )
    )
    hashed_docs = (
        doc_tokens.join(leaves.filter(F.col("wanted") > 0), "path")
        .withColumn("draw", _sampling_hash(seed, F.col("full_epochs"), F.col("ticket")))
        .withColumn("range", F.expr("draw div range_width"))
    )
    cutoff_ranges = materialize(_find_token_cutoff(hashed_docs, "range").drop("tokens"))
    cutoff_hashes = _find_token_cutoff(
        hashed_docs.drop("wanted").join(cutoff_ranges, ["path", "range"]), "draw"
    )
    cutoff = F.col("draw") + (2 * F.col("wanted") >= F.col("tokens")).cast("long")
    plans = leaves.join(
        cutoff_hashes.select("path", cutoff.alias("cutoff")), "path", "left"
    )
    return materialize(
        plans.select(
            "path", "full_epochs", F.coalesce("cutoff", F.lit(0)).alias("cutoff")
        )
    )


def _find_token_cutoff(hashed_docs: DataFrame, order: str) -> DataFrame:
    """Find each leaf's first `order` value where cumulative tokens exceed `wanted`, and the quota left before it."""
    totals = hashed_docs.groupBy("path", "wanted", order).agg(
        F.sum("tokens").alias("tokens")
    )
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order)
    ) - F.col("tokens")
    return totals.withColumn("wanted", F.col("wanted") - prior_tokens).filter(
        F.col("wanted").between(0, F.col("tokens") - 1)
    )


def _sampling_hash(seed: int, epoch: Column, doc_hash: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), epoch, doc_hash), 64 - _SAMPLING_HASH_BITS
    )
