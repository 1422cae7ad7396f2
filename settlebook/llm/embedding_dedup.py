"""Near-duplicate embedding detection using a pivot-permutation index.

Based on Chávez, Figueroa and Navarro (2008) and Téllez, Chávez and Navarro (2013). Similar vectors rank a
fixed set of reference points (pivots) in nearly the same order. Each vector's signature is its ordered
list of nearest pivots, and the vector is added to the inverted lists of the first few. Two vectors in a list
are a candidate pair if their signatures share enough pivots, and are linked if they meet the cosine threshold.

Embeddings often share a non-discriminative common direction, so pivots are selected and ranked after
mean-centring. Centring widens the angle between similar vectors, so the index is calibrated on pairs at that
wider angle, adding lists until it reaches the target recall. Cosine similarity uses the original vectors.

For n vectors there are about 2 * sqrt(n) pivots, so computing signatures and comparing candidates both cost
O(n * sqrt(n)), versus O(n^2) for all pairs. Inverted lists are compared in tiles regardless of their length.
"""

from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.llm.frames import fingerprint
from settlebook.llm.texts import matrix_to_list_array, list_array_to_matrix
from settlebook.llm.tiles import (
    TILE_COLUMNS,
    replicate_to_tiles,
    merge_trees,
    min_id_components,
)
from settlebook.scratch import materialize

# Maximum number of vector-to-pivot scores held in memory at once.
_MAX_SCORES_PER_BATCH = 1 << 21

# Number of calibration pairs generated at the threshold, and the maximum signature length calibration can reach.
_TRIAL_PAIRS, _MOST_DESCRIBED = 500, 48


@dataclass(frozen=True)
class PivotIndex:
    """Pivot index settings. More lists or fewer required shared pivots improve recall at a higher compute cost.

    A signature has `described` pivots, and a vector is added to the inverted lists of the first `listed`.
    Candidate pairs must share `min_shared` pivots. The settings are relaxed until recall on pairs at the
    threshold reaches `min_recall`. Pivots are selected from a sample of at most `max_pivots` vectors.
    Inverted lists are split into blocks of about `block_vectors` vectors.
    """

    described: int = 16
    listed: int = 6
    min_shared: int = 4
    min_recall: float = 0.96
    max_pivots: int = 16_384
    block_vectors: int = 1000
    seed: int = 0


@dataclass(frozen=True)
class Pivots:
    """The centroid of the unit vectors (`centre`), the pivot `directions` from it, and their index settings."""

    centre: np.ndarray
    directions: np.ndarray
    index: PivotIndex

    def nearest(self, centred_vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each centred vector's nearest pivots, nearest first."""
        count = min(self.index.described, len(self.directions))
        distances = centred_vectors.astype(np.float32) @ -self.directions.T
        closest = distances.argpartition(count - 1, axis=1)[:, :count]
        order = np.take_along_axis(distances, closest, axis=1).argsort(axis=1)
        return np.take_along_axis(closest, order, axis=1).astype(np.int32)

    def recall(self, left: np.ndarray, right: np.ndarray) -> float:
        """Return the fraction of centred vector pairs that the index would select as candidates."""
        matches = self.nearest(left)[:, :, None] == self.nearest(right)[:, None, :]
        num_lists = self.index.listed
        has_min_shared = matches.sum(axis=(1, 2)) >= min(
            self.index.min_shared, matches.shape[1]
        )
        return (
            has_min_shared & matches[:, :num_lists, :num_lists].any(axis=(1, 2))
        ).mean()

    def loosened(self) -> "Pivots":
        """Return a copy with one more list and a longer signature, or half the pivots at the signature limit."""
        relaxed = replace(
            self.index, listed=self.index.listed + 1, described=self.index.described + 2
        )
        if relaxed.described > min(len(self.directions) // 4, _MOST_DESCRIBED):
            return replace(self, directions=self.directions[::2])
        return replace(self, index=relaxed)


def group_similar_vectors(
    vectors: DataFrame, threshold: float = 0.93, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (vec_id, embedding, label) row.

    Vectors with the same label and dimension are linked if the index selects them as candidates and
    their double-precision cosine similarity is at least `threshold`. Exact duplicates are always found.
    `n_links` counts direct neighbours, `component_id` is the smallest id in the connected component,
    and `kept` marks the vector with that id.

    A row is kept with no links if its id or label is null, or its vector is null, empty, all zeros or
    contains a null or non-finite element. Rows with the same id are treated as one vector, using the
    valid row with the lowest hash. Other columns are ignored. Empty input produces empty output.
    """
    content = F.struct(
        fingerprint("label", "embedding").alias("digest"), "label", "embedding"
    )
    valid = vectors.select("vec_id", "label", "embedding").filter(_is_valid_embedding())
    rows = materialize(
        valid.groupBy("vec_id")
        .agg(F.min(content).alias("row"))
        .select("vec_id", "row.*")
    )
    first_values = [F.first(name).alias(name) for name in ("label", "embedding")]
    distinct = rows.groupBy("digest").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), *first_values
    )
    distinct = materialize(distinct)

    matches = materialize(
        _find_tile_components(
            distinct.drop("digest"),
            threshold,
            choose_pivots(distinct, threshold, index),
        )
    )
    link_counts = matches.groupBy("id").agg(F.sum("partners").alias("partners"))
    components = min_id_components(
        matches.select(F.col("root").alias("a"), F.col("id").alias("b")).distinct()
    )
    by_content = (
        distinct.join(link_counts, "id", "left")
        .join(components, "id", "left")
        .select(
            "digest",
            (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    by_id = rows.select("vec_id", "digest").join(by_content, "digest")
    component = F.coalesce("component_id", "vec_id")
    return (
        vectors.select("vec_id")
        .join(by_id, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def choose_pivots(vectors: DataFrame, threshold: float, index: PivotIndex) -> Pivots:
    """Select well-separated pivots from a mean-centred sample and calibrate the index for recall.

    Pivots are over twice the threshold angle apart (capped at 60 degrees), because pivots within one group of
    near-duplicates would be ranked by noise and split the group. If too few qualify, as when the vectors form
    a few tight clusters, the rest are filled from vectors whose similarity to every pivot is below `threshold`.
    """
    target_count = max(2 * isqrt(vectors.count()), 8 * index.described)
    sample = vectors.orderBy(F.xxhash64(F.lit(index.seed), "embedding")).limit(
        min(4 * target_count, index.max_pivots)
    )
    sample = sample.select("embedding").toArrow()["embedding"].combine_chunks()
    unit_vectors = _to_unit_vectors(
        sample, pc.max(pc.list_value_length(sample)).as_py() or 1
    )
    centre = unit_vectors.sum(axis=0) / max(len(unit_vectors), 1)
    candidates = _l2_normalize(unit_vectors - centre).astype(np.float32)
    selected = _select_diverse_rows(
        candidates, max(2 * threshold**2 - 1, 0.5), target_count, []
    )
    selected = _select_diverse_rows(
        unit_vectors.astype(np.float32), threshold, target_count, selected
    )
    variance = 1 - centre @ centre
    if len(selected) < 2 or variance <= 1 - threshold:
        # Even an average pair meets the threshold, so the index has nothing to prune.
        return Pivots(centre, candidates[:1], index)
    pivots = Pivots(centre, candidates[selected], index)
    pairs = _make_pairs_at_cosine(
        1 - (1 - threshold) / variance, candidates, index.seed
    )
    while pivots.recall(*pairs) < min(index.min_recall, 1):
        pivots = pivots.loosened()
    return pivots


def _select_diverse_rows(
    unit_vectors: np.ndarray, max_cosine: float, limit: int, selected: list[int]
) -> list[int]:
    """Greedily extend `selected` up to `limit` rows, adding those below `max_cosine` with every selected row."""
    selected = list(selected)
    selected_vectors = np.zeros_like(unit_vectors[:limit])
    selected_vectors[: len(selected)] = unit_vectors[selected]
    for i in sorted(set(range(len(unit_vectors))) - set(selected)):
        if (
            len(selected) < limit
            and (selected_vectors[: len(selected)] @ unit_vectors[i] < max_cosine).all()
        ):
            selected_vectors[len(selected)] = unit_vectors[i]
            selected.append(i)
    return selected


def _make_pairs_at_cosine(
    cosine: float, directions: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with the given cosine similarity by rotating each sampled direction towards another."""
    anchors, targets = directions[
        np.random.default_rng(seed).integers(len(directions), size=(2, _TRIAL_PAIRS))
    ]
    orthogonal = _l2_normalize(
        targets - (anchors * targets).sum(axis=1, keepdims=True) * anchors
    )
    return anchors, cosine * anchors + np.sqrt(max(1 - cosine**2, 0)) * orthogonal


def _find_tile_components(
    vectors: DataFrame, threshold: float, pivots: Pivots
) -> DataFrame:
    """Return the `id`, neighbour count (`partners`) and union-find `root` of each linked vector in each tile."""
    index = pivots.index
    with_signatures = materialize(
        vectors.withColumn("pivots", _find_nearest_pivots(pivots))
    )
    group_keys = ["label", "length", "pivot"]
    list_pivot = F.explode(F.slice("pivots", 1, index.listed))
    postings = with_signatures.select(
        "id", "label", F.size("embedding").alias("length"), list_pivot.alias("pivot")
    )
    tiles = replicate_to_tiles(
        postings, group_keys, F.lit(1 / index.block_vectors)
    ).join(with_signatures.drop("label"), "id")

    def link_tile(key: tuple, tile: pa.Table) -> pa.Table:
        _, dim, pivot, left_block, right_block = (part.as_py() for part in key)
        tile = tile.sort_by("id")
        signatures = list_array_to_matrix(tile["pivots"])
        blocks = tile["block"].to_numpy()
        left = np.flatnonzero(blocks == left_block)
        right = np.flatnonzero(blocks == right_block)
        has_min_shared = _count_shared_pivots(
            signatures[left], signatures[right]
        ) >= min(index.min_shared, signatures.shape[1])
        # If a pair appears in several inverted lists, count it only in the one with the smallest pivot index.
        lower_pivots = np.where(
            signatures[:, : index.listed] < pivot, signatures[:, : index.listed], -1
        )
        candidates = has_min_shared & (
            _count_shared_pivots(lower_pivots[left], lower_pivots[right]) == 0
        )
        if left_block == right_block:
            candidates = np.triu(candidates, 1)
        row_mask = candidates.any(axis=1)
        col_mask = candidates.any(axis=0)
        left = left[row_mask]
        right = right[col_mask]
        unit_vectors = _to_unit_vectors(tile["embedding"].combine_chunks(), dim)
        links = candidates[np.ix_(row_mask, col_mask)] & (
            unit_vectors[left] @ unit_vectors[right].T >= threshold
        )

        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        link_counts[left] += links @ copies[right]
        link_counts[right] += copies[left] @ links
        for i in np.flatnonzero(links.any(axis=1)):
            merge_trees(roots, np.append(right[links[i]], left[i]))
        linked = np.flatnonzero(link_counts)
        ids = tile["id"]
        return pa.table(
            {
                "id": ids.take(linked),
                "partners": link_counts[linked],
                "root": ids.take(roots[linked]),
            }
        )

    id_type = vectors.schema["id"].dataType.simpleString()
    return tiles.groupBy(*group_keys, *TILE_COLUMNS).applyInArrow(
        link_tile, f"id {id_type}, partners long, root {id_type}"
    )


def _find_nearest_pivots(pivots: Pivots) -> Column:
    """Return the indices of each embedding's nearest pivots, nearest first."""
    batch_size = max(_MAX_SCORES_PER_BATCH // max(pivots.directions.shape), 1)

    def rank_pivots(embeddings: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            pivots.nearest(
                _to_unit_vectors(embeddings, len(pivots.centre)) - pivots.centre
            )
        )

    @F.arrow_udf("array<int>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                rank_pivots(embeddings[i : i + batch_size])
                for i in range(0, len(embeddings), batch_size)
            ]
        )

    return compute_signatures("embedding")


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of left and right signatures, ignoring negative entries."""
    pivot_ids, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    membership = np.zeros((len(pivot_ids), len(right)), np.uint8)
    membership[inverse[len(left) :], np.arange(len(right))[:, None]] = 1
    membership[pivot_ids < 0] = 0
    return sum(membership[column] for column in inverse[: len(left)].T)


def _to_unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to `dim` and L2-normalize them, without overflow for any finite input."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    rows = np.zeros((len(embeddings), dim))
    rows[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        pc.list_slice(embeddings, 0, dim)
    ).to_numpy()
    max_abs = np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.where(max_abs > 0, max_abs, 1)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _is_valid_embedding() -> Column:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return (
        has_id_and_label & is_finite & F.exists("embedding", lambda value: value != 0)
    )
