"""Near-duplicate detection using HyperMinHash LSH with exact Jaccard verification.

1. Sketch every text and choose one representative per distinct shingle set.
2. Bucket representatives by LSH band. The minimum id in a bucket is its hub.
3. Compare each hub's bucket members in the tiles that contain the hub: first by estimated similarity,
   then by exact similarity if the estimate is near or above the threshold.
4. If a hub spans several tiles, members of different tiles have not been compared. Most are already
   connected, so compare only the remaining ones against all other members.

No candidates are dropped, the cost of a large duplicate cluster is linear in its size, and only
candidate texts are shuffled.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from settlebook.llm import hyperminhash
from settlebook.llm.hyperminhash import BUCKETS, REGISTER_DTYPE
from settlebook.llm.texts import map_texts, text_bytes
from settlebook.llm.tiles import (
    TILE_COLUMNS,
    replicate_to_tiles,
    merge_trees,
    min_id_components,
)
from settlebook.operators.frames import prepare_skew_join_lookup
from settlebook.operators.membership import bloom_semi_join
from settlebook.scratch import materialize

_SKETCH_TYPE = pa.struct(
    [("n_shingles", pa.int64()), ("digest", pa.binary()), ("registers", pa.binary())]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose `shingle_words`-word shingles have Jaccard similarity >= `threshold`.

    LSH banding and the estimate filter each have a false negative rate of about `miss_rate` at the
    threshold, and far less for more similar pairs. A block holds about `block_documents` documents
    or `block_shingles` shingles. These limits bound task memory and do not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    miss_rate: float = 1e-5
    block_documents: int = 500
    block_shingles: int = 200_000

    def band_registers(self) -> int:
        """Return the largest band size that satisfies `miss_rate`, to minimize false positive candidates."""
        band_sizes = range(1, 17)
        return max(
            (
                n
                for n in band_sizes
                if (1 - self.threshold**n) ** (BUCKETS // n) <= self.miss_rate
            ),
            default=1,
        )

    def least_estimate(self) -> float:
        """Return the minimum estimated similarity at which a pair is verified exactly."""
        std_error = np.sqrt(self.threshold * (1 - self.threshold) / BUCKETS)
        return self.threshold - std_error * np.sqrt(-2 * np.log(self.miss_rate))


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in its cluster) and `kept` for each row.

    Texts are split on ASCII whitespace with A-Z lowercased; a text shorter than the shingle size has
    one shingle. Null or blank texts have none. They, and rows with a null id, never match and are
    kept. Rows with the same id are treated as one document that can match through any of their
    texts. Other columns are ignored, and empty input gives empty output.
    """
    sketches = materialize(_compute_sketches(docs, config.shingle_words))
    valid_sketches = sketches.filter(
        F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    )
    first_record = F.min(F.struct("id", "version", "n_shingles", "registers")).alias(
        "first"
    )
    representatives = materialize(
        valid_sketches.groupBy("digest").agg(first_record).select("digest", "first.*")
    )
    exact_matches = representatives.select("digest", F.col("id").alias("a")).join(
        valid_sketches.select("digest", "id"), "digest"
    )

    neighbours = _find_hub_neighbours(representatives, config.band_registers())
    candidate_ids = materialize(
        neighbours.groupBy("id").agg(F.min("hub").alias("first_hub"))
    )
    texts = bloom_semi_join(
        docs.select(F.col("doc_id").alias("id"), "text"), candidate_ids, "id"
    )
    texts = texts.select("id", _version().alias("version"), text_bytes().alias("text"))
    candidates = (
        bloom_semi_join(representatives, candidate_ids, "id")
        .join(candidate_ids, "id", "left_semi")
        .join(texts, ["id", "version"])
    )
    candidates = materialize(
        candidates.dropDuplicates(["id", "version"]).drop("digest", "version")
    )

    exact_matches = exact_matches.select("a", F.col("id").alias("b"))
    components = _assign_component_ids(
        _merge_hubs(neighbours, candidate_ids), candidates, exact_matches, config
    )
    component_id = F.coalesce("component_id", "id")
    return sketches.join(components, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, returning the unchanged row with the minimum id in each `group_near_duplicates` cluster.

    If several rows share a retained id, keep the one whose text sorts first. All rows with a null id are kept.
    """
    clusters = group_near_duplicates(docs, config).filter(F.col("doc_id").isNotNull())
    id_counts = clusters.groupBy("doc_id", "kept").count()
    affected_ids = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    deduplicated = docs.join(affected_ids, "doc_id", "left_anti").select(
        F.struct("*").alias("row")
    )
    repeated_ids = affected_ids.filter("kept")
    if not repeated_ids.isEmpty():
        repeated_rows = bloom_semi_join(docs, repeated_ids, "doc_id").join(
            repeated_ids, "doc_id", "left_semi"
        )
        repeated_rows = repeated_rows.select(
            "doc_id", text_bytes().alias("text"), F.struct("*").alias("row")
        )
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("doc_id")
            .agg(F.min_by("row", "text").alias("row"))
            .select("row")
        )
    return deduplicated.select(
        *[F.col("row")[name].alias(name) for name in docs.columns]
    )


def _compute_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def compute_sketch(text: bytes) -> tuple[int, bytes | None, bytes | None]:
        hashes = hyperminhash.shingle_hashes(text, shingle_words)
        if not len(hashes):
            return 0, None, None
        return (
            len(hashes),
            xxh3_128_digest(hashes),
            hyperminhash.compute_registers(hashes).tobytes(),
        )

    return_type = "n_shingles long, digest binary, registers binary"
    sketch_col = map_texts(
        lambda texts: pa.array([compute_sketch(text) for text in texts], _SKETCH_TYPE),
        return_type,
    )
    sketches = docs.select(
        F.col("doc_id").alias("id"),
        _version().alias("version"),
        sketch_col.alias("sketch"),
    )
    return sketches.select("id", "version", "sketch.*")


def _find_hub_neighbours(sketches: DataFrame, band_registers: int) -> DataFrame:
    """Return (`hub`, `id`, `n_shingles`) for every member of a hub's LSH buckets, including the hub itself."""
    band_bytes = band_registers * REGISTER_DTYPE.itemsize
    bands = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(BUCKETS // band_registers - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    )
    members = bands.select(bucket.alias("bucket"), "id", "n_shingles")
    hubs = members.groupBy("bucket").agg(
        F.min("id").alias("hub"), F.max("id").alias("last")
    )
    hubs = materialize(hubs.filter(F.col("hub") < F.col("last")).drop("last"))
    neighbours = bloom_semi_join(members, hubs, "bucket").join(hubs, "bucket")
    return materialize(
        neighbours.groupBy("hub", "id").agg(F.max("n_shingles").alias("n_shingles"))
    )


def _merge_hubs(neighbours: DataFrame, first_hubs: DataFrame) -> DataFrame:
    """Reassign each hub's members to the minimum hub that it belongs to, keeping buckets intact.

    A near-duplicate cluster has several hubs, and its texts would otherwise be shuffled to each of them.
    """
    reassigned = neighbours.join(first_hubs.withColumnRenamed("id", "hub"), "hub")
    hubs = neighbours.filter(F.col("hub") == F.col("id"))
    return materialize(
        hubs.union(reassigned.select("first_hub", "id", "n_shingles")).distinct()
    )


def _assign_component_ids(
    neighbours: DataFrame,
    candidates: DataFrame,
    exact_matches: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the `component_id` of every `id` with at least one match."""
    block_fraction = F.greatest(
        F.col("n_shingles") / config.block_shingles, F.lit(1 / config.block_documents)
    )
    hub_tiles = materialize(
        replicate_to_tiles(
            neighbours, ["hub"], block_fraction, settled=F.col("id") != F.col("hub")
        )
    )
    edges = _verify_candidates(
        hub_tiles.withColumn("tree", F.col("id")).filter("high_block > 0"),
        candidates,
        config,
    )
    components = min_id_components(
        materialize(edges.union(exact_matches.filter(F.col("a") != F.col("b"))))
    )

    multi_tile_hubs = hub_tiles.filter("high_block > 1").select("hub")
    if multi_tile_hubs.isEmpty():
        return components
    members = neighbours.join(
        prepare_skew_join_lookup(multi_tile_hubs.distinct()), "hub", "left_semi"
    )
    members = members.join(components.toDF("hub", "home"), "hub", "left").join(
        components, "id", "left"
    )
    members = members.select(
        F.coalesce("home", "hub").alias("hub"),
        "id",
        "n_shingles",
        F.coalesce("component_id", "id").alias("tree"),
    )
    tiles = replicate_to_tiles(
        materialize(members.distinct()),
        ["hub"],
        block_fraction,
        settled=F.col("tree") == F.col("hub"),
    )
    cross_component_edges = materialize(_verify_candidates(tiles, candidates, config))
    if cross_component_edges.isEmpty():
        return components
    return min_id_components(components.toDF("a", "b").union(cross_component_edges))


def _verify_candidates(
    tiles: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges (`a`, `b`) between the trees in each tile. Rows sharing a `tree` are already connected."""
    threshold = Fraction(str(config.threshold))
    min_estimate = config.least_estimate()

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("tree")
        tree_ids = tile["tree"].to_pylist()
        shingle_counts = tile["n_shingles"].to_numpy()
        texts = tile["text"]
        sketches = np.frombuffer(
            b"".join(tile["registers"].to_pylist()), REGISTER_DTYPE
        ).reshape(-1, BUCKETS)
        _, first_rows, tree_indices = np.unique(
            tree_ids, return_index=True, return_inverse=True
        )
        roots = first_rows[tree_indices]
        get_shingles = cache(
            lambda row: hyperminhash.shingle_set(
                texts[row].as_py(), config.shingle_words
            )
        )
        for row in range(len(tree_ids) - 1):
            other_rows = row + np.flatnonzero(roots[row:] != roots[row])
            estimates = hyperminhash.estimate_jaccard(
                sketches[row],
                shingle_counts[row],
                sketches[other_rows],
                shingle_counts[other_rows],
            )
            for other in other_rows[estimates >= min_estimate].tolist():
                if (
                    roots[other] != roots[row]
                    and _jaccard_similarity(get_shingles(row), get_shingles(other))
                    >= threshold
                ):
                    merge_trees(roots, [row, other])
        merged_rows = first_rows[roots[first_rows] != first_rows]
        return pa.table(
            {
                "a": tile["tree"].take(roots[merged_rows]),
                "b": tile["tree"].take(merged_rows),
            }
        )

    id_type = candidates.schema["id"].dataType.simpleString()
    tiled_candidates = tiles.select("hub", *TILE_COLUMNS, "id", "tree").join(
        candidates, "id"
    )
    return tiled_candidates.groupBy("hub", *TILE_COLUMNS).applyInArrow(
        find_tile_edges, f"a {id_type}, b {id_type}"
    )


def _jaccard_similarity(left: set, right: set) -> Fraction:
    intersection_size = len(left & right)
    return Fraction(intersection_size, len(left) + len(right) - intersection_size)


def _version() -> Column:
    """Return a content hash that distinguishes different texts with the same id."""
    return F.xxhash64("text")
