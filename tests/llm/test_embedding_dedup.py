import numpy as np
import pytest

from settlebook.llm import queries
from settlebook.llm.embedding_dedup import (
    PivotIndex,
    choose_pivots,
    group_similar_vectors,
)
from tests.comparing import rows
from tests.llm.corpora import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_similar_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def search(
    spark, vectors: np.ndarray, labels: np.ndarray, index: PivotIndex
) -> tuple[list[tuple], np.ndarray]:
    """Return the rows from `group_similar_vectors` and the exact adjacency matrix computed by brute force."""
    vectors = vectors.astype(np.float32)
    embeddings = table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )
    unit_vecs = l2_normalize(vectors.astype(float))
    adjacency = (
        (unit_vecs @ unit_vecs.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vecs), dtype=bool)
    )
    return rows(group_similar_vectors(embeddings, 0.93, index)), adjacency


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.normal(size=(2000, 64)))
    above = make_similar_vectors(rng, originals[:1000], 0.931)
    below = make_similar_vectors(rng, originals[1000:], 0.929)
    vectors = np.vstack([originals, above, below])
    result, adjacency = search(
        spark, vectors, np.zeros(len(vectors), int), PivotIndex()
    )
    degrees = np.array([n_links for _, n_links, _, _ in result])
    assert (
        degrees <= adjacency.sum(axis=1)
    ).all() and degrees.sum() >= 0.97 * adjacency.sum() > 0


@pytest.mark.parametrize("width, clusters", [(64, 1), (384, 1), (64, 2)])
def test_anisotropic_embeddings_preserve_pivot_count_and_recall(spark, width, clusters):
    rng = np.random.default_rng(2)
    residuals = l2_normalize(rng.normal(size=(9000, width - clusters)))
    residuals = np.vstack(
        [residuals, make_similar_vectors(rng, residuals[:1000], (0.931 - 0.8) / 0.2)]
    )
    vectors = np.column_stack(
        [
            np.sqrt(0.8) * np.eye(clusters)[np.arange(len(residuals)) % clusters],
            np.sqrt(0.2) * residuals,
        ]
    )
    embeddings = table(
        spark,
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )

    pivots = choose_pivots(embeddings, 0.93, PivotIndex())
    list_sizes = np.bincount(
        pivots.nearest(vectors - pivots.centre)[:, : pivots.index.listed].ravel()
    )
    false_candidate_rate = pivots.recall(
        vectors[:4000] - pivots.centre, vectors[4000:8000] - pivots.centre
    )
    assert (
        len(pivots.directions) == 200
        and list_sizes.max() < 0.1 * len(vectors)
        and false_candidate_rate < 0.2
    )
    result = rows(
        group_similar_vectors(embeddings).filter("vec_id >= 9000"),
        "vec_id",
        "component_id",
    )
    assert sum(component == vec_id - 9000 for vec_id, component in result) >= 900


def test_dense_cluster_is_fully_connected(spark):
    rng = np.random.default_rng(3)
    cluster = make_similar_vectors(
        rng, np.repeat(l2_normalize(rng.normal(size=(1, 64))), 600, axis=0), 0.99
    )
    result, _ = search(spark, cluster, np.zeros(len(cluster), int), PivotIndex())
    assert {row[1:3] for row in result} == {(599, 0)}


def test_near_duplicate_query_treats_rows_with_same_id_as_one_vector(spark, tmp_path):
    input_rows = [
        (1, [1.0, 0.0], 0),
        (2, [0.0, 1.0], 0),
        (3, [1.0, 0.01], 0),
        (3, [0.01, 1.0], 0),
    ]
    table(spark, input_rows, EMBEDDINGS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result = rows(queries.near_duplicate_embeddings(spark, str(tmp_path)))
    assert result[2] == result[3] and sorted(
        n_links for _, n_links, _, _ in result
    ) == [0, 1, 1, 1]


@pytest.mark.parametrize("block_vectors", [1000, 40])
def test_clusters_chains_and_duplicates_match_reference(spark, block_vectors):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(400, 32)))
    cluster = make_similar_vectors(rng, np.repeat(originals[:1], 300, axis=0), 0.995)
    chain = [originals[1:2]]
    for _ in range(15):
        chain.append(make_similar_vectors(rng, chain[-1], 0.955))
    vectors = rng.permutation(
        np.vstack([originals, cluster, cluster[:20], 3 * cluster[:5], *chain])
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    result, adjacency = search(
        spark, vectors, labels, PivotIndex(block_vectors=block_vectors)
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert result == [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(vectors))
    ]


def test_handles_edge_cases(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, infinity]]
    input_rows = [
        *[(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)],
        (20, [1.0, 0.0], 0),
        (20, [1.0, 0.0], 0),
        (21, [3e38, 1e37], 0),
        (22, [1e-40, 0.0], 0),
        (23, [1.0, 0.0], 1),
        (24, [1.0, 0.0], None),
        (25, [1.0, 0.0], None),
        (26, [1.0, 0.0, 0.0], 0),
        (27, [1.0] * 20_000, 0),
        (28, [2.0] * 20_000, 0),
        (None, [1.0, 0.0], 0),
    ]
    linked = {20: (2, 20), 21: (2, 20), 22: (2, 20), 27: (1, 27), 28: (1, 27)}
    expected = [
        (vec_id, *linked.get(vec_id, (0, vec_id)))
        for vec_id, _, _ in [input_rows[-1], *input_rows[:-1]]
    ]
    result = group_similar_vectors(
        with_conflicting_columns(
            table(spark, input_rows, EMBEDDINGS_SCHEMA), "n_links", "pivots"
        )
    )
    assert rows(result) == [
        (vec_id, degree, component, vec_id == component)
        for vec_id, degree, component in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()
