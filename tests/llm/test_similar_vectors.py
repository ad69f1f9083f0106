"""Test embedding similarity linking against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.cross_polytope import (
    CrossPolytope,
    has_bucket_collision,
    rotate,
    l2_normalize,
)
from footfall.llm.similar_vectors import link_similar_vectors
from tests.llm.corpus import reference_components, with_clashing_columns
from tests.tables import collect_sorted


def run_vector_linking(spark, rows, element_type=pa.float64(), **options):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(element_type))])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    embeddings = with_clashing_columns(spark.createDataFrame(table))
    return collect_sorted(link_similar_vectors(embeddings, **options))


@pytest.mark.parametrize("length", [3, 64, 100])
def test_rotation_preserves_angles(length):
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(20, length)))
    rotated = rotate(vectors, (1, 2))
    assert rotated @ rotated.T == pytest.approx(vectors @ vectors.T, abs=1e-5)
    assert (rotate(vectors[3:4], (1, 2)) == rotated[3]).all()


@pytest.mark.parametrize(("buckets", "length"), [(1, 16), (1e3, 64), (1e8, 300)])
def test_tuned_lsh_has_high_recall_at_threshold_and_few_false_positives(
    buckets, length
):
    lsh = CrossPolytope.tuned(buckets, 0.95, 0.01)
    rng = np.random.default_rng(5)
    base, orthogonal = (
        l2_normalize(rng.normal(size=(1_000, length))) for _ in range(2)
    )
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    base_buckets = lsh.buckets(base)
    assert (
        has_bucket_collision(
            base_buckets, lsh.buckets(0.95 * base + math.sqrt(0.0975) * orthogonal)
        ).mean()
        > 0.98
    )
    false_positive_rate = has_bucket_collision(
        base_buckets, lsh.buckets(orthogonal)
    ).mean()
    assert false_positive_rate <= 2 * lsh.tables * lsh.probes / buckets


def test_links_match_brute_force(spark, busy_from):
    busy_from(50)
    rng = np.random.default_rng(2)
    cluster_specs = [
        (400, 0.05),
        (150, 0.23),
        (60, 0.0),
        *[(3, 0.2)] * 60,
        *[(1, 0.0)] * 500,
    ]
    clusters = [
        rng.normal(size=64) + noise * rng.normal(size=(n, 64))
        for n, noise in cluster_specs
    ]
    vectors = rng.permutation(np.concatenate(clusters)).astype(np.float32)

    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    actual = run_vector_linking(
        spark, enumerate(vectors), pa.float32(), miss_chance=1e-7, block_rows=40
    )
    assert actual == [
        (n, adjacency[n].sum(), min_id, n == min_id) for n, min_id in components.items()
    ]


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (None, [1.0, 2.0]),
        *[(1, [1.0, 2.0])] * 2,
        (2, [1e300, 2e300]),
        (3, [1e-300, 2e-300]),
        (4, [-1.0, -2.0]),
        (5, [1.0, 2.0, 0.0]),
        (6, [1.0, 2.0, -0.0]),
        *enumerate(invalid_vectors * 2, start=10),
    ]
    assert run_vector_linking(spark, rows) == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
        *((n, 0, n, True) for n in range(10, 22)),
    ]


def test_no_embeddings(spark):
    assert run_vector_linking(spark, []) == []
