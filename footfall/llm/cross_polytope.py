"""Cross-polytope locality-sensitive hashing (LSH) of unit vectors. Runs on the executors.

Each hash randomly rotates the vector and returns the nearest signed axis. The rotation is
approximated by three rounds of random sign flips and a fast Hadamard transform. A table's bucket id
concatenates several such hashes. *Multi-probe* lookup also checks a vector's next-closest buckets,
which achieves the same recall with far fewer tables.

See Andoni et al., "Practical and optimal LSH for angular distance" (2015).
"""

import math
from dataclasses import dataclass, replace

import numpy as np

NUM_AXES = 64
SKETCH_BITS = 256

_TRIAL_PAIRS = 4_000
_TRIAL_DIMENSION = 256
_SKETCH_SEED = 2**31


@dataclass(frozen=True)
class CrossPolytope:
    """Multi-probe LSH tables. ``axes`` gives the number of axes for each hash in a bucket id."""

    axes: tuple[int, ...]
    tables: int
    probes: int

    @classmethod
    def tuned(
        cls, num_buckets: float, cosine: float, miss_probability: float
    ) -> "CrossPolytope":
        """Size tables for ``num_buckets``, using enough to meet ``miss_probability`` at ``cosine``.

        Collision probability depends only on the angle, so it is estimated from random pairs.
        """
        full_hashes, extra_bits = divmod(
            math.ceil(math.log2(max(num_buckets, 16))), NUM_AXES.bit_length()
        )
        axes = (NUM_AXES,) * full_hashes + (
            (1 << (extra_bits - 1),) if extra_bits else ()
        )
        single_table = cls(axes, tables=1, probes=len(axes) + 1)
        rng = np.random.default_rng(0)
        anchors, orthogonal = (
            l2_normalize(rng.normal(size=(_TRIAL_PAIRS, _TRIAL_DIMENSION)))
            for _ in range(2)
        )
        orthogonal = l2_normalize(
            orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbours = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
        is_collision = has_bucket_collision(
            single_table.buckets(anchors), single_table.buckets(neighbours)
        )
        miss_rate = (np.sum(~is_collision) + 1) / (_TRIAL_PAIRS + 2)
        return replace(
            single_table,
            tables=math.ceil(math.log(miss_probability) / math.log(miss_rate)),
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the primary bucket, then the extra probe buckets, for each vector and table."""
        return np.stack(
            [self._probe(unit_vectors, table) for table in range(self.tables)], axis=1
        )

    def _probe(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Beam search for the lowest-cost buckets. An axis costs its squared gap to the best one."""
        buckets, costs = np.zeros((len(unit_vectors), 1), np.int64), np.zeros(
            (len(unit_vectors), 1)
        )
        for hash_idx, num_axes in enumerate(self.axes):
            rotated = rotate(unit_vectors, (table, hash_idx))[:, :num_axes]
            projections = np.concatenate([rotated, -rotated], axis=1)
            nearest_axes = np.argsort(-projections, axis=1, kind="stable")[
                :, : self.probes
            ]
            top_projections = np.take_along_axis(projections, nearest_axes, axis=1)
            buckets = (
                buckets[:, :, None] * 2 * num_axes + nearest_axes[:, None]
            ).reshape(len(unit_vectors), -1)
            gaps = top_projections[:, :1] - top_projections
            costs = (costs[:, :, None] + gaps[:, None] ** 2).reshape(buckets.shape)
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            buckets, costs = (
                np.take_along_axis(values, best_idx, axis=1)
                for values in (buckets, costs)
            )
        return buckets


def has_bucket_collision(
    indexed_buckets: np.ndarray, query_buckets: np.ndarray
) -> np.ndarray:
    """Check whether the query probes the indexed vector's primary bucket in any table."""
    return (indexed_buckets[..., :1] == query_buckets).any(axis=(-2, -1))


def sign_sketch(unit_vectors: np.ndarray) -> np.ndarray:
    """Pack ``SKETCH_BITS`` sign bits per vector. A pair's bits differ with probability angle/pi."""
    rotations = (
        rotate(unit_vectors, (_SKETCH_SEED, block))
        for block in range(SKETCH_BITS // NUM_AXES)
    )
    return np.packbits(
        np.hstack([rotated[:, :NUM_AXES] > 0 for rotated in rotations]), axis=1
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero vectors to unit length in float64, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def rotate(vectors: np.ndarray, seed: tuple[int, int]) -> np.ndarray:
    """Apply a pseudo-random rotation after zero-padding to a power of two >= ``NUM_AXES``."""
    num_vectors, dim = vectors.shape
    padded_dim = max(NUM_AXES, 1 << (dim - 1).bit_length())
    columns = np.zeros((padded_dim, num_vectors), np.float32)
    columns[:dim] = vectors.T
    for signs in np.random.default_rng(seed).choice([-1, 1], (3, padded_dim, 1)):
        columns *= (signs / math.sqrt(padded_dim)).astype(np.float32)
        for level in range(padded_dim.bit_length() - 1):
            halves = columns.reshape(-1, 2, num_vectors << level)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns.T
