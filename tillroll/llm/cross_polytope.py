"""Cross-polytope LSH (Andoni et al., 2015): randomly rotate a vector and hash it to the nearest signed axis.

Each rotation is approximated by three rounds of random sign flips and a fast Hadamard transform. A bucket ID combines
several such hashes. Each vector has one home bucket per table, and also probes the next closest buckets (multi-probe).
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np

AXES = 64
HASH_BITS = 7
# Bit offset of the table index in a bucket ID. The lower bits hold the hashes.
TABLE_SHIFT = 49
ROTATION_ROUNDS = 3
# Buckets per vector, high enough to keep random collisions rare.
SPARSITY = 64


@dataclass(frozen=True)
class HashFamily:
    tables: int
    hashes: int
    probes: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket IDs with shape (vectors, tables, probes). The first probe is the vector's home bucket."""
        return self.nearest_buckets(
            self._rotated(vectors).reshape(-1, self.tables, self.hashes, AXES)
        )

    def nearest_buckets(self, rotated: np.ndarray) -> np.ndarray:
        """Compute ``buckets`` from rotated coordinates with shape (vectors, tables, hashes, axes)."""
        axes = _nearest_axes(rotated, self.probes)
        coordinates = np.take_along_axis(rotated, axes, -1)
        vertices = 2 * axes + (coordinates < 0)
        penalties = (np.abs(coordinates[..., :1]) - np.abs(coordinates)) ** 2
        # Prune rank combinations that are dominated by too many others to be among the top probes.
        combinations = itertools.product(range(self.probes), repeat=self.hashes)
        ranks = np.array(
            [
                combo
                for combo in combinations
                if math.prod(rank + 1 for rank in combo) <= self.probes
            ]
        )
        hash_idx = np.arange(self.hashes)
        best = np.argsort(
            penalties[..., hash_idx, ranks].sum(axis=-1), axis=-1, kind="stable"
        )[..., : self.probes]
        bucket_ids = (vertices[..., hash_idx, ranks] << HASH_BITS * hash_idx).sum(
            axis=-1
        )
        return (
            np.take_along_axis(bucket_ids, best, -1)
            | np.arange(self.tables)[:, None] << TABLE_SHIFT
        )

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        num_vectors, dim = vectors.shape
        padded_dim = max(AXES, 1 << (dim - 1).bit_length())
        output_dim = self.tables * self.hashes * AXES
        shape = (ROTATION_ROUNDS, padded_dim, math.ceil(output_dim / padded_dim), 1)
        rotated = np.zeros((padded_dim, 1, num_vectors), np.float32)
        rotated[:dim, 0] = vectors.T
        for signs in np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), shape
        ):
            rotated = hadamard(rotated * signs)
        return rotated.transpose(2, 1, 0).reshape(num_vectors, -1)[:, :output_dim]


def choose_family(
    num_vectors: int, min_cosine: float, recall: float, probes: int, trials: int = 4000
) -> HashFamily:
    """Choose the hash count for ``num_vectors`` and the table count needed to reach ``recall`` at ``min_cosine``.

    The per-table collision probability is estimated from random pairs. More similar pairs have higher recall.
    """
    num_hashes = math.ceil(math.log2(max(num_vectors, 1) * SPARSITY) / HASH_BITS)
    samples, noise = np.random.default_rng(0).standard_normal(
        (2, trials, 1, num_hashes, AXES), np.float32
    )
    neighbours = min_cosine * samples + math.sqrt(1 - min_cosine**2) * noise
    left, right = (
        HashFamily(1, num_hashes, probes).nearest_buckets(side)[:, 0]
        for side in (samples, neighbours)
    )
    collisions = np.count_nonzero(
        probes_home_bucket(left, right) | probes_home_bucket(right, left)
    )
    num_tables = math.ceil(
        math.log1p(-recall) / math.log1p(-(collisions + 1) / (trials + 2))
    )
    return HashFamily(num_tables, num_hashes, probes)


def probes_home_bucket(
    query_buckets: np.ndarray, candidate_buckets: np.ndarray
) -> np.ndarray:
    """Check whether each query probes its paired candidate's home bucket, given their buckets in one table."""
    return np.logical_or.reduce(
        [probe == candidate_buckets[:, 0] for probe in query_buckets.T]
    )


def hadamard(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    result = np.ascontiguousarray(values / math.sqrt(len(values)))
    buffer = np.empty_like(result)
    for level in range(len(values).bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        combined = buffer.reshape(1 << level, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=combined[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=combined[:, 1])
        result, buffer = buffer, result
    return result


def _nearest_axes(rotated: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` axes by absolute coordinate. Ties are broken deterministically by lowest index."""
    magnitudes = np.abs(rotated, order="C").reshape(-1, AXES)
    rows = np.arange(len(magnitudes))
    axes = np.empty((len(magnitudes), k), np.int64)
    for rank in range(k):
        axes[:, rank] = magnitudes.argmax(axis=1)
        magnitudes[rows, axes[:, rank]] = -1
    return axes.reshape(*rotated.shape[:-1], k)
