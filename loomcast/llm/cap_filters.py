"""Spherical-cap locality-sensitive filters, built from random product codes to support list decoding.

A unit vector passes a filter if its inner product with the filter's direction exceeds a threshold (`height`). Similar
vectors are likely to pass a common filter, while dissimilar ones rarely do. Each code applies a random rotation and
splits the dimensions into blocks of at most a few hundred codewords each. Every combination of one codeword per block
is a direction, so a code has millions of filters, but those that a vector passes can be enumerated from a few hundred
inner products with the codewords.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from loomcast.llm.arrays import HASH_BASE, mix64

MAX_CODEWORDS = 256
MIN_DIMENSION = 64
FILTERS_PER_VECTOR = 256
TRIAL_PAIRS = 2000


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, scaling by the largest magnitude first to avoid overflow when squaring."""
    vectors = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@dataclass(frozen=True)
class CapFilters:
    """A family of `codes` independent product codes. Codebooks are generated from the seed on demand."""

    dimension: int
    blocks: int
    codewords: int
    seed: int
    codes: int = 1
    height: float = 0.0

    @classmethod
    def tuned(
        cls,
        dimension: int,
        num_vectors: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> CapFilters:
        """Build filters under which a pair with cosine similarity `threshold` collides with probability `recall`.

        Each code has far more directions than `num_vectors`, so random collisions stay rare at any scale. The height
        is set so that half of all vectors pass at least one filter per code. Because rotations are random, collision
        probability depends only on cosine similarity, so the number of codes can be estimated from synthetic pairs,
        independently of the data.
        """
        num_directions = FILTERS_PER_VECTOR * max(num_vectors, MAX_CODEWORDS)
        blocks = math.ceil(math.log2(num_directions) / math.log2(MAX_CODEWORDS))
        dimension = blocks * math.ceil(max(dimension, MIN_DIMENSION) / blocks)
        filters = cls(
            dimension, blocks, math.ceil(num_directions ** (1 / blocks)), seed
        )

        left, orthogonal = normalize_rows(
            np.random.default_rng(seed).standard_normal((2, TRIAL_PAIRS, dimension))
        )
        orthogonal = normalize_rows(
            orthogonal - (orthogonal * left).sum(axis=1, keepdims=True) * left
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        codebook = filters.codebook(0)
        filters = replace(
            filters, height=float(np.median((left @ codebook).max(axis=2).sum(axis=0)))
        )
        matches = [
            set(zip(*filters.list_decode(side, codebook, 0))) for side in (left, right)
        ]
        num_collisions = len({pair for pair, _ in matches[0] & matches[1]})
        collision_prob = (
            max(num_collisions - 2 * math.sqrt(num_collisions), 1) / TRIAL_PAIRS
        )
        return replace(
            filters,
            codes=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)),
        )

    def codebook(self, code_index: int) -> np.ndarray:
        """Return the rotated codewords of one code, with shape (blocks, dimension, codewords)."""
        rng = np.random.default_rng([self.seed, code_index + 1])
        rotation = np.linalg.qr(rng.standard_normal((self.dimension, self.dimension)))[
            0
        ]
        codewords = normalize_rows(
            rng.standard_normal(
                (self.blocks, self.codewords, self.dimension // self.blocks)
            )
        )
        rotated = (
            codewords
            @ rotation.reshape(self.blocks, -1, self.dimension)
            / math.sqrt(self.blocks)
        )
        return np.ascontiguousarray(rotated.transpose(0, 2, 1), np.float32)

    def list_decode(
        self, unit_vectors: np.ndarray, codebook: np.ndarray, code_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and filter hashes for all filters of one code that the vectors pass.

        A partial combination of codewords is pruned unless the best codewords of the remaining blocks would take its
        score above the height, so the cost scales with the output size.
        """
        products = unit_vectors.astype(np.float32, copy=False) @ codebook
        max_products = products.max(axis=2)
        rows = np.flatnonzero(max_products.sum(axis=0) > self.height)
        partial_sums = np.zeros(len(rows), np.float32)
        filter_hashes = np.full(len(rows), code_index, np.uint64)
        for block in range(self.blocks):
            cutoffs = (
                self.height - partial_sums - max_products[block + 1 :, rows].sum(axis=0)
            )
            prefix_indices, codeword_indices = np.nonzero(
                products[block, rows] > cutoffs[:, None]
            )
            rows = rows[prefix_indices]
            partial_sums = (
                partial_sums[prefix_indices] + products[block, rows, codeword_indices]
            )
            filter_hashes = mix64(
                filter_hashes[prefix_indices] * HASH_BASE
                + codeword_indices.astype(np.uint64)
                + 1
            )
        return rows, filter_hashes.view(np.int64)
