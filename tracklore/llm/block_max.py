"""Exact top-k inner product search over sparse non-negative vectors, using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), with MaxScore ordering to
suit queries with hundreds of terms. A search first accumulates scores from the short posting lists of rare terms. Long
posting lists, which would dominate the cost, store their maximum weight per block of vectors. This gives an upper bound
on their contribution, so their weights are only read for blocks that can still reach the top k.

Weights are quantized to fixed-point values whose products sum without rounding error. Scores are therefore independent
of summation order and of the other queries in the batch.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tracklore.llm.arrays import lengths_to_bounds, range_indexes

NOT_FOUND = -1

# A posting list is long if it covers more than this fraction of the vectors. Affects performance only, not results.
_LONG_POSTINGS_FRACTION = 1 / 16
# Target number of scores per batch.
_CHUNK_SIZE = 1 << 18
_VECTOR_UNIT, _QUERY_UNIT = 2.0**-24, 2.0**-16


class Vectors(NamedTuple):
    """Sparse vectors in CSR layout: vector ``i`` has distinct ``terms`` with ``weights`` at ``bounds[i]:bounds[i + 1]``."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def part(self, start: int, end: int) -> "Vectors":
        entries = slice(self.bounds[start], self.bounds[end])
        return Vectors(
            self.terms[entries],
            self.weights[entries],
            self.bounds[start : end + 1] - self.bounds[start],
        )


class BlockMaxIndex:
    """Inverted index over vectors with weights of at most 1. More blocks are pruned when adjacent vectors are similar."""

    def __init__(self, vectors: Vectors, dimensions: int, block: int = 64):
        terms = vectors.terms
        weights = _quantize(vectors.weights, _VECTOR_UNIT)
        vector_ids = vectors.owners()
        doc_freqs = np.bincount(terms, minlength=dimensions)
        num_vectors = len(vectors.bounds) - 1
        is_long = doc_freqs > _LONG_POSTINGS_FRACTION * num_vectors
        num_blocks = max(1, -(-num_vectors // block))
        self._columns = np.where(is_long, np.cumsum(is_long) - 1, NOT_FOUND).astype(
            np.int32
        )

        in_long = is_long[terms]
        self._blocks = np.zeros((num_blocks, is_long.sum(), block), np.float32)
        self._blocks[
            vector_ids[in_long] // block,
            self._columns[terms[in_long]],
            vector_ids[in_long] % block,
        ] = weights[in_long]
        self._maxima = self._blocks.max(axis=2).T.astype(np.float64)
        squared_norms = np.bincount(
            vector_ids[in_long], weights[in_long] ** 2, num_blocks * block
        )
        self._norms = np.sqrt(squared_norms).reshape(num_blocks, block) + _VECTOR_UNIT

        short_idx = np.flatnonzero(~in_long)[np.argsort(terms[~in_long], kind="stable")]
        self._bounds = lengths_to_bounds(doc_freqs * ~is_long).astype(np.int32)
        self._vectors = vector_ids[short_idx].astype(np.int32)
        self._weights = weights[short_idx].astype(np.float32)

    def search(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` vectors sharing a term with each query, one row per query.

        Ties are broken by lowest ID. Rows are padded with ``NOT_FOUND`` and scores of 0.
        """
        num_queries = len(queries.bounds) - 1
        batch_size = max(1, _CHUNK_SIZE // self._norms.size)
        top_ids = np.full((num_queries, k), NOT_FOUND)
        top_scores = np.zeros((num_queries, k))
        for start, end in pairwise([*range(0, num_queries, batch_size), num_queries]):
            query_ids, vector_ids, scores = self._contenders(
                queries.part(start, end), k
            )
            order = np.lexsort([vector_ids, -scores, query_ids])
            rank = np.arange(len(order)) - np.searchsorted(query_ids, query_ids)
            top_idx = order[rank < k]
            output_idx = (start + query_ids[rank < k], rank[rank < k])
            top_ids[output_idx], top_scores[output_idx] = (
                vector_ids[top_idx],
                scores[top_idx],
            )
        return top_ids, top_scores

    def _contenders(
        self, queries: Vectors, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query IDs, vector IDs and scores of each query's top ``k``, including ties, ordered by query."""
        query_ids = queries.owners()
        columns = self._columns[queries.terms]
        num_queries = len(queries.bounds) - 1
        weights = _quantize(queries.weights, _QUERY_UNIT)
        in_long = columns != NOT_FOUND
        query_matrix = np.zeros((num_queries, len(self._maxima)))
        query_matrix[query_ids[in_long], columns[in_long]] = weights[in_long]
        acc = self._sum_postings(
            query_ids[~in_long], queries.terms[~in_long], weights[~in_long], num_queries
        )

        # For blocks of dissimilar vectors, the product of the norms (Cauchy-Schwarz) is the tighter upper bound.
        norm_bounds = (
            acc + self._norms * np.linalg.norm(query_matrix, axis=1)[:, None, None]
        ).max(axis=2)
        upper_bounds = np.minimum(
            acc.max(axis=2) + query_matrix @ self._maxima, norm_bounds
        )
        scores = acc.reshape(num_queries, -1)
        top_scores = np.full((num_queries, k), np.finfo(float).tiny)
        thresholds = np.sort(np.hstack([top_scores, acc.max(axis=2)]))[:, -k]
        for block in np.argsort(-upper_bounds.sum(axis=0)):
            active = np.flatnonzero(
                upper_bounds[:, block] >= np.maximum(thresholds, top_scores[:, 0])
            )
            acc[active, block] = exact_scores = (
                acc[active, block] + query_matrix[active] @ self._blocks[block]
            )
            top_scores[active] = np.sort(np.hstack([top_scores[active], exact_scores]))[
                :, -k:
            ]
        hit_query_ids, hit_vector_ids = np.nonzero(scores >= top_scores[:, :1])
        return hit_query_ids, hit_vector_ids, scores[hit_query_ids, hit_vector_ids]

    def _sum_postings(
        self,
        query_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        num_queries: int,
    ) -> np.ndarray:
        """Accumulate partial scores from the short posting lists for each query-vector pair, grouped by block."""
        starts = self._bounds[terms]
        ends = self._bounds[terms + 1]
        postings = range_indexes(starts, ends)
        lengths = ends - starts
        flat_idx = np.repeat(query_ids * self._norms.size, lengths)
        products = np.repeat(weights, lengths)
        flat_idx += self._vectors[postings]
        products *= self._weights[postings]
        partial_scores = np.bincount(
            flat_idx, products, num_queries * self._norms.size
        ).astype(np.float64, copy=False)
        return partial_scores.reshape(num_queries, *self._norms.shape)


def _quantize(weights: np.ndarray, step: float) -> np.ndarray:
    return np.rint(weights.astype(np.float64) / step) * step
