"""Latent semantic indexing of benchmark passages (Deerwester et al., 1990).

The latent space is spanned by the top right singular vectors of the benchmark's passage-term matrix,
computed by randomised SVD (Halko, Martinsson and Tropp, 2011). The matrix stays partitioned, and Spark sums
its products with tall-and-skinny matrices. Corpus passages are then projected into the space as queries.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starload.llm.leakage.passages import (
    NUM_TERMS,
    passage_terms,
    sum_by_term,
    normalized_tfidf,
)

_OVERSAMPLING = 8
_POWER_ITERATIONS = 2
_PROJECTION_BATCH_SIZE = 32
_COSINES_PER_BATCH = 1 << 19


class LatentSpace(NamedTuple):
    """A linear projection of TF-IDF vectors into a low-dimensional space."""

    idf: np.ndarray
    row_of_term: np.ndarray
    """Row of ``basis`` for each term. Terms absent from the benchmark map to row 0, which is all zeros."""
    basis: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project each passage's normalized TF-IDF vector into the latent space."""
        rows = self.row_of_term[terms]
        weights = normalized_tfidf(terms, self.idf)[:, None, :]
        embeddings = np.empty((len(terms), 1, self.basis.shape[1]), np.float32)
        for start in range(0, len(terms), _PROJECTION_BATCH_SIZE):
            batch = slice(start, start + _PROJECTION_BATCH_SIZE)
            np.matmul(
                weights[batch],
                self.basis.take(rows[batch], axis=0),
                out=embeddings[batch],
            )
        return embeddings[:, 0]


def randomised_svd(
    texts: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, rank: int
) -> LatentSpace:
    """Fit a latent space of at most ``rank`` dimensions. All passage terms must be in ``vocabulary``."""
    term_to_row = np.zeros(NUM_TERMS, np.int32)
    term_to_row[vocabulary] = 1 + np.arange(len(vocabulary))

    def build_space(basis: np.ndarray) -> LatentSpace:
        return LatentSpace(idf, term_to_row, np.pad(basis, [(1, 0), (0, 0)]))

    shape = len(vocabulary), min(rank + _OVERSAMPLING, len(vocabulary))
    product = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(_POWER_ITERATIONS + 1):
        orthonormal_basis = np.linalg.qr(product).Q
        product = _gram_product(texts, build_space(orthonormal_basis))[1:]
    eigenvalues, eigenvectors = np.linalg.eigh(orthonormal_basis.T @ product)
    top_indices = np.flatnonzero(eigenvalues > 1e-5 * eigenvalues[-1])[::-1][:rank]
    return build_space(orthonormal_basis @ eigenvectors[:, top_indices])


def _gram_product(texts: DataFrame, space: LatentSpace) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where each row of ``A`` is a passage's normalized TF-IDF vector."""

    def compute_partial_product(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        product = np.zeros_like(space.basis)
        for terms in passage_terms(batches):
            embeddings = space.project(terms)
            for rows, weights in zip(
                space.row_of_term[terms].T, normalized_tfidf(terms, space.idf).T
            ):
                np.add.at(product, rows, weights[:, None] * embeddings)
        return product

    return sum_by_term(texts, compute_partial_product, space.basis.shape)


class LatentIndex(NamedTuple):
    """An index of passage embeddings for cosine similarity search."""

    space: LatentSpace
    points: np.ndarray

    @classmethod
    def of(cls, space: LatentSpace, terms: np.ndarray) -> Self:
        """Build the index, rescaling for the norm lost in projection so that an exact copy has cosine 1."""
        embeddings = space.project(terms)
        return cls(
            space,
            embeddings
            / np.maximum(np.square(embeddings).sum(axis=1, keepdims=True), 1e-12),
        )

    def cosines(self, terms: np.ndarray, match_ids: np.ndarray) -> np.ndarray:
        """Estimate the cosine similarity between each query passage and its paired indexed passage."""
        return np.vecdot(self.space.project(terms), self.points[match_ids])

    def search(
        self, terms: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query passage, indexed passage, estimated cosine) for pairs at or above ``min_cosine``."""
        batch_size = max(_COSINES_PER_BATCH // max(self.points.shape), 1)
        for start in range(0, len(terms), batch_size):
            cosines = (
                self.space.project(terms[start : start + batch_size]) @ self.points.T
            ).ravel()
            hits = np.flatnonzero(cosines >= min_cosine)
            query_ids, match_ids = np.divmod(hits, len(self.points))
            yield from zip(
                (start + query_ids).tolist(), match_ids.tolist(), cosines[hits].tolist()
            )
