"""Exhaustive top-k cosine search for sparse vectors that share terms with nearly all rows.

Similar rows, such as texts in the same language, share their frequent terms. Each cluster of rows
stores those terms in a dense matrix, and all other weights go into an inverted index. Clustering
affects only search speed: every weight is stored in one of the two structures.

The matrices are first multiplied in single precision. Rows that could still be in the top k, given
the worst-case rounding error, are then rescored exactly.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from reelforge.llm import arrays

# Sparse vectors in CSR layout: (terms, weights, offsets).
Vectors = tuple[np.ndarray, np.ndarray, np.ndarray]

# Weights are quantised to multiples of this step. Their products then sum exactly in any order, so
# cosine similarity does not depend on how queries are batched.
_WEIGHT_STEP = 2.0**-24
# Per-term bound on the relative error between two single-precision sums.
_ERROR_PER_TERM = 2.0**-23
# A term is stored densely if it occurs in more than 1/N of a cluster's rows (and more than N rows).
_DENSE_THRESHOLD_DIVISOR = 12
# A query with at most 1/N of a matrix's terms is multiplied by only the matching matrix rows.
_FULL_MATRIX_THRESHOLD = 20
_QUERY_BATCH_SIZE = 384
_ROW_BATCH_SIZE = 500

_N_CLUSTERS = 8
_CLUSTERING_TERMS = 384
_KMEANS_ITERATIONS = 8

# A posting is a double-precision weight with the row position packed into these unused low bits.
_POSITION_MASK = 2**29 - 1
# Posting lists are zero-padded to whole pages, which are faster to copy than individual postings.
_POSTINGS_PER_PAGE = 4


class ScanIndex:
    """An index of unit vectors with positive weights.

    Vectors are supplied in `batches`, and `doc_freqs` gives the number that contain each term.
    """

    def __init__(self, batches: Iterable[Vectors], doc_freqs: np.ndarray):
        vectors = _Rows(batches, doc_freqs.sum())
        cluster_members = _cluster_rows(vectors, doc_freqs)
        self._groups = [
            _RowCluster(vectors, rows, len(doc_freqs)) for rows in cluster_members
        ]
        self._in_a_matrix = np.any(
            [cluster.lines >= 0 for cluster in self._groups], axis=0
        )
        # A row's position is its index when the rows are ordered by cluster.
        self._row_at = np.concatenate(cluster_members)
        self._group_places = arrays.offsets_of([len(rows) for rows in cluster_members])
        self._pages, self._lists = self._invert_rare_terms(vectors, doc_freqs)

    def nearest_each(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield up to `k` nearest rows sharing a term with each query, and their cosine scores.

        Results are sorted by descending score, with ties broken by the lower row index.
        """
        for batch_start in range(0, len(offsets) - 1, _QUERY_BATCH_SIZE):
            bounds = offsets[batch_start : batch_start + _QUERY_BATCH_SIZE + 1]
            span = slice(bounds[0], bounds[-1])
            yield from self._search(
                terms[span], _quantise_weights(weights[span]), bounds - bounds[0], k
            )

    def _search(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        dense_idx = np.flatnonzero(self._in_a_matrix.take(terms))
        queries = (
            terms[dense_idx],
            weights[dense_idx],
            np.searchsorted(dense_idx, offsets),
        )
        scorers = [_CommonTerms(cluster, *queries) for cluster in self._groups]
        estimates = np.zeros((len(offsets) - 1, len(self._row_at)), np.float32)
        for scorer, (start, stop) in zip(scorers, pairwise(self._group_places)):
            scorer.estimate(estimates[:, start:stop])

        for query, sparse_scores in enumerate(self._rare_sums(terms, weights, offsets)):
            error_bound = int(offsets[query + 1] - offsets[query] + 4) * _ERROR_PER_TERM
            positions = _select_top_k_candidates(
                sparse_scores.astype(np.float32) + estimates[query], k, error_bound
            )
            scores = sparse_scores[positions]
            bounds = positions.searchsorted(self._group_places).tolist()
            for scorer, cluster_start, (start, stop) in zip(
                scorers, self._group_places, pairwise(bounds)
            ):
                if start < stop:
                    scores[start:stop] += scorer.sums(
                        query, positions[start:stop] - cluster_start
                    )
            rows = self._row_at[positions]
            top_k = np.lexsort((rows, -scores))[:k]
            yield rows[top_k], scores[top_k]

    def _rare_sums(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each query's partial dot products from the inverted index, by row position."""
        first_pages = self._lists[terms]
        n_pages = self._lists[terms + 1] - first_pages
        for span in map(slice, offsets[:-1].tolist(), offsets[1:].tolist()):
            postings = self._pages.take(
                arrays.concat_ranges(first_pages[span], n_pages[span]), 0
            ).ravel()
            positions = postings & _POSITION_MASK
            postings ^= positions
            products = postings.view(np.float64)
            products *= weights[span].repeat(_POSTINGS_PER_PAGE * n_pages[span])
            scores = np.zeros(len(self._row_at))
            np.add.at(scores, positions, products)
            yield scores

    def _invert_rare_terms(
        self, vectors: "_Rows", doc_freqs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Index the weights not stored densely; return posting pages and per-term page offsets."""
        posting_counts = doc_freqs.copy()
        for cluster in self._groups:
            posting_counts[cluster.lines >= 0] -= cluster.holders
        page_offsets = arrays.offsets_of(-(-posting_counts // _POSTINGS_PER_PAGE))
        postings = np.zeros(_POSTINGS_PER_PAGE * page_offsets[-1], np.int64)
        cursors = _POSTINGS_PER_PAGE * page_offsets
        for cluster, cluster_start in zip(self._groups, self._group_places):
            for row_idx, terms, weights in vectors.cells(cluster.rows):
                sparse_idx = np.flatnonzero(cluster.lines[terms] < 0)
                sparse_idx = sparse_idx[np.argsort(terms[sparse_idx], kind="stable")]
                unique_terms, counts = np.unique(terms[sparse_idx], return_counts=True)
                bits = weights[sparse_idx].astype(np.float64).view(np.int64)
                postings[arrays.concat_ranges(cursors[unique_terms], counts)] = (
                    bits + cluster_start + row_idx[sparse_idx]
                )
                cursors[unique_terms] += counts
        return postings.reshape(-1, _POSTINGS_PER_PAGE), page_offsets


class _Rows:
    """Sparse vectors in CSR layout, with quantised weights and `nnz` entries in total."""

    def __init__(self, batches: Iterable[Vectors], nnz: int):
        self._terms = np.empty(nnz, np.int32)
        self._weights = np.empty(nnz, np.float32)
        row_offsets = [0]
        for terms, weights, offsets in batches:
            span = slice(row_offsets[-1], row_offsets[-1] + len(terms))
            self._terms[span], self._weights[span] = terms, _quantise_weights(weights)
            row_offsets += (span.start + offsets[1:]).tolist()
        self._offsets = np.array(row_offsets)

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def take(self, rows: np.ndarray) -> Vectors:
        starts = self._offsets[rows]
        stops = self._offsets[rows + 1]
        spans = [slice(0), *map(slice, starts.tolist(), stops.tolist())]
        terms = np.concatenate([self._terms[span] for span in spans])
        weights = np.concatenate([self._weights[span] for span in spans])
        return terms, weights, arrays.offsets_of(stops - starts)

    def cells(
        self, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of entries in COO layout: (indices into `rows`, terms, weights)."""
        for batch_start in range(0, len(rows), _ROW_BATCH_SIZE):
            terms, weights, offsets = self.take(
                rows[batch_start : batch_start + _ROW_BATCH_SIZE]
            )
            yield batch_start + arrays.offsets_to_row_indices(offsets), terms, weights


class _RowCluster:
    """A cluster of `rows` whose frequent terms are stored in a dense term-by-vector `matrix`.

    `lines` maps each term to its matrix row, or -1, and `holders` counts the vectors containing
    each dense term. `transposed` stores each vector's weights contiguously for selective reads.
    """

    def __init__(self, vectors: _Rows, rows: np.ndarray, n_terms: int):
        doc_freqs = np.zeros(n_terms, np.int64)
        for _, terms, _ in vectors.cells(rows):
            np.add.at(doc_freqs, terms, 1)
        dense_terms = np.flatnonzero(
            doc_freqs
            > max(len(rows) // _DENSE_THRESHOLD_DIVISOR, _DENSE_THRESHOLD_DIVISOR)
        )
        self.rows = rows
        self.holders = doc_freqs[dense_terms]
        self.lines, self.matrix = _build_term_matrix(
            vectors, rows, dense_terms, n_terms
        )
        self.transposed = self.matrix.T.copy()


class _CommonTerms:
    """Scores a batch of queries on the terms in a cluster's dense matrix."""

    def __init__(
        self,
        cluster: _RowCluster,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
    ):
        matrix_rows = cluster.lines.take(terms)
        dense_idx = np.flatnonzero(matrix_rows >= 0)
        self._group = cluster
        self._lines = matrix_rows[dense_idx]
        self._weights = weights[dense_idx]
        self._offsets = np.searchsorted(dense_idx, offsets)

    def estimate(self, scores: np.ndarray) -> None:
        """Write single-precision dot products into `scores`, which must be zero-initialised."""
        matrix = self._group.matrix
        weights = self._weights.astype(np.float32)
        queries = np.zeros((len(scores), len(matrix)), np.float32)
        queries[arrays.offsets_to_row_indices(self._offsets), self._lines] = weights
        term_counts = np.diff(self._offsets)
        is_dense = term_counts > len(matrix) // _FULL_MATRIX_THRESHOLD
        scores[is_dense] = queries[is_dense] @ matrix
        for query in np.flatnonzero(~is_dense & (term_counts > 0)):
            span = slice(self._offsets[query], self._offsets[query + 1])
            weights[span].dot(matrix.take(self._lines[span], 0), out=scores[query])

    def sums(self, query: int, row_idx: np.ndarray) -> np.ndarray:
        """Return one query's exact dot products with the rows at these cluster-local indices."""
        span = slice(self._offsets[query], self._offsets[query + 1])
        rows = self._group.transposed.take(row_idx, 0)
        return rows.take(self._lines[span], 1).dot(self._weights[span])


def _build_term_matrix(
    vectors: _Rows, rows: np.ndarray, selected_terms: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a term-to-row lookup (-1 if absent) and the `selected_terms` by `rows` matrix."""
    term_to_row = np.full(n_terms, -1, np.int32)
    matrix = np.zeros((len(selected_terms), len(rows)), np.float32)
    term_to_row[selected_terms] = np.arange(len(selected_terms))
    for vector_idx, terms, weights in vectors.cells(rows):
        dense_idx = np.flatnonzero(term_to_row[terms] >= 0)
        matrix[term_to_row[terms[dense_idx]], vector_idx[dense_idx]] = weights[
            dense_idx
        ]
    return term_to_row, matrix


def _cluster_rows(vectors: _Rows, doc_freqs: np.ndarray) -> list[np.ndarray]:
    """Run spherical k-means on the most frequent terms and return each cluster's rows."""
    rows = np.arange(len(vectors))
    top_terms = np.argsort(-doc_freqs)[:_CLUSTERING_TERMS]
    _, points = _build_term_matrix(vectors, rows, top_terms, len(doc_freqs))
    labels = rows % _N_CLUSTERS
    for _ in range(_KMEANS_ITERATIONS):
        centroids = points @ np.eye(_N_CLUSTERS, dtype=np.float32)[labels]
        centroids /= np.maximum(np.linalg.norm(centroids, axis=0), _WEIGHT_STEP)
        labels = (points.T @ centroids).argmax(axis=1)
    return [rows[labels == label] for label in range(_N_CLUSTERS)]


def _select_top_k_candidates(
    estimates: np.ndarray, k: int, error_bound: float
) -> np.ndarray:
    """Return positions of positive estimates in the top k, allowing a relative `error_bound`."""
    if k >= len(estimates):
        return np.flatnonzero(estimates)
    # Prune by the k-th largest block maximum so that few estimates need sorting.
    block_starts = np.arange(0, len(estimates), max(1, len(estimates) // (8 * k)))
    lower_bound = np.sort(np.maximum.reduceat(estimates, block_starts))[-k]
    positions = np.flatnonzero(estimates > lower_bound * max(1 - error_bound, 0))
    if len(positions) <= k:
        return positions
    return positions[
        estimates[positions] > np.sort(estimates[positions])[-k] * (1 - error_bound)
    ]


def _quantise_weights(weights: np.ndarray) -> np.ndarray:
    return np.rint(weights / _WEIGHT_STEP) * _WEIGHT_STEP
