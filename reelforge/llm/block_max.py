"""Exact top-k inner products of sparse vectors with a block-max index (Ding and Suel, 2011)."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from reelforge.llm import arrays


class BlockMaxIndex:
    """Inverted index over vectors with positive weights, split into fixed blocks of rows.

    Each posting list stores its maximum weight per block, giving an upper bound on the scores in
    that block. A search visits blocks by descending bound and prunes those below the k-th score.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        block_rows: int = 64,
    ):
        self._block_rows = block_rows
        self._n_blocks = (len(offsets) - 1) // block_rows + 1
        term_order = np.argsort(terms, kind="stable")
        blocks, self._rows_in_block = np.divmod(
            arrays.offsets_to_row_indices(offsets)[term_order], block_rows
        )
        self._weights = weights[term_order]
        # A run is the part of a term's posting list that falls within one block.
        self._runs = arrays.run_offsets(
            terms[term_order].astype(np.int64) * self._n_blocks + blocks
        )
        run_starts = self._runs[:-1]
        self._run_terms = terms[term_order][run_starts]
        self._run_blocks = blocks[run_starts]
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to `k` top-scoring rows that share a term with the query, and their scores.

        Results are sorted by descending score, with ties broken by ascending row index.
        """
        starts, stops = (
            self._run_terms.searchsorted(terms, side) for side in ("left", "right")
        )
        runs = arrays.concat_ranges(starts, stops - starts)
        query_weights = np.repeat(weights, stops - starts)
        upper_bounds = np.bincount(
            self._run_blocks[runs], query_weights * self._run_maxima[runs]
        )
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            batch_rows, batch_scores = self._score_blocks(
                pending_blocks[:batch_size], runs, query_weights
            )
            rows = np.concatenate([rows, batch_rows])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return rows, scores

    def nearest_each(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the result of `nearest` for each query in a batch."""
        empty_result = np.empty(0, np.int64), np.empty(0)
        for start, stop in pairwise(offsets):
            yield (
                self.nearest(terms[start:stop], weights[start:stop], k)
                if stop > start
                else empty_result
            )

    def _score_blocks(
        self, blocks: np.ndarray, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        block_to_slot = np.full(self._n_blocks, -1)
        block_to_slot[blocks] = np.arange(len(blocks))
        slots = block_to_slot[self._run_blocks[runs]]
        runs = runs[slots >= 0]
        query_weights = query_weights[slots >= 0]
        slots = slots[slots >= 0]

        run_lengths = self._runs[runs + 1] - self._runs[runs]
        postings = arrays.concat_ranges(self._runs[runs], run_lengths)
        score_indices = (
            np.repeat(slots * self._block_rows, run_lengths)
            + self._rows_in_block[postings]
        )
        scores = np.bincount(
            score_indices,
            np.repeat(query_weights, run_lengths) * self._weights[postings],
        )
        nonzero_indices = np.flatnonzero(scores)
        slot, row_in_block = np.divmod(nonzero_indices, self._block_rows)
        return blocks[slot] * self._block_rows + row_in_block, scores[nonzero_indices]
