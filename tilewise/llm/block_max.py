"""A block-max inverted index for exact nearest-neighbour search over sparse, non-negative vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tilewise.runtime import register_pickle_by_value

BLOCK_EXAMPLES = 64

register_pickle_by_value(__name__)


class BlockMaxIndex(NamedTuple):
    """Posting lists sorted by term and example. A run holds one term's postings within one block of examples."""

    examples: np.ndarray
    weights: np.ndarray
    run_starts: np.ndarray
    first_runs: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray

    @classmethod
    def build(
        cls, examples: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> BlockMaxIndex:
        """Index the entries of a sparse matrix whose rows are the examples."""
        order = np.lexsort((examples, terms))
        examples = examples[order]
        terms = terms[order]
        weights = weights[order]
        blocks = examples // BLOCK_EXAMPLES
        starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        maxima = np.maximum.reduceat(weights, starts)
        first_runs = terms[starts].searchsorted(np.arange(terms.max(initial=0) + 2))
        return cls(
            examples,
            weights,
            np.append(starts, len(terms)),
            first_runs,
            blocks[starts],
            maxima,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` top-scoring examples that share a term with the query, and their inner products.

        Results are sorted by descending score, then by example index. The maxima give an upper bound on each block's
        scores. Blocks are scored in descending order of that bound, in batches that grow eightfold, until no
        remaining block can change the result.
        """
        runs, sizes = _expand_ranges(
            *(self.first_runs.take(terms + offset, mode="clip") for offset in (0, 1))
        )
        blocks = self.run_blocks[runs]
        run_weights = weights.repeat(sizes)
        upper_bounds = np.bincount(blocks, run_weights * self.run_maxima[runs])
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_k = np.empty(0, np.int64)
        scores = np.zeros(len(upper_bounds) * BLOCK_EXAMPLES)
        batch_size = 3
        while len(pending_blocks):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending_blocks[:batch_size]] = True
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 8 * batch_size
            selected = np.flatnonzero(in_batch[blocks])
            postings, sizes = _expand_ranges(
                self.run_starts[runs[selected]], self.run_starts[runs[selected] + 1]
            )
            partial_scores = (
                run_weights[selected].repeat(sizes) * self.weights[postings]
            )
            scores += np.bincount(self.examples[postings], partial_scores, len(scores))
            threshold = np.partition(scores, -k)[-k] if k <= len(scores) else 0
            top_k = np.flatnonzero(scores >= threshold if threshold else scores)
            top_k = top_k[np.argsort(-scores[top_k], kind="stable")[:k]]
            may_win_tie = (upper_bounds[pending_blocks] == threshold) & (
                pending_blocks * BLOCK_EXAMPLES < top_k[-1]
            )
            pending_blocks = pending_blocks[
                (upper_bounds[pending_blocks] > threshold) | may_win_tie
            ]
        return top_k, scores[top_k]


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of the ``[start, stop)`` ranges and the size of each range."""
    sizes = stops - starts
    offsets = (stops - sizes.cumsum()).repeat(sizes)
    return offsets + np.arange(len(offsets)), sizes
