"""Prefix filtering and exact Jaccard verification for a bounded block of shingle sets in a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from cabinpulse.llm.batches import sizes_to_offsets, splitmix64


class ShingleBlock:
    """Non-empty sets of shingle hashes, with their prefixes under ``n_orders`` hash orderings.

    Two sets with a Jaccard similarity of at least ``percent`` share a prefix token under every
    global ordering, so additional orderings only prune false positives.
    """

    def __init__(self, shingle_sets: Sequence[np.ndarray], percent: int, n_orders: int):
        self._percent = percent
        self._sizes = np.array(list(map(len, shingle_sets)))
        unique_hashes, token_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sets = np.split(
            token_ids.astype(np.int32), sizes_to_offsets(self._sizes)[1:-1]
        )
        self._marks = np.zeros(len(unique_hashes), bool)
        max_unmatched = self._sizes * (100 - percent) // 100
        self._prefixes = []
        for seed in range(n_orders):
            sort_keys = splitmix64(unique_hashes.view(np.uint64), seed)
            self._prefixes.append(
                [
                    ids[sort_keys[ids].argpartition(n)[: n + 1]]
                    for ids, n in zip(self._sets, max_unmatched)
                ]
            )

    def links(
        self, block_ids: np.ndarray, labels: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index with the indices of later sets that meet the threshold.

        If ``block_ids`` contains two blocks, only cross-block pairs are compared. Pairs with equal
        ``labels`` are skipped, and the caller may merge labels between iterations.
        """
        is_cross_block = block_ids.min() != block_ids.max()
        for index in range(len(self._sets) - 1):
            candidates = np.arange(index + 1, len(self._sets))
            if is_cross_block:
                candidates = candidates[block_ids[candidates] != block_ids[index]]
            if labels is not None:
                candidates = candidates[labels[candidates] != labels[index]]
            if len(candidates):
                yield index, self.verified(index, self.candidates(index, candidates))

    def candidates(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the length and prefix filters against set ``index``."""
        size = self._sizes[index]
        sizes = self._sizes[candidates]
        candidates = candidates[
            100 * np.minimum(size, sizes) >= self._percent * np.maximum(size, sizes)
        ]
        for prefixes in self._prefixes:
            candidates = candidates[self._overlaps(prefixes, index, candidates) > 0]
        return candidates

    def verified(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact similarity to set ``index`` meets the threshold."""
        intersection_sizes = self._overlaps(self._sets, index, candidates)
        union_sizes = self._sizes[index] + self._sizes[candidates] - intersection_sizes
        return candidates[100 * intersection_sizes >= self._percent * union_sizes]

    def _overlaps(
        self, token_sets: list[np.ndarray], index: int, candidates: np.ndarray
    ) -> np.ndarray:
        if not len(candidates):
            return np.zeros(0, np.int64)
        candidate_sets = [token_sets[candidate] for candidate in candidates.tolist()]
        self._marks[token_sets[index]] = True
        hits = self._marks[np.concatenate(candidate_sets)]
        self._marks[token_sets[index]] = False
        return np.add.reduceat(
            hits, sizes_to_offsets(list(map(len, candidate_sets)))[:-1], dtype=np.int64
        )
