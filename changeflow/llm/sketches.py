"""Shingle sets, bottom-k sketches, and similarity search within a bounded block of sets.

Each set is stored as a sorted array of 64-bit shingle hashes, so its sketch is a prefix of it.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changeflow.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_words,
    totals,
    window_hashes,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        percent: Minimum Jaccard similarity, in percent, for two shingle sets to be near-duplicates.
        sketch_size: Number of smallest hash values retained in each sketch.
        miss_rate: Maximum probability that the sketches miss a near-duplicate pair. There are no
            false negatives when the union of the two sets fits in a sketch.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_rate: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 1 to 100 percent"
            )
        if self.least_matches < 1:
            raise ValueError(
                "the sketch is too small for this similarity and miss rate"
            )

    @cached_property
    def least_matches(self) -> int:
        """Minimum number of values that a near-duplicate pair shares in a full union sketch.

        A pair falls below this bound with probability at most ``miss_rate``.
        """
        size = self.sketch_size
        threshold = self.percent / 100
        binomial_pmf = (
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        return sum(
            tail_prob <= self.miss_rate for tail_prob in accumulate(binomial_pmf)
        )

    def least_overlap(self, set_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum sketch overlap with any near-duplicate, for each set size."""
        min_shared = -(-set_sizes * self.percent // 100)
        max_unshared = set_sizes * (100 - self.percent) // self.percent
        return np.minimum(
            min_shared, np.maximum(self.least_matches, self.sketch_size - max_unshared)
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so shingles don't cross text boundaries and short texts fill one shingle.
    starts = words.offsets + (width - 1) * np.arange(len(words.offsets))
    padded = np.zeros(starts[-1], np.uint64)
    word_counts = np.diff(words.offsets)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()
    hashes = window_hashes(padded, width).view(np.int64)
    ends = starts[:-1] + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _distinct(hashes[start:end])
        for start, end in zip(starts[:-1], ends, strict=True)
    ]


class SetBlock:
    """An in-memory block of non-empty sets, with an inverted index over their sketch values."""

    def __init__(
        self, values: np.ndarray, offsets: np.ndarray, similarity: SimilarityConfig
    ) -> None:
        self._values = values
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._similarity = similarity
        self._retained = np.minimum(self._sizes, similarity.sketch_size)
        self._least_overlap = similarity.least_overlap(self._sizes)
        sketch_values = values[concat_ranges(self._starts, self._retained)]
        order = np.argsort(sketch_values)
        self._listed, self._members = (
            sketch_values[order],
            parent_indices(lengths_to_offsets(self._retained))[order],
        )

    def linked(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        """Return the indices of the ``eligible`` sets that are near-duplicates of set ``probe``."""
        probe_values = self._values[
            self._starts[probe] : self._starts[probe] + self._sizes[probe]
        ]
        sketch = probe_values[: self._retained[probe]]
        min_overlap = np.maximum(self._least_overlap, self._least_overlap[probe])
        candidates = np.flatnonzero(eligible & (self._overlaps(sketch) >= min_overlap))
        if len(candidates):
            candidates = candidates[
                self._union_matches(sketch, candidates) >= min_overlap[candidates]
            ]
        return (
            candidates[self._are_similar(probe_values, candidates)]
            if len(candidates)
            else candidates
        )

    def _overlaps(self, sketch: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self._listed, sketch)
        lengths = np.searchsorted(self._listed, sketch, "right") - starts
        return np.bincount(
            self._members[concat_ranges(starts, lengths)], minlength=len(self._sizes)
        )

    def _union_matches(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the shared values in each pair's union sketch. Their fraction estimates Jaccard."""
        lengths = self._retained[candidates]
        offsets, probe_rank, is_shared = self._search(sketch, candidates, lengths)
        unshared_cumsum = lengths_to_offsets(~is_shared)
        union_rank = (
            probe_rank
            + unshared_cumsum[:-1]
            - np.repeat(unshared_cumsum[offsets[:-1]], lengths)
        )
        return totals(is_shared & (union_rank < self._similarity.sketch_size), offsets)

    def _are_similar(
        self, probe_values: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        offsets, _, is_shared = self._search(
            probe_values, candidates, self._sizes[candidates]
        )
        n_shared = totals(is_shared, offsets)
        return 100 * n_shared >= self._similarity.percent * (
            len(probe_values) + self._sizes[candidates] - n_shared
        )

    def _search(
        self, probe_values: np.ndarray, candidates: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up candidate prefixes in ``probe_values``; return offsets, ranks and match mask."""
        candidate_values = self._values[
            concat_ranges(self._starts[candidates], lengths)
        ]
        probe_rank = np.searchsorted(probe_values, candidate_values)
        return (
            lengths_to_offsets(lengths),
            probe_rank,
            probe_values.take(probe_rank, mode="clip") == candidate_values,
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
