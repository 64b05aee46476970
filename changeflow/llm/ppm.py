"""Prediction by partial matching (PPM; Cleary and Witten, 1984) with a static model.

A byte is encoded in the longest context in which it was observed. Each longer context first emits
an escape, whose count is its number of distinct bytes (method C), and those bytes are excluded from
the shorter contexts. Below the empty context, the remaining bytes are uniformly distributed. The
probabilities of all 256 bytes therefore sum to one, and code lengths match a real compressor's.
"""

from typing import NamedTuple

import numpy as np

from changeflow.llm.arrays import run_starts
from changeflow.llm.byte_grams import lookup_sorted, ngram_suffixes


class _Level(NamedTuple):
    """The sorted contexts and n-grams at one depth of a context tree.

    Attributes:
        grams: N-grams, each a context followed by one byte.
        counts: Occurrence count of each n-gram.
        contexts: Tree nodes. A node's parent is its context without the oldest byte.
        totals: Sum of the counts for each node.
        distinct: Number of distinct bytes observed after each node.
        in_parent: Sum of the parent's counts for this node's bytes, excluded after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    in_parent: np.ndarray


class ContextTree:
    """A tree of contexts up to ``depth`` bytes, built from counts of ``depth + 1``-byte n-grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, depth: int) -> None:
        self.training_bytes = int(counts.sum())
        self._levels: list[_Level] = []
        for order in range(depth + 1):
            suffixes, inverse = np.unique(
                ngram_suffixes(grams, order + 1), return_inverse=True
            )
            suffix_counts = parent_counts = np.bincount(inverse, counts).astype(
                np.int32
            )
            if order:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, ngram_suffixes(suffixes, order))
                ]
            context_starts = run_starts(suffixes >> 8)
            self._levels.append(
                _Level(
                    grams=suffixes,
                    counts=suffix_counts,
                    contexts=suffixes[context_starts] >> 8,
                    totals=np.add.reduceat(suffix_counts, context_starts),
                    distinct=np.diff(context_starts, append=len(suffixes)),
                    in_parent=np.add.reduceat(parent_counts, context_starts),
                )
            )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        probs = np.ones(len(grams))
        pending_rows = np.arange(len(grams))
        excluded_count = excluded_bytes = np.zeros(len(grams), np.int64)
        for order, level in reversed(list(enumerate(self._levels))):
            suffixes = ngram_suffixes(grams[pending_rows], order + 1)
            node_idx, has_node = lookup_sorted(level.contexts, suffixes >> 8)
            gram_idx, is_seen = lookup_sorted(level.grams, suffixes)
            escape_counts = has_node * level.distinct[node_idx] - excluded_bytes
            total_counts = level.totals[node_idx] - excluded_count + escape_counts
            emits_symbol = escape_counts > 0
            symbol_counts = np.where(is_seen, level.counts[gram_idx], escape_counts)
            probs[pending_rows[emits_symbol]] *= (
                symbol_counts[emits_symbol] / total_counts[emits_symbol]
            )

            pending_rows = pending_rows[~is_seen]
            node_idx = node_idx[~is_seen]
            has_node = has_node[~is_seen]
            excluded_count = has_node * level.in_parent[node_idx]
            excluded_bytes = has_node * level.distinct[node_idx]
        probs[pending_rows] /= 256 - excluded_bytes
        return -np.log2(probs)
