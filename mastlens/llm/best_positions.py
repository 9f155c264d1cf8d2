"""Top-k search on one shard by the Best Position Algorithm with direct access (Akbarinia, Pacitti and Valduriez, 2007).

Each term has a posting list sorted by descending impact. A document found in one list is looked up in all others, and
every accessed position is marked as seen. A list's best position is the end of its contiguous prefix of seen positions,
which these lookups can extend past the last position read. No unseen document can score more than the sum of the
impacts just after the best positions, so the search terminates once that upper bound is strictly below the k-th score.
Reading always resumes from the best position, and no position is accessed twice.
"""

from typing import NamedTuple

import numpy as np

from mastlens.llm.arrays import distinct, offsets_of, concat_ranges

# Number of positions read from each list in the first iteration. The stride doubles after each iteration.
_INITIAL_STRIDE = 2


class Ranking(NamedTuple):
    """The current top-k documents, sorted by descending score and then ascending key."""

    scores: np.ndarray = np.zeros(0, np.int64)
    keys: np.ndarray = np.zeros(0, np.int64)

    def merged(self, scores: np.ndarray, keys: np.ndarray, top: int) -> "Ranking":
        """Merge in additional documents and return a ranking of the ``top`` highest-scoring ones."""
        scores = np.append(self.scores, scores)
        keys = np.append(self.keys, keys)
        top_indices = np.lexsort((keys, -scores))[:top]
        return Ranking(scores[top_indices], keys[top_indices])

    def least_score(self, top: int) -> int:
        """Return the minimum score needed to enter the ranking. A tied document can still win with a smaller key."""
        return int(self.scores[-1]) if len(self.scores) == top else 1


class ImpactLists:
    """Concatenated impact-ordered posting lists. Each ends in a zero-impact sentinel that is never marked as seen.

    Input postings must be sorted by term and then document. ``sizes`` holds the posting count per term, and
    ``documents`` holds indices into ``keys``. ``scored`` counts the documents scored across all searches.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        keys: np.ndarray,
    ):
        term_ids = np.arange(len(sizes)).repeat(sizes)
        self._keys = keys
        self._sizes = sizes
        self._firsts = offsets_of(sizes + 1)[:-1]
        self._postings = np.append(
            term_ids * len(keys) + documents, len(sizes) * len(keys)
        )
        self._positions = np.zeros(len(term_ids) + 1, np.int64)
        self._positions[np.lexsort((-impacts, term_ids))] = (
            np.arange(len(term_ids)) + term_ids
        )
        self._documents, self._impacts = np.zeros(
            (2, len(term_ids) + len(sizes)), np.int64
        )
        self._documents[self._positions[:-1]], self._impacts[self._positions[:-1]] = (
            documents,
            impacts,
        )
        self.scored = 0

    def _look_up(
        self, terms: np.ndarray, documents: np.ndarray, sentinels: np.ndarray
    ) -> np.ndarray:
        """Return each document's position in each term's posting list, or the list's sentinel position if absent."""
        lookup_keys = terms[:, None] * len(self._keys) + documents
        indices = self._postings.searchsorted(lookup_keys)
        return np.where(
            self._postings[indices] == lookup_keys,
            self._positions[indices],
            sentinels[:, None],
        )

    def search(
        self,
        terms: np.ndarray,
        term_counts: np.ndarray,
        top: int,
        ranking: Ranking = Ranking(),
    ) -> Ranking:
        """Merge this shard's top documents into ``ranking``, scored by summing impacts weighted by ``term_counts``."""
        has_postings = self._sizes[terms] > 0
        terms = terms[has_postings]
        term_counts = term_counts[has_postings]
        cursors = self._firsts[terms]
        sentinels = cursors + self._sizes[terms]
        seen = np.zeros(len(self._impacts), bool)
        stride = _INITIAL_STRIDE
        while term_counts @ self._impacts[cursors] >= (
            threshold := ranking.least_score(top)
        ):
            next_positions = concat_ranges(
                cursors, np.minimum(stride, sentinels - cursors)
            )
            documents = distinct(self._documents[next_positions[~seen[next_positions]]])
            positions = self._look_up(terms, documents, sentinels)
            scores = term_counts @ self._impacts[positions]
            ranking = ranking.merged(
                scores[scores >= threshold],
                self._keys[documents[scores >= threshold]],
                top,
            )
            seen[positions], seen[sentinels] = True, False
            cursors += [
                seen[start : end + 1].argmin()
                for start, end in zip(cursors.tolist(), sentinels.tolist())
            ]
            self.scored += len(documents)
            stride *= 2
        return ranking
