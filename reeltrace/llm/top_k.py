"""Hybrid term-at-a-time and document-at-a-time top-k retrieval for one query over one index segment.

Short posting lists are accumulated term at a time, which is cheapest for them, into one list with its own score upper
bound. That list and the long lists are then traversed document at a time with MaxScore pruning. Lists whose combined
bounds are below the current threshold are non-essential: they are only probed for candidates from the essential lists
(Fontoura et al., "Evaluation strategies for top-k queries over memory-resident inverted indexes", 2011).
"""

import heapq
import itertools
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np


class Postings(NamedTuple):
    """A posting list: ascending document numbers, their score contributions, and the maximum contribution."""

    docs: list[int]
    impacts: list[int]
    bound: int

    @classmethod
    def of(cls, docs: np.ndarray, impacts: np.ndarray) -> "Postings":
        return cls(docs.tolist(), impacts.tolist(), int(impacts.max(initial=0)))


class TopKCollector:
    """Track the top ``k`` documents by score, breaking ties by lowest ID. Scores below ``threshold`` cannot qualify."""

    def __init__(self, k: int):
        self.threshold = 1
        self._k = k
        self._heap: list[tuple[int, int]] = []

    def expect(self, partial_scores: np.ndarray) -> None:
        """Raise the threshold using lower bounds on the scores of documents that have not been offered yet."""
        if len(partial_scores) >= self._k:
            self.threshold = max(
                self.threshold, int(np.partition(partial_scores, -self._k)[-self._k])
            )

    def offer(self, doc_id: int, score: int) -> None:
        """Add a document, evicting the lowest-ranked entry if the heap would exceed ``k``."""
        (heapq.heappush if len(self._heap) < self._k else heapq.heappushpop)(
            self._heap, (score, -doc_id)
        )
        if len(self._heap) == self._k:
            self.threshold = max(self.threshold, self._heap[0][0])

    def entries(self) -> list[tuple[int, int]]:
        """Return the collected ``(doc_id, score)`` pairs in arbitrary order."""
        return [(-negated_id, score) for score, negated_id in self._heap]


def accumulate_postings(
    docs: np.ndarray, impacts: np.ndarray, collector: TopKCollector
) -> Postings:
    """Sum the concatenated short posting lists by document, and use the sums to raise the collector's threshold."""
    partial_scores = np.zeros(docs.max(initial=-1) + 1, np.int64)
    np.add.at(partial_scores, docs, impacts)
    matched_docs = np.flatnonzero(partial_scores)
    collector.expect(partial_scores[matched_docs])
    return Postings.of(matched_docs, partial_scores[matched_docs])


def traverse_postings(
    posting_lists: Sequence[Postings], doc_ids: Sequence[int], collector: TopKCollector
) -> None:
    """Run MaxScore over ``posting_lists``, offering ``collector`` every document whose score meets its threshold."""
    posting_lists = sorted(posting_lists, key=attrgetter("bound"))
    cumulative_bounds = list(
        itertools.accumulate(postings.bound for postings in posting_lists)
    )
    cursors = [0] * len(posting_lists)
    doc = -1
    while (
        first_essential := bisect_left(
            cumulative_bounds, threshold := collector.threshold
        )
    ) < len(posting_lists):
        non_essential = [
            (i, cumulative_bounds[i], *posting_lists[i][:2])
            for i in reversed(range(first_essential))
        ]
        for doc, score in _merge_postings(posting_lists[first_essential:], doc):
            for i, remaining_bound, docs, impacts in non_essential:
                if score + remaining_bound < threshold:
                    break
                position = cursors[i] = bisect_left(docs, doc, cursors[i])
                if position < len(docs) and docs[position] == doc:
                    score += impacts[position]
            if score >= threshold:
                collector.offer(doc_ids[doc], score)
                if (threshold := collector.threshold) > cumulative_bounds[
                    first_essential
                ]:
                    break
        else:
            return


def _merge_postings(
    posting_lists: Sequence[Postings], after_doc: int
) -> Iterator[tuple[int, int]]:
    """Merge ``posting_lists`` into ``(doc, total impact)`` pairs in document order, starting after ``after_doc``."""
    iterators = []
    for docs, impacts, _ in posting_lists:
        start = bisect_right(docs, after_doc)
        iterators.append(zip(docs[start:], impacts[start:], strict=True))
    if len(iterators) == 1:
        return iterators[0]
    by_doc = itertools.groupby(heapq.merge(*iterators), itemgetter(0))
    return ((doc, sum(map(itemgetter(1), postings))) for doc, postings in by_doc)
