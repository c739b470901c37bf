"""Exact top-k search over integer vectors by reading sorted lists.

Each block of vectors keeps one list per component, sorted by value.  A query
reads the lists from both ends, largest contributions first, down to a falling
level.  A component that was not read adds less than that level, which gives
every vector a lower and an upper bound on its score.  Reading stops once few
enough vectors can still reach the k-th best lower bound; only their scores are
worked out.  No vector is looked up before that.  A block is searched in two
parts: what the small one finds is a lower bound for the k-th best of all, which
lets the reading of the large one stop sooner.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.vector_blocks import best_rows, search_blocks, usable_vectors

# Levels to read down to, as parts of the largest contribution; the last one reads everything.
_LEVELS = (0.04, 0.02, 0.0)
_SMALL = 1024  # vectors of a block that are searched first


class SortedLists:
    """The sorted component lists of one block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(vectors.T, axis=1, kind="stable")
        self.values = np.take_along_axis(vectors.T, self.order, 1).astype(float)

    def candidates(self, query: np.ndarray, k: int, without: int = -1, floor: float = -np.inf) -> tuple[np.ndarray, float]:
        """Every vector that can be among the k best (ties included), from bounds alone, and the share of the lists read.

        ``floor`` is a score that k other vectors are known to reach.
        """
        n = self.order.shape[1]
        k = min(k, n - (without >= 0))
        used = np.flatnonzero(query)
        if k < 1 or not len(used):
            return np.flatnonzero(np.arange(n) != without), 0.0
        scale = (np.abs(query[used]) * np.abs(self.values[used][:, [0, -1]]).max(1)).max()
        unread = {d: (0, n) for d in used}
        rows, gains = [], []
        for part in _LEVELS:
            level = part * scale
            for d, (low, high) in unread.items():
                bound = level / abs(int(query[d]))
                below, above = np.searchsorted(self.values[d], (-bound, bound), "right") if part else (high, high)
                below, above = min(max(low, below), high), min(max(low, above), high)
                for start, end in ((low, below), (above, high)):
                    if start < end:
                        rows.append(self.order[d, start:end])
                        gains.append(query[d] * self.values[d, start:end])
                unread[d] = below, above
            at, gain = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, gains))
            # Each component adds at most the level, and what was read differs from that by its gain.
            upper = np.bincount(at, gain - level, n) + level * len(used)
            least = floor
            if floor == -np.inf:
                lower = np.bincount(at, gain + level, n) - level * len(used)
                if without >= 0:
                    lower[without] = -np.inf
                least = np.partition(lower, n - k)[n - k]
            open_ = np.flatnonzero(upper >= least - 0.5)  # scores are whole numbers; the margin covers rounding
            if len(open_) <= max(4 * k, n // 8):
                break
        return open_[open_ != without], len(at) / (n * len(used))


def exact_top_k(table: DataFrame, is_query, k: int = 5, levels: int = 256) -> DataFrame:
    """The k highest integer inner products of each query with all other vectors.

    Components become floor(levels * x).  ``is_query`` is a condition on
    vec_id.  Returns (query_id, rank from 1, vec_id, score long), ties to the
    smaller vec_id, all candidates if there are fewer than k.  Vectors that
    are null or hold null or non-finite components take no part; see
    ``usable_vectors`` for repeated ids and odd lengths.
    """
    whole = F.transform("embedding", lambda x: F.floor(x * levels).cast("long"))
    rows = usable_vectors(table, allow_zero=True).select(F.lit(0).alias("cell"), "vec_id", whole.alias("embedding"))

    def find(ids, vectors, query_ids, queries):
        parts = [(at, SortedLists(vectors[at:end])) for at, end in ((0, _SMALL), (_SMALL, len(ids))) if at < len(ids)]
        for q, (query_id, query) in enumerate(zip(query_ids, queries, strict=True)):
            own = int(np.searchsorted(ids, query_id))
            own = own if own < len(ids) and ids[own] == query_id else len(ids)
            open_, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for at, lists in parts:
                floor = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else -np.inf
                inside = own - at if at <= own < at + lists.order.shape[1] else -1
                found = at + lists.candidates(query, k, inside, floor)[0]
                open_, scores = np.concatenate([open_, found]), np.concatenate([scores, vectors[found] @ query])
            best = best_rows(scores, ids[open_], k)
            yield q, open_[best], scores[best]

    queries = rows.where(is_query).withColumnRenamed("vec_id", "query_id")
    return search_blocks(rows, queries, find, k, "long", block=16_384)
