"""Approximate nearest neighbours over learned partitions.

A bounded sample of vectors is linked to its nearest neighbours, and that graph
is cut into parts of equal size that keep neighbours together.  A small neural
network learns which part a vector belongs to.  It deals all vectors into
parts, and sends each query to the parts where its neighbours most likely are;
there every vector is compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.storage import kept
from quotelake.llm.vector_blocks import best_rows, search_blocks, usable_vectors


def neighbour_graph(sample: np.ndarray, links: int) -> np.ndarray:
    """Indexes of the nearest other vectors of each vector, by inner product."""
    found = np.empty((len(sample), links), np.int64)
    for at in range(0, len(sample), 1024):
        near = sample[at : at + 1024] @ sample.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found[at : at + 1024] = np.argpartition(-near, links - 1, 1)[:, :links]
    return found


def balanced_parts(sample: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 20, slack: float = 1.1) -> np.ndarray:
    """Cut the neighbour graph into ``parts`` parts of about equal size with few links between them.

    Starts from halves along the main direction of each piece, then moves
    vectors to the part that holds most of their neighbours while there is room.
    """
    part = np.zeros(len(sample), np.int64)
    for step in range(parts.bit_length() - 1):
        for p in range(1 << step):
            rows = np.flatnonzero(part == p)
            centred = sample[rows] - sample[rows].mean(0)
            main = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            upper = np.argsort(centred @ main, kind="stable")[len(rows) // 2 :]
            part[rows[upper]] = p + (1 << step)
    both = np.concatenate([np.stack([np.repeat(np.arange(len(sample)), graph.shape[1]), graph.ravel()]),
                           np.stack([graph.ravel(), np.repeat(np.arange(len(sample)), graph.shape[1])])], 1)
    limit = int(np.ceil(slack * len(sample) / parts))
    for _ in range(rounds):
        votes = np.zeros((len(sample), parts))
        np.add.at(votes, (both[0], part[both[1]]), 1)
        gain = votes.max(1) - votes[np.arange(len(sample)), part]
        sizes = np.bincount(part, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[: (gain > 0).sum()]:
            to = votes[i].argmax()
            if sizes[to] < limit:
                sizes[part[i]] -= 1
                sizes[to] += 1
                part[i] = to
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives the probability of each part."""

    first: np.ndarray
    second: np.ndarray

    def _hidden(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([np.maximum(np.hstack([x, np.ones((len(x), 1))]) @ self.first, 0), np.ones((len(x), 1))])

    def chances(self, x: np.ndarray) -> np.ndarray:
        scores = self._hidden(x / np.linalg.norm(x, axis=1, keepdims=True)) @ self.second
        odds = np.exp(scores - scores.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def train_router(sample: np.ndarray, targets: np.ndarray, hidden: int = 96, steps: int = 1500, seed: int = 0) -> Router:
    """Fit the router by Adam; ``targets`` has the wanted share of each part per vector."""
    rng = np.random.RandomState(seed)
    x = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    router = Router(rng.randn(x.shape[1] + 1, hidden) * 0.3, rng.randn(hidden + 1, targets.shape[1]) * 0.1)
    moments = [np.zeros_like(w) for w in (router.first, router.first, router.second, router.second)]
    for step in range(1, steps + 1):
        rows = rng.randint(0, len(x), 256)
        h, error = router._hidden(x[rows]), router.chances(x[rows]) - targets[rows]
        back = (error @ router.second[:-1].T) * (h[:, :-1] > 0)
        grads = (np.hstack([x[rows], np.ones((256, 1))]).T @ back / 256, h.T @ error / 256)
        for i, (name, grad) in enumerate(zip(("first", "second"), grads, strict=True)):
            moments[2 * i] = 0.9 * moments[2 * i] + 0.1 * grad
            moments[2 * i + 1] = 0.99 * moments[2 * i + 1] + 0.01 * grad**2
            pace = 0.01 * (1 - step / (steps + 1))
            setattr(router, name, getattr(router, name) - pace * (moments[2 * i] / (1 - 0.9**step)) / (
                np.sqrt(moments[2 * i + 1] / (1 - 0.99**step)) + 1e-8))
    return router


def fit_router(vectors: DataFrame, parts: int = 16, sample_size: int = 8192, links: int = 20,
               recall: float = 0.93) -> tuple[Router | None, int]:
    """Learn the partition, and how many parts a query must search to find a share ``recall`` of its neighbours.

    Both come from at most ``sample_size`` vectors, picked by hash of their id.
    Every fifth is left out of the training and serves as a query to measure
    on.  Small tables get fewer parts; there is no router without two different
    vectors.
    """
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).collect()
    distinct = np.unique(np.array([r["embedding"] for r in rows], float), axis=0) if rows else np.zeros((0, 1))
    if len(distinct) < 2:
        return None, 1
    distinct = distinct[np.random.RandomState(2).permutation(len(distinct))]
    while parts > 1 and len(distinct) < 4 * parts:
        parts //= 2
    unit = distinct / np.linalg.norm(distinct, axis=1, keepdims=True)
    graph = neighbour_graph(unit, min(links, len(unit) - 1))
    part = balanced_parts(unit, graph, parts)
    targets = np.zeros((len(unit), parts))
    np.add.at(targets, (np.repeat(np.arange(len(unit)), graph.shape[1]), part[graph].ravel()), 0.5 / graph.shape[1])
    targets[np.arange(len(unit)), part] += 0.5
    asked = np.arange(0, len(unit), 5)
    learned = np.setdiff1d(np.arange(len(unit)), asked)
    router = train_router(unit[learned], targets[learned])
    chances = router.chances(unit)
    place = np.argsort(np.argsort(-chances[asked], 1, "stable"), 1)  # of each part, in the order a query searches them
    needed = np.take_along_axis(place, chances.argmax(1)[graph[asked]], 1)
    found = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    return router, int(np.searchsorted(found, recall)) + 1


def nearest_neighbours(table: DataFrame, is_query, k: int = 20, parts: int = 16, recall: float = 0.93,
                       sample_size: int = 8192) -> DataFrame:
    """About the k nearest vectors of each query, by inner product in double precision.

    ``is_query`` is a condition on vec_id.  Every vector is indexed in the
    part the router finds likeliest; a query is compared with all vectors of
    as many of its likeliest parts as reached ``recall`` on the sample.  Returns
    (query_id, rank from 1, vec_id, score), ties to the smaller vec_id.  Null and
    zero vectors and those with null or non-finite components take no part; see
    ``usable_vectors`` for repeated ids.
    """
    vectors = kept(usable_vectors(table), "vectors")
    router, probes = fit_router(vectors, parts, sample_size, recall=recall)

    def routed(count: int):
        def route(batches):
            for batch in batches:
                x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                cells = (np.argsort(-router.chances(x), 1, "stable")[:, :count] if router and len(x) else np.zeros((len(x), 1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(cells.astype(np.int32).tolist(), pa.list_(pa.int32()))],
                    ["vec_id", "embedding", "cells"])
        return route

    def dealt(rows: DataFrame, count: int) -> DataFrame:
        return (rows.select("vec_id", "embedding").mapInArrow(routed(count), "vec_id long, embedding array<double>, cells array<int>")
                .select(F.explode("cells").alias("cell"), "vec_id", "embedding"))

    def find(ids, block, query_ids, queries):
        columns = np.ascontiguousarray(block.T)
        for q, query in enumerate(queries):
            scores = np.zeros(len(ids))
            for column, weight in zip(columns, query, strict=True):  # in one fixed order, so equal vectors tie exactly
                scores += column * weight
            scores[ids == query_ids[q]] = -np.inf
            best = best_rows(scores, ids, k)
            best = best[scores[best] > -np.inf]
            yield q, best, scores[best]

    return search_blocks(dealt(vectors, 1), dealt(vectors.where(is_query), probes).withColumnRenamed("vec_id", "query_id"), find, k, "double")
