"""Comparing query vectors with all vectors, block by block.

Vectors are dealt into blocks of bounded size and queries into chunks, and each
pair of a block and a chunk of the same cell is one unit of work.  A unit
returns only its best rows, so no task holds more than one block and one chunk,
however many vectors are equal.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score {score}"


def usable_vectors(table: DataFrame, allow_zero: bool = False) -> DataFrame:
    """(vec_id, embedding array<double>) of the vectors that can be compared.

    Left out: null ids, vectors that are null, empty or hold a null or
    non-finite component, all-zero vectors unless allowed, and vectors whose
    length is not the most common one.  An id that repeats counts once, with
    its smallest vector.
    """
    x = F.col("embedding")
    fine = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    rows = (table.select("vec_id", x.cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & F.forall(x, fine)))
    if not allow_zero:
        rows = rows.where(F.exists(x, lambda v: v != 0))
    lengths = rows.groupBy(F.size(x).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size(x) == (lengths["length"] if lengths else 0)).groupBy("vec_id").agg(F.min(x).alias("embedding"))


def as_matrix(table: pa.Table, column: str = "embedding") -> np.ndarray:
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id; ``ids`` must rise."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def search_blocks(vectors: DataFrame, queries: DataFrame, find: Callable, k: int, score: str,
                  block: int = 4096, chunk: int = 4096) -> DataFrame:
    """The k best vectors of each query: (query_id, rank, vec_id, score).

    ``vectors`` has (cell, vec_id, embedding), ``queries`` (cell, query_id,
    embedding); a query meets the vectors of its cells.  ``find(ids, vectors,
    query_ids, queries)`` gets arrays with rising ids and yields (query index,
    vector indexes, scores) with each query's best rows in the block.
    """
    parts = {}
    for side, rows, size in ((0, vectors, block), (1, queries, chunk)):
        counts = rows.groupBy("cell").count().collect()  # one row per cell
        cells = [F.lit(v) for r in counts for v in (r["cell"], -(-r["count"] // size))]
        parts[side] = F.coalesce(F.create_map(*cells)[F.col("cell")], F.lit(0)) if cells else F.lit(0)
    spread = lambda n: F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), n).cast("int")
    some = (parts[0] > 0) & (parts[1] > 0)
    left = vectors.where(some).select("cell", "vec_id", "embedding", dealt("vec_id", parts[0]).alias("block"), spread(parts[1]).alias("chunk"))
    right = queries.where(some).select("cell", "query_id", "embedding", dealt("query_id", parts[1]).alias("chunk"), spread(parts[0]).alias("block"))

    def unit(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if rows.num_rows and asked.num_rows:
            rows = rows.sort_by("vec_id")
            ids, query_ids = (t.column(c).to_numpy() for t, c in ((rows, "vec_id"), (asked, "query_id")))
            for q, found, values in find(ids, as_matrix(rows), query_ids, as_matrix(asked)):
                out[0].append(np.full(len(found), query_ids[q]))
                out[1].append(ids[found])
                out[2].append(values)
        kinds = (np.int64, np.int64, np.float64 if score == "double" else np.int64)
        return pa.table({n: np.concatenate([np.zeros(0, kind), *c]).astype(kind)
                         for n, kind, c in zip(("query_id", "vec_id", "score"), kinds, out, strict=True)})

    key = ["cell", "block", "chunk"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(unit, RESULT.format(score=score))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
