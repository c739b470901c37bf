"""Mixing sources to target weights.

Every source gets a budget of words.  Its documents are all taken as often as
fits whole; the rest of the budget is fitted exactly, as a sum of document
sizes, from nothing but the number of documents of each size.  Which documents
of a size are taken then follows from a seeded hash of their ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.storage import kept
from quotelake.operators.sequencing import number_rows

_FITTED = 4096  # words that are left for the exact fit


def budgets(sizes: Sequence[int], weights: Sequence[int], share: Fraction, most: int) -> list[float]:
    """Split ``share`` of all words by weight, no source above ``most`` times its size; the excess is shared again."""
    total, free = share * sum(sizes), set(range(len(sizes)))
    targets = [0.0] * len(sizes)
    while free:
        unit = total / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]} or free
        for i in full:
            words = min(unit * weights[i], Fraction(most * sizes[i]))
            targets[i] = float(words)
            total -= words
        free -= full
    return targets


def _nearest_sum(sizes: Sequence[int], counts: Sequence[int], budget: int) -> dict[int, int]:
    """How many items of each size to take so that their sum comes nearest to the budget: a bounded knapsack.

    Reachable sums are the bits of one number.  Counts are split into powers of
    two, so each part is one shift.
    """
    parts, reached = [], [1]
    every = (1 << (2 * budget + 1)) - 1  # a sum further off than the empty one is of no use
    for size, count in zip(sizes, counts, strict=True):
        count, part = min(count, 2 * budget // size), 1
        while count > 0 and not reached[-1] >> budget & 1:
            part = min(part, count)
            parts.append((size, part))
            reached.append((reached[-1] | reached[-1] << (size * part)) & every)
            count, part = count - part, 2 * part
    at = min((off for off in range(budget + 1) if reached[-1] >> (budget - off) & 1 or reached[-1] >> (budget + off) & 1))
    at = budget - at if reached[-1] >> (budget - at) & 1 else budget + at
    taken: dict[int, int] = {}
    for (size, part), before in zip(reversed(parts), reversed(reached[:-1]), strict=True):
        if not before >> at & 1:
            taken[size] = taken.get(size, 0) + part
            at -= size * part
    return taken


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take, at most ``counts``, so that their words come near the budget.

    Each size first gives its fair part, then the longest ones that fit give one
    more each, until the rest is small enough to be fitted exactly.  ``sizes``
    are positive and rise.
    """
    whole = int((sizes * counts).sum())
    taken = np.array([int(c) * budget // whole for c in counts], np.int64) if whole else np.zeros(len(sizes), np.int64)
    rest = budget - int((sizes * taken).sum())
    fits = True
    while rest > _FITTED and fits:
        fits = False
        for i in np.flatnonzero((taken < counts) & (sizes <= rest))[::-1]:
            if _FITTED < rest >= sizes[i]:
                taken[i] += 1
                rest -= int(sizes[i])
                fits = True
    left = np.flatnonzero((taken < counts) & (sizes <= 2 * rest))
    if rest > _FITTED:  # only documents longer than the rest are left: one of them may come nearer than none
        if len(left):
            taken[left[0]] += 1
    elif rest and len(left):
        more = _nearest_sum(sizes[left].tolist(), (counts - taken)[left].tolist(), rest)
        taken[left] += [more.get(int(size), 0) for size in sizes[left]]
    return taken


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: Fraction = Fraction(3, 2), most: int = 2,
                seed: int = 0) -> DataFrame:
    """Decide how often each document is taken, so that sources come near their weights.

    Returns (doc_id, size, source_size, target, taken) for every row.  ``size``
    counts words, which are what spaces, tabs and line breaks part; a null or
    empty text has none.  Sources in code point order, null last, get the
    ``weights`` in turn.  Together they take ``share`` of all words, but no
    document more than ``most`` times.  ``taken`` is the words taken from a
    document, repeats counted.  Reruns agree; rows with equal ids and sizes
    may stand for each other.

    One row per source goes to the driver; one task fits a source from its
    distinct document sizes.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = kept(docs.select("doc_id", "source", words.alias("size")), "sizes")
    spark = docs.sparkSession
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    targets = budgets([r["size"] for r in found], [weights[i % len(weights)] for i in range(len(found))], share, most)
    sources = spark.createDataFrame([(i, r["source"], r["size"], t) for i, (r, t) in enumerate(zip(found, targets, strict=True))],
                                    "source_id int, name string, source_size long, target double")
    keyed = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        whole, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        times = min(most, int(target // whole))
        more = fit_budget(group["size"].to_numpy(), group["count"].to_numpy(), 0 if times == most else round(target - times * whole))
        return group[["source_id", "size"]].assign(times=times, more=more)

    counts = keyed.where("size > 0").groupBy("source_id", "source_size", "target", "size").count()
    plans = kept(counts.groupBy("source_id").applyInPandas(plan, "source_id int, size long, times int, more long"), "size-plans")
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    drawn = number_rows(keyed.withColumn("order", order), ["source_id", "size"], "order", "place", block_span=1 << 49)
    times = F.col("times") + (F.col("place") < F.col("more")).cast("int")
    taken = F.coalesce(F.col("size") * times, F.lit(0)).cast("long")
    return drawn.join(plans, ["source_id", "size"], "left").select("doc_id", "size", "source_size", "target", taken.alias("taken"))
