"""Grouping rows without ever holding an unbounded group: blocks and connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.storage import kept


def paired_blocks(rows: DataFrame, key: str, block: int) -> DataFrame:
    """Deal the rows of every key that occurs twice or more into units of work.

    Adds ``unit``, which names a key and a pair of its blocks.  A block holds
    about ``block`` rows.  Most keys are one block and one unit; in a larger
    group each row goes to every unit with its block, so any two rows of a key
    meet in some unit, while no unit holds more than two blocks.  Keys with a
    single row are dropped.
    """
    sizes = rows.groupBy(key).count().where("count > 1").select(key, F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.expr("transform(sequence(0, blocks - 1), b -> struct(least(own, b) as low, greatest(own, b) as high))")
    return (rows.join(sizes, key).withColumn("own", own).withColumn("pair", F.explode(others))
            .withColumn("unit", F.xxhash64(key, "pair.low", "pair.high")).drop("own", "pair", "blocks"))


def each_unit(batches: Iterable[pa.RecordBatch], key: str = "unit") -> Iterator[pa.Table]:
    """Tables of the rows of one key each, from batches that are sorted by it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if waiting and waiting[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        for start, end in zip(cuts, cuts[1:], strict=False):
            waiting.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(waiting)
                waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n items, the smallest item it is connected to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if (label == before).all():
            return label


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in (a, b) links; a component is named by its smallest id.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour.  Stars of any
    size are reduced by aggregation, and the number of rounds grows with the
    logarithm of the longest chain.
    """
    links = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        links = kept(small, "links")
        last, mark = mark, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == last:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
