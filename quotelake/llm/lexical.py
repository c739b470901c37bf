"""Ranked lexical search: the documents that share the most telling terms with each item.

Every document is reduced to the terms that items ask for.  A task arranges its
documents in a tree by those terms, the most frequent first, so that documents
with equal beginnings share a path.  Each subtree knows how often it holds every
term at most and how short its documents are at least; together they bound the
score of everything below, and a search leaves out subtrees that cannot reach
the best documents found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.storage import kept

_APART = bytes(b for b in range(128) if not chr(b).isalnum())  # ASCII characters that part terms
_PLAIN = bytes.maketrans(_APART + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_APART) + b"abcdefghijklmnopqrstuvwxyz")
_SLICE = 1 << 22  # bytes of a text that are read at a time
_LEAF = 32  # documents that are scored together
_CELLS = 1 << 23  # documents times terms that one tree covers


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, slice by slice."""
    at = 0
    while at < len(text):
        end = at + _SLICE
        while end < len(text) and text[end] not in _APART:
            end += 1
        yield text[at:end].translate(_PLAIN).split()
        at = end


class DocumentTree:
    """Documents by their terms: a tree over rows in the order of the terms they hold.

    ``counts`` has a row per document and a column per term, the most frequent
    term first; ``lengths`` are the length factors m of the documents.
    """

    def __init__(self, counts: np.ndarray, lengths: np.ndarray):
        paths = np.packbits(counts > 0, axis=1)
        self.order = np.argsort(paths.view(f"V{paths.shape[1]}").ravel(), kind="stable")
        self.counts, self.lengths, paths = counts[self.order], lengths[self.order], paths[self.order]
        self.ranges, self.children = [(0, len(counts))], [()]
        for node, (start, end) in enumerate(self.ranges):  # grows while it is read
            if end - start > _LEAF:
                cut = self._cut(paths, start, end)
                self.children[node] = (len(self.ranges), len(self.ranges) + 1)
                self.ranges += [(start, cut), (cut, end)]
                self.children += [(), ()]
        self.most = np.zeros((len(self.ranges), counts.shape[1]), counts.dtype)
        self.least = np.zeros(len(self.ranges), np.int64)
        for node in reversed(range(len(self.ranges))):
            start, end = self.ranges[node]
            below = list(self.children[node])
            self.most[node] = self.most[below].max(0) if below else self.counts[start:end].max(0)
            self.least[node] = self.least[below].min() if below else self.lengths[start:end].min()

    @staticmethod
    def _cut(paths: np.ndarray, start: int, end: int) -> int:
        """Where the first term lies that some documents of a range hold and others do not; the middle if all are alike."""
        differ = np.flatnonzero(paths[start] ^ paths[end - 1])
        if not len(differ):
            return (start + end) // 2
        byte = differ[0]
        bit = 7 - int(paths[start, byte] ^ paths[end - 1, byte]).bit_length() + 1
        return start + int(np.searchsorted(paths[start:end, byte] >> (7 - bit) & 1, 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of every document that can be among the k best; ``floor`` is a score that k others reach."""
        bounds = scores(self.most[:, terms], self.least, weights)
        rows, found, stack, best = [], [], [0], np.zeros(0, np.int64)
        while stack:
            node = stack.pop()
            if bounds[node] < max(floor, 1):
                continue
            if self.children[node]:
                stack += sorted(self.children[node], key=bounds.__getitem__)  # the better one comes next
                continue
            start, end = self.ranges[node]
            got = scores(self.counts[start:end, terms], self.lengths[start:end], weights)
            some = np.flatnonzero(got >= max(floor, 1))
            if len(some):
                rows.append(start + some)
                found.append(got[some])
                best = np.sort(np.concatenate([best, got[some]]))[-k:]
                if len(best) == k:
                    floor = max(floor, int(best[0]))
        if not rows:
            return np.zeros(0, np.int64), best
        at, got = np.concatenate(rows), np.concatenate(found)
        return self.order[at[got >= floor]], got[got >= floor]


def scores(counts: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of documents from their term counts: more of a term adds less and less, and less in a long document."""
    tf = counts.astype(np.int64)
    return (1_000_000_000 * tf // np.maximum(1000 * tf + 20 * lengths[:, None], 1)) @ weights


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, block: int = 4096) -> DataFrame:
    """The k documents that score highest for each item: (item_id, rank from 1, doc_id, score).

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A to Z in lower case.  A null or empty text has none: such a
    document is found by nothing, such an item finds nothing.  Equal scores go
    by ascending doc_id, a null one first.  An item id that repeats counts once,
    with its smallest text.  Ids are whole numbers.

    Items are searched in blocks of about ``block``; the driver holds one block.
    """
    asked = items.groupBy("item_id").agg(F.min("text").alias("text"))
    blocks = max(1, -(-asked.count() // block))
    found = [_rank_block(docs, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i), k) for i in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _rank_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    wanted = [(r["item_id"], sorted({t for part in terms_of((r["text"] or "").encode()) for t in part})) for r in items.collect()]
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, terms in wanted for t in terms}))}

    def restricted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document: its number of terms, and the asked ones with their counts."""
        for batch in batches:
            columns: list[list] = [[], [], []]
            for text in batch.column(1):
                n, counts = 0, np.zeros(len(vocabulary) + 1, np.int64)
                for terms in terms_of((text.as_py() or b"")):
                    n += len(terms)
                    known = np.fromiter((vocabulary.get(t, -1) for t in terms), np.int64, len(terms))
                    counts += np.bincount(known + 1, minlength=len(counts))
                at = np.flatnonzero(counts[1:])
                for column, value in zip(columns, (n, at, counts[1:][at]), strict=True):
                    column.append(value)
            types = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], ["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    vectors = kept(texts.mapInArrow(restricted, "doc_id long, n long, terms array<int>, counts array<long>"), "term-vectors")
    totals = vectors.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    n_docs, n_terms = totals["docs"], max(totals["terms"], 1)
    holding = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of this block
        holding[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    by_frequency = np.argsort(-holding, kind="stable")
    column = np.argsort(by_frequency)
    queries = [(i, column[[vocabulary[t] for t in terms]], weight[[vocabulary[t] for t in terms]])
               for i, (_, terms) in enumerate(wanted) if terms]
    pool = max(_LEAF, _CELLS // max(len(vocabulary), 1))
    none = np.iinfo(np.int64).min  # stands for a null id

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = {i: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for i, *_ in queries}

        def searched(rows: pa.Table) -> None:
            terms, counts = (rows.column(c).combine_chunks() for c in ("terms", "counts"))
            grid = np.zeros((len(rows), len(vocabulary)), np.int32)
            row = np.repeat(np.arange(len(rows)), terms.value_lengths().to_numpy(zero_copy_only=False))
            grid[row, column[terms.flatten().to_numpy()]] = np.minimum(counts.flatten().to_numpy(), np.iinfo(np.int32).max)
            ids = rows.column("doc_id").fill_null(none).to_numpy()
            tree = DocumentTree(grid, 50 + 50 * rows.column("n").to_numpy() * n_docs // n_terms)
            for i, at, weights in queries:
                ids_before, before = top[i]
                found, got = tree.search(at, weights, k, int(before[-1]) if len(before) == k else 0)
                all_ids, all_scores = np.concatenate([ids_before, ids[found]]), np.concatenate([before, got])
                order = np.lexsort((all_ids, -all_scores))[:k]
                top[i] = all_ids[order], all_scores[order]

        waiting, n = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, pool):
                part = batch.slice(at, pool)
                if n + part.num_rows > pool:
                    searched(pa.Table.from_batches(waiting))
                    waiting, n = [], 0
                waiting.append(part)
                n += part.num_rows
        if waiting:
            searched(pa.Table.from_batches(waiting))
        for i, (ids, got) in top.items():
            ids = pa.array(ids, mask=ids == none)
            yield pa.RecordBatch.from_arrays([pa.array([i] * len(ids), pa.int32()), ids, pa.array(got, pa.int64())], ["item", "doc_id", "score"])

    found = vectors.where(F.size("terms") > 0).mapInArrow(best, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_first())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(wanted)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")
