"""Phrases whose words belong together, per language.

A phrase grows word by word.  The counts of its beginning and its end bound
what any longer phrase can score, so the search opens the best pairs of words
first and counts longer phrases only where they can still rank, or can swallow
a pair that ranks.  It goes on to worse pairs until every language has all of
its best phrases, ties included.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.storage import kept

_BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase goes on across these
_PLAIN = bytes.maketrans(_BREAKS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"." * len(_BREAKS) + b" abcdefghijklmnopqrstuvwxyz")
_SLICE = 1 << 20  # bytes of a text that are read at a time
_POOL = 1_500_000  # words that are counted together; with one slice more, three word numbers still fit in 63 bits
_SLOTS = 1 << 25  # bits of a filter: 4 MB, whatever the size of the corpus
_FACTORS = (31, 17)  # of the first and second word in a slot number
COUNTED = "lang string, phrase string, n long"


def _slots(lang: bytes | int, *hashes) -> np.ndarray:
    return (sum(h * f for h, f in zip(hashes, _FACTORS, strict=False)) + lang) % _SLOTS


def _filter_of(rows: DataFrame, *words: Column) -> np.ndarray:
    """A bit per slot that tells whether some row of (lang, words) may fall there; its size is fixed."""
    slot = _slots(F.crc32(F.col("lang").cast("binary")), *(F.crc32(w.cast("binary")) for w in words))
    parts = rows.groupBy(F.floor(slot / 32768).cast("int").alias("part")).agg(F.bitmap_construct_agg(slot % 32768).alias("bits"))
    found = np.zeros((_SLOTS // 32768, 4096), np.uint8)
    for row in parts.collect():  # at most 1,024 rows of 4 KB
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def _in(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def count_phrases(docs: DataFrame, length: int, wanted: Callable | None = None) -> DataFrame:
    """(lang, phrase, n): all phrases of ``length`` words with their occurrences.

    ``wanted(lang, hashes)`` may leave phrases out: it gets the hash of the
    language and one array of word hashes per place.  Tasks count pools of
    words, so a frequent phrase leaves one row per pool.
    """

    def counted(words: dict[bytes, int], texts: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        names, n_words = pa.array(list(words), pa.binary()), len(words)
        hashes = np.fromiter(map(zlib.crc32, words), np.int64, n_words)
        for lang, parts in texts.items():
            ids = np.concatenate(parts)
            places = [ids[i : len(ids) - length + 1 + i] for i in range(length)]
            whole = np.logical_and.reduce([p > 0 for p in places])  # word 0 is a break
            code = np.zeros(int(whole.sum()), np.int64)
            for place in places:
                code = code * n_words + place[whole]
            code, n = np.unique(code, return_counts=True)
            places = [code // n_words ** (length - 1 - i) % n_words for i in range(length)]
            if wanted:
                some = wanted(zlib.crc32(lang.encode()), [hashes[p] for p in places])
                places, n = [p[some] for p in places], n[some]
            for at in range(0, len(n), 1 << 16):
                part = slice(at, at + (1 << 16))
                phrase = pc.binary_join_element_wise(*(names.take(pa.array(p[part])) for p in places), b" ").cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrase)), phrase, pa.array(n[part])], ["lang", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh():
            words = defaultdict(count().__next__)
            words[b"."]  # gets number 0
            return words, defaultdict(list), 0

        words, texts, n_words = fresh()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text, at = memoryview(text.as_buffer() or b"").cast("B"), 0
                while at < len(text):
                    data = bytes(text[at : at + _SLICE])
                    at += len(data)
                    while at < len(text) and text[at] not in b" \t" + _BREAKS:  # never end within a word
                        end = at + 4096
                        more = bytes(text[at:end]).translate(_PLAIN)
                        stop = min((i for i in (more.find(b" "), more.find(b".")) if i >= 0), default=len(more))
                        data += bytes(text[at : at + stop])
                        at += stop
                    found = data.translate(_PLAIN).replace(b".", b" . ").split()
                    texts[lang].append(np.fromiter(map(words.__getitem__, found), np.int64, len(found)))
                    n_words += len(found)
                    if n_words >= _POOL:
                        last = np.concatenate(texts[lang][-2:])[-(length - 1) :] if length > 1 and at < len(text) else []
                        known = list(words)
                        yield from counted(words, texts)
                        words, texts, n_words = fresh()
                        if len(last):  # phrases that begin before the cut
                            texts[lang].append(np.array([words[known[i]] for i in last], np.int64))
                texts[lang].append(np.zeros(1, np.int64))
        if texts:
            yield from counted(words, texts)

    parts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    return parts.mapInArrow(run, COUNTED).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a a / (left right)), exactly, also where the products pass 64 bits."""
    big = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", big(a) * big(a) * F.lit(1_000_000).cast("decimal(7,0)"), (big(left) * big(right)).cast("decimal(38,0)"))


def best_phrases(docs: DataFrame, top: int = 2000, min_count: int = 10, cover: int = 50) -> DataFrame:
    """The best phrases of two and three words of each language, by how much more often their parts meet than not.

    Returns (lang, rank, phrase, a, l, r, n, score).  A phrase that occurs ``a``
    times is cut in two where ``1000000 a a / (l r)`` is lowest, l and r being
    the occurrences of the parts; n counts the words of the language.  Phrases
    with ``a`` below ``min_count`` are left out, and so are pairs of which a
    longer phrase that is counted makes up ``cover`` percent or more.

    A null language counts as ``und``, a null or empty text has no words.  Texts
    are read in slices; memory grows with the longest word only.
    """
    words = kept(count_phrases(docs, 1), "words")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("words"))
    common = words.where(F.col("n") >= min_count)
    frequent = _filter_of(common, F.col("phrase"))
    both = lambda lang, h: _in(frequent, _slots(lang, h[0])) & _in(frequent, _slots(lang, h[1]))
    x, y = (F.split("phrase", " ")[i] for i in (0, 1))
    word = lambda name, n: common.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    pairs = (count_phrases(docs, 2, both).where(F.col("n") >= min_count).select("lang", "phrase", x.alias("x"), y.alias("y"), F.col("n").alias("a"))
             .join(word("x", "l"), ["lang", "x"]).join(word("y", "r"), ["lang", "y"]))
    # No phrase that begins (ends) with the pair can score more than the pair's share of its first (last) word.
    share = lambda n: F.call_function("div", F.col("a") * 1_000_000, F.col(n))
    pairs = kept(pairs.withColumns({"score": _score(F.col("a"), F.col("l"), F.col("r")), "begins": share("l"), "ends": share("r")}), "pairs")
    known = _filter_of(pairs, F.col("x"), F.col("y"))

    def settled(open_docs: DataFrame, opened: int, langs: list[str] | None) -> tuple[DataFrame, list[str]]:
        """All phrases that score as well as the ``opened``-th pair of their language, and the languages that need more."""
        here = pairs if langs is None else pairs.where(F.col("lang").isin(langs))
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
        least = kept(here.select("lang", "score").withColumn("place", place).where(F.col("place") <= opened)
                     .groupBy("lang").agg(F.when(F.max("place") == opened, F.min("score")).otherwise(0).alias("least")), "thresholds")
        held = here.join(least, "lang")
        near = lambda c: _filter_of(held.where(F.col(c) >= F.col("least")), F.col("x"), F.col("y"))
        ranks, begins, ends = near("score"), near("begins"), near("ends")

        def worth(lang, h):
            first, second = _slots(lang, *h[:2]), _slots(lang, *h[1:])
            grows = _in(begins, first) & _in(ends, second)
            return _in(known, first) & _in(known, second) & (grows | _in(ranks, first) | _in(ranks, second))

        parts = F.split("phrase", " ")
        longer = (count_phrases(open_docs, 3, worth).where(F.col("n") >= min_count)
                  .select("lang", "phrase", F.col("n").alias("a"), parts[0].alias("x"), parts[2].alias("z"),
                          F.concat_ws(" ", parts[0], parts[1]).alias("xy"), F.concat_ws(" ", parts[1], parts[2]).alias("yz")))
        longer = kept(longer, "longer-phrases")
        inside = longer.select("lang", F.explode(F.array("xy", "yz")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
        two = (held.where(F.col("score") >= F.col("least")).join(inside, ["lang", "phrase"], "left")
               .where(F.col("most").isNull() | (100 * F.col("most") < cover * F.col("a"))))
        pair = lambda name, n: here.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
        cut = lambda left, right: F.struct(_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))
        three = (longer.join(word("x", "f_x"), ["lang", "x"]).join(word("z", "f_z"), ["lang", "z"])
                 .join(pair("xy", "f_xy"), ["lang", "xy"]).join(pair("yz", "f_yz"), ["lang", "yz"])
                 .withColumns({"first": cut("f_x", "f_yz"), "second": cut("f_xy", "f_z")})
                 .withColumn("cut", F.when(F.col("second.score") < F.col("first.score"), F.col("second")).otherwise(F.col("first")))
                 .select("lang", "phrase", "a", "cut.*").join(least, "lang").where(F.col("score") >= F.col("least")))
        columns = ["lang", "phrase", "a", "l", "r", "score", "least"]
        best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = two.select(columns).unionByName(three.select(columns)).withColumn("rank", F.row_number().over(best))
        found = kept(ranked.where(F.col("rank") <= top), "best-phrases")
        have = found.groupBy("lang").agg(F.count(F.lit(1)).alias("have"))
        short = least.join(have, "lang", "left").where((F.coalesce("have", F.lit(0)) < top) & (F.col("least") > 0))
        return found, [r["lang"] for r in short.select("lang").collect()]

    opened, langs, rounds = 2 * top, None, []
    while langs is None or langs:
        open_docs = docs if langs is None else docs.where(F.coalesce("lang", F.lit("und")).isin(langs))
        found, langs = settled(open_docs, opened, langs)
        rounds.append(found.where(~F.col("lang").isin(langs)))
        opened *= 8
    result = rounds[0]
    for more in rounds[1:]:
        result = result.unionByName(more)
    return result.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
