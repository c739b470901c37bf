"""Passages that occur more than once, found by sorting suffixes.

A passage of ``size`` bytes is repeated if another suffix begins with the same
bytes.  Sorting every suffix of the corpus would move each byte many times
over, so three rounds narrow the search, and each sorts only suffixes that are
still in doubt.  Every passage has an anchor, a position chosen by the
passage's bytes alone, so equal passages have it at the same place:

1.  Suffixes at the anchors of wide windows.  If the leading bytes of one are
    unique, so are all passages with that anchor.
2.  Suffixes at the anchors of narrow windows, with the bytes of all passages
    that share the anchor.  Where all of those recur, or none can, the passages
    are settled together.
3.  The single passages that are left, near the ends of repeated stretches.

Each round takes splitters from a sample of the suffixes, deals all suffixes by
range of their leading tokens, and sorts every range token by token.  Where a
splitter falls among suffixes with one leading token, the ranges on both sides
are compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.fingerprints import Fingerprints, mix
from quotelake.llm.storage import kept

_GRAM = 16  # bytes that decide whether a position is an anchor
_SUFFIX = "first long, second long, document long, at int"
_LONG = 20_000  # bytes from which a text is likelier to be sampled
_FOUND = "document long, at int, repeated boolean, contested boolean, edge long, next long"


def window_anchors(prints: Fingerprints, span: int, room: int) -> np.ndarray:
    """For every window of ``span`` positions, by start, the position whose gram has the least fingerprint.

    The choice depends on the bytes of the window alone (ties go to the left).
    Only positions with ``room`` bytes behind them count.
    """
    grams = prints.windows(_GRAM)[: max(0, len(prints.data) - room + 1)]
    if len(grams) < span:
        return np.zeros(0, np.int64)
    low = np.uint64(0xFFFFFFFF)
    least, step = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
    count = len(grams) - span + 1
    while 2 * step <= span:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return (np.minimum(least[:count], least[span - step : span - step + count]) & low).astype(np.int64)


def _tied(*sorted_tokens: np.ndarray) -> np.ndarray:
    """Which rows of a sorted range equal the row before or after them."""
    same = np.logical_and.reduce([t[1:] == t[:-1] for t in sorted_tokens])
    return np.concatenate([[False], same])[: len(sorted_tokens[0])] | np.concatenate([same, [False]])[: len(sorted_tokens[0])]


def settle_range(first: np.ndarray, second: np.ndarray, split: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes of a range are repeated, and which are contested.

    Multikey quicksort: sort by the leading token, and only where it ties, by
    the next one.  A suffix is repeated if both tokens occur again.  Where the
    second tokens of a tie differ, one suffix of each second token is
    contested: it could still share a part with the others.  ``split`` marks
    suffixes whose ties may lie in other ranges; they count as differing.
    """
    repeated, contested = np.zeros(len(first), bool), np.zeros(len(first), bool)
    rows = np.argsort(first, kind="stable")
    rows = rows[_tied(first[rows]) | split[rows]]
    if len(rows):
        rows = rows[np.lexsort((second[rows], first[rows]))]
        lead, both = first[rows], _tied(first[rows], second[rows])
        repeated[rows] = both
        new_lead = np.concatenate([[True], lead[1:] != lead[:-1]])
        new_pair = new_lead | np.concatenate([[True], second[rows][1:] != second[rows][:-1]])
        pairs = np.bincount(np.cumsum(new_lead) - 1, new_pair)[np.cumsum(new_lead) - 1]
        contested[rows] = new_pair & ((pairs > 1) | split[rows])
    return repeated, contested


def place(splitters: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The range of each suffix, and whether its leading token is that of a splitter, so that ties may lie in other ranges.

    ``splitters`` are rising pairs of tokens; each begins a new range.
    """
    low, to = (np.searchsorted(splitters[:, 0], first, side) for side in ("left", "right"))
    edge = low < to
    rows = np.flatnonzero(edge)
    rows = rows[np.argsort(first[rows], kind="stable")]
    for group in np.split(rows, np.flatnonzero(np.diff(first[rows])) + 1) if len(rows) else []:
        start, end = low[group[0]], to[group[0]]
        to[group] = start + np.searchsorted(splitters[start:end, 1], second[group], "right")
    return to, edge


def sort_suffixes(texts: DataFrame, rows_of: Callable, sample: float = 0.02, range_rows: int = 400_000) -> DataFrame:
    """Repeated and contested suffixes of all texts, as rows of _FOUND.

    ``rows_of(batch)`` yields the suffixes of a batch of ``texts`` as arrays.
    A ``sample`` of the suffixes gives the splitters and the 20,000 most frequent
    pairs of tokens.  It reads the same share of the texts, but more of the long
    ones and fewer suffixes of each, so that a few very long texts are not
    missed.  A pair that the sample holds twice is repeated for certain, so its
    suffixes are settled where they are, and no range fills with them.

    ``edge`` is set where a contested suffix must still be compared across
    ranges; see :func:`across_ranges`.
    """
    names = ["first", "second", "document", "at"]

    def sampled(batches):
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
            for i, length in enumerate(lengths):
                share = sample / min(1.0, sample * max(1.0, length / _LONG))
                for rows in rows_of(batch.slice(i, 1)):
                    drawn = mix(rows[2].astype(np.uint64) + mix(rows[3].astype(np.uint64))) >> np.uint64(11)
                    yield pa.RecordBatch.from_arrays([pa.array(x[drawn < share * 2**53]) for x in rows], names)

    chance = F.lit(sample) * F.greatest(F.lit(1.0), F.octet_length("text") / _LONG)
    picked = F.pmod(F.xxhash64("document", F.lit(5)), F.lit(1_000_000)) < chance * 1_000_000
    seen = kept(texts.where(picked).mapInArrow(sampled, _SUFFIX), "suffix-sample")
    spaced = seen.select("first", "second").repartitionByRange(int(seen.count() / sample / range_rows) + 1, "first", "second")
    lows = spaced.groupBy(F.spark_partition_id()).agg(F.min(F.struct("first", "second")).alias("low")).collect()  # one per range
    # Tokens are fingerprints, so a few even cuts keep ranges small where a sample of few texts is thin or empty.
    evenly = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = {(r["low"]["first"], r["low"]["second"]) for r in lows} | {((i << 64) // evenly - (1 << 63), -(1 << 63)) for i in range(1, evenly)}
    splitters = np.array(sorted(cuts), np.int64).reshape(-1, 2)
    ranges = len(splitters) + 1

    frequent = seen.groupBy("first", "second").count().where("count > 1").orderBy(F.desc("count"), "first", "second").limit(20_000)
    common_pairs = {(r["first"], r["second"]) for r in frequent.collect()}
    common = np.unique(np.array([first for first, _ in common_pairs], np.int64))

    def deal(batches):
        for batch in batches:
            for first, second, document, at in rows_of(batch):
                to, split = place(splitters, first, second)
                settled, shown = np.zeros((2, len(first)), bool)
                if len(common):
                    known = common[np.minimum(np.searchsorted(common, first), len(common) - 1)] == first
                    split, met = split | known, set()
                    for i in np.flatnonzero(known):
                        pair = (int(first[i]), int(second[i]))
                        if pair in common_pairs:
                            settled[i], shown[i] = True, pair not in met
                            met.add(pair)
                to = np.where(settled, document.astype(np.int64).view(np.uint64) % np.uint64(ranges), to.astype(np.uint64)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (to, split, settled, shown, first, second, document, at)],
                                                 ["range", "split", "settled", "shown", *names])

    def compare(batches):
        batches = [b for b in batches if b.num_rows]
        if batches:
            table = pa.Table.from_batches(batches)
            split, repeated, contested, first, second = (table.column(c).to_numpy().copy() for c in ("split", "settled", "shown", "first", "second"))
            open_ = np.flatnonzero(~repeated)
            repeated[open_], contested[open_] = settle_range(first[open_], second[open_], split[open_])
            rows = np.flatnonzero(repeated | contested)
            found, inner = table.select(["document", "at"]).take(pa.array(rows)).combine_chunks(), ~(split & contested)[rows]
            for name, values in (("repeated", pa.array(repeated[rows])), ("contested", pa.array(contested[rows])),
                                 ("edge", pa.array(first[rows], mask=inner)), ("next", pa.array(second[rows], mask=inner))):
                found = found.append_column(name, values)
            yield from found.to_batches()

    dealt = texts.mapInArrow(deal, "range int, split boolean, settled boolean, shown boolean, " + _SUFFIX)
    return dealt.repartitionById(ranges, "range").mapInArrow(compare, _FOUND)


def across_ranges(found: DataFrame) -> DataFrame:
    """Compare suffixes whose leading token lies in several ranges: they are contested only if their next tokens differ."""
    found = kept(found, "sorted-suffixes")
    differ = found.where("edge is not null").groupBy("edge").agg((F.min("next") != F.max("next")).alias("differ"))
    edges = found.where("edge is not null").join(differ, "edge").withColumn("contested", F.col("differ"))
    columns = ["document", "at", "repeated", "contested"]
    return found.where("edge is null").select(columns).union(edges.select(columns)).where("repeated or contested")


def _inside(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in some [start, end)."""
    change = np.bincount(np.clip(starts, 0, n), minlength=n + 1) - np.bincount(np.clip(ends, 0, n), minlength=n + 1)
    return np.cumsum(change[:n]) > 0


class Passages:
    """The passages of one text, named by where they start."""

    def __init__(self, document: int, text: str, size: int):
        self.document, self.size = document, size
        self.data = text.encode("utf-8", "surrogatepass")
        self.prints = Fingerprints(self.data)
        self.count = max(0, len(self.data) - size + 1)

    def anchor_of(self, span: int) -> np.ndarray:
        """The anchor of every passage among its first ``span`` positions."""
        return window_anchors(self.prints, span, self.size + 1 - span)

    def having(self, anchor_of: np.ndarray, anchors: list | None) -> np.ndarray:
        """Which passages have one of these anchors."""
        flags = np.zeros(len(self.data) + 1, bool)
        flags[np.array(anchors or [], np.int64)] = True
        return flags[anchor_of]

    def suffixes(self, at: np.ndarray, middle: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Rows of _SUFFIX: the first token reads from ``at`` to ``middle``, the second from ``start`` to ``end``."""
        return (self.prints.of(at, middle).view(np.int64), self.prints.of(start, end).view(np.int64),
                np.full(len(at), self.document), at.astype(np.int32))


def repeated_passages(docs: DataFrame, size: int = 200) -> DataFrame:
    """Every byte covered by a ``size``-byte string that also starts somewhere else, same text included.

    Returns one row per input row: ``row`` with all columns but the text, text,
    and ``repeats``, the maximal runs of such bytes as (start, end) in the
    UTF-8 form of the text, in order.
    Strings are judged on the input, overlaps count, and no string crosses
    from one text into another.  A null, empty or short text has no runs, and
    rows that repeat an id with its text count as copies of each other.
    ``size`` is 40 or more.
    """
    wide, narrow = size // 2 + 1, size // 5 + 1
    row = F.struct(*(c for c in docs.columns if c != "text"))
    table = docs.select(row.alias("row"), "text", F.xxhash64("doc_id", "text").alias("document"))

    def each(batch):
        """The passages of each text, with the columns that earlier rounds have added."""
        for document, text, *found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield Passages(document, text, size), *found

    def rows_by(suffixes_of: Callable) -> Callable:
        def rows_of(batch):
            parts = [suffixes_of(*item) for item in each(batch)]
            if parts:
                yield tuple(np.concatenate(column) for column in zip(*parts, strict=True))
        return rows_of

    def gathered(found: DataFrame, **columns: str) -> DataFrame:
        return found.groupBy("document").agg(*(F.collect_set(F.when(F.col(c), F.col("at"))).alias(name) for name, c in columns.items()))

    def at_wide(passages):
        at, half = np.unique(passages.anchor_of(wide)), (size + 1 - wide) // 2
        return passages.suffixes(at, at + half, at + half, at + size + 1 - wide)

    first = sort_suffixes(table.where(F.octet_length("text") >= size).select("document", "text"), rows_by(at_wide))
    first = kept(first.where("repeated").select("document", "at", "repeated"), "wide-anchors")
    # From here on only texts with a possible repeat are read.
    suspects = kept(table.select("document", "text").join(gathered(first, possible="repeated"), "document"), "suspects")

    def at_narrow(passages, possible):
        start = np.flatnonzero(passages.having(passages.anchor_of(wide), possible))
        at, begin, number = np.unique(passages.anchor_of(narrow)[start], return_index=True, return_counts=True)
        return passages.suffixes(at, at + size + 1 - narrow, start[begin], start[begin + number - 1] + size)

    second = across_ranges(sort_suffixes(suspects, rows_by(at_narrow)))
    halfway = kept(suspects.join(gathered(second, sure="repeated", contested="contested"), "document"), "halfway")

    def singly(passages, possible, sure, contested):
        start = np.flatnonzero(passages.having(passages.anchor_of(wide), possible) & passages.having(passages.anchor_of(narrow), contested))
        return passages.suffixes(start, start + size // 2, start + size // 2, start + size)

    third = sort_suffixes(halfway, rows_by(singly)).where("repeated")

    def runs(batches):
        for batch in batches:
            documents, found = [], []
            for passages, possible, sure, _, single in each(batch):
                start = passages.having(passages.anchor_of(wide), possible) & passages.having(passages.anchor_of(narrow), sure)
                start[np.array(single or [], np.int64)] = True
                start = np.flatnonzero(start)
                covered = _inside(start, start + size, len(passages.data))
                edge = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]])))
                documents.append(passages.document)
                found.append([{"start": int(a), "end": int(b)} for a, b in zip(edge[::2], edge[1::2], strict=True)])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([pa.array(documents, pa.int64()), pa.array(found, kind)], ["document", "repeats"])

    runs_type = "array<struct<start:int,end:int>>"
    ready = halfway.join(gathered(third, single="repeated"), "document", "left").select("document", "text", "possible", "sure", "contested", "single")
    spans = kept(ready.mapInArrow(runs, f"document long, repeats {runs_type}").where("size(repeats) > 0").dropDuplicates(["document"]), "runs")
    return table.join(spans, "document", "left").select(
        "row", "text", F.coalesce("repeats", F.array().cast(runs_type)).alias("repeats"))


def without_runs(passages: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Cut the runs out: (row, n_bytes, n_removed, n_spans, kept binary), one row per input row.

    With ``whole_characters`` a character that is only partly covered stays, so
    that the rest is valid UTF-8.
    """
    def cut(batches):
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        for batch in batches:
            out: list[list] = [[], [], [], []]
            for text, repeats in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist(), strict=True):
                data, rest, last = (text or "").encode("utf-8", "surrogatepass"), [], 0
                for run in repeats:
                    start, end = run["start"], run["end"]
                    while whole_characters and start < end and data[start] & 0xC0 == 0x80:
                        start += 1
                    while whole_characters and start < end < len(data) and data[end] & 0xC0 == 0x80:
                        end -= 1
                    rest.append(data[last:start])
                    last = end
                remaining = b"".join([*rest, data[last:]])
                for column, value in zip(out, (len(data), len(data) - len(remaining), len(repeats), remaining), strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(c, t) for c, t in zip(out, types, strict=True))],
                                             ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    row = passages.schema["row"].dataType.simpleString()
    return passages.select("row", "text", "repeats").mapInArrow(cut, f"row {row}, n_bytes long, n_removed long, n_spans long, kept binary")
