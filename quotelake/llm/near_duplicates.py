"""Near-duplicate documents: minhash candidates from combined keys, confirmed on full shingle sets.

A plain minhash index needs a fresh group of hashes for every table.  Here two
small collections of partial keys are kept, and every pair of a left and a right
key acts as one table, so the hashes needed are about the square root of those
tables' number.  Documents that share a left key meet; those that also share a
right key, and whose sketches agree often enough, are joined into families.
Within a family every pair is compared on its full shingle sets.

Documents with equal shingle sets are one class from the start.  Large groups
are compared block against block, and tasks return only enough links to keep
everything connected, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.fingerprints import Fingerprints, mix
from quotelake.llm.groups import components, each_unit, local_components, paired_blocks
from quotelake.llm.storage import kept

SIDE_KEYS = 14  # left keys, and right keys: 196 combined tables
KEY_HASHES = 3
_HASHES = SIDE_KEYS * KEY_HASHES
_SEEDS = np.random.RandomState(11).randint(1, 2**62, 2 * _HASHES, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints of all texts together, and where each text's begin.

    Words are runs without ASCII white space, A-Z in lower case.  A text with
    fewer words than ``size`` has one shingle, all its words; one without
    words has none.
    """
    data = "\n".join(t or "" for t in texts).encode("utf-8", "surrogatepass").lower() + b"\n"
    prints = Fingerprints(data)
    space = _SPACES[prints.data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space])))
    starts, ends = edge[::2], edge[1::2]
    lengths = np.array([len((t or "").encode("utf-8", "surrogatepass")) + 1 for t in texts], np.int64)
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
    words = np.diff(first)
    codes = prints.of(starts, ends)
    owner = np.repeat(np.arange(len(texts)), words)
    rest = first[owner + 1] - np.arange(len(codes))  # words from here to the end of the text
    padded = np.concatenate([codes, np.zeros(size, np.uint64)])
    value = np.zeros(len(codes), np.uint64)
    for i in range(size):
        value = mix(value + np.where(i < rest, padded[i : i + len(codes)], np.uint64(0)) + np.uint64(i + 1))
    usable = (rest >= size) | (np.arange(len(codes)) == first[owner])
    value, owner = value[usable], owner[usable]
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def set_codes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One fingerprint per shingle set; equal for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
    return mix((sums[first[1:]] - sums[first[:-1]]) + np.diff(first).astype(np.uint64)).view(np.int64)


def sketches(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Left keys (64 bits each), and right minhashes cut to a byte each, of non-empty sets."""
    least = np.empty((len(first) - 1, 2 * _HASHES), np.uint64)
    for i, seed in enumerate(_SEEDS):
        least[:, i] = np.minimum.reduceat((values ^ (values >> np.uint64(29))) * seed, first[:-1])
    left = np.zeros((len(least), SIDE_KEYS), np.uint64)
    for i in range(KEY_HASHES):
        left = mix(left + least[:, i:_HASHES:KEY_HASHES])
    left = mix(left + np.arange(SIDE_KEYS, dtype=np.uint64))
    return left.view(np.int64), (mix(least[:, _HASHES:]) >> np.uint64(56)).astype(np.uint8)


def _measured(size: int):
    def measure(batches):
        for whole in batches:
            for at in range(0, max(1, whole.num_rows), 512):
                batch = whole.slice(at, 512)
                values, first = shingle_sets(batch.column(1).to_pylist(), size)
                counts = np.diff(first)
                some = np.flatnonzero(counts)
                left, right = np.zeros((len(counts), SIDE_KEYS), np.int64), np.zeros((len(counts), _HASHES), np.uint8)
                if len(some):
                    left[some], right[some] = sketches(values, np.append(first[some], len(values)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts), pa.array(set_codes(values, first)),
                     pa.array(list(left), pa.list_(pa.int64())), pa.array([r.tobytes() for r in right], pa.binary())],
                    ["doc_id", "n_shingles", "code", "left", "right"])
    return measure


def _forest(n: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each connected item to the smallest one of its component."""
    label = local_components(n, left, right)
    member = np.flatnonzero(label != np.arange(n))
    return member, label[member]


def _agreeing(least_share: float):
    """Among documents with one left key: links between those with a common right key and similar sketches."""
    def link(batches):
        a, b = [], []
        for unit in each_unit(batches):
            ids = unit.column("id").to_numpy()
            right = np.frombuffer(b"".join(unit.column("right").to_pylist()), np.uint8).reshape(len(ids), -1)
            pairs = []
            for at in range(0, len(ids), 128):
                same = right[at : at + 128, None, :] == right[None, :, :]
                common = same.reshape(*same.shape[:2], SIDE_KEYS, KEY_HASHES).all(3).any(2)
                rows, others = np.nonzero(common & (same.sum(2) >= least_share * _HASHES))
                pairs.append((rows + at, others))
            member, head = _forest(len(ids), *(np.concatenate(x) for x in zip(*pairs, strict=True)))
            a.append(ids[member])
            b.append(ids[head])
            if len(a) >= 4096:
                yield _links(a, b)
                a, b = [], []
        yield _links(a, b)
    return link


def _links(a: list, b: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (a, b)], ["a", "b"])


def _similar(percent: int):
    """Among the documents of one family: links between those whose full sets are similar enough."""
    def link(batches):
        for unit in each_unit(batches):
            ids = unit.column("id").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in unit.column("shingles").to_pylist()]
            sizes = np.array([len(s) for s in sets])
            values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]]))
            shared = np.bincount(column)[column] > 1
            owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
            common = np.zeros((len(ids), len(ids)), np.float32)
            cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 4097, 4096))
            for start, end in zip(cuts, cuts[1:], strict=False):
                table = np.zeros((len(ids), 4096), np.float32)
                table[owner[start:end], column[start:end] % 4096] = 1
                common += table @ table.T
            union = sizes[:, None] + sizes[None, :] - common
            member, head = _forest(len(ids), *np.nonzero(100 * common >= percent * union))
            yield _links([ids[member]], [ids[head]])
    return link


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, block: int = 1024) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns (doc_id, n_shingles, component_id) per input row; a component is
    named by its smallest doc_id, reached over any number of links.  A pair at
    80 percent is missed with a chance of about 3 in 10,000, and higher ones
    less.  Texts that are null or have no words have no shingles and are
    linked with nothing.  Rows without a doc_id cannot be named and get a
    null component.  If an id repeats with different texts, each row follows
    its own text.  Columns other than doc_id and text are not read.
    """
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = kept(whole.mapInArrow(
        _measured(shingle), "doc_id long, n_shingles long, code long, left array<long>, right binary"), "sketches")
    full = measured.where("n_shingles > 0 and doc_id is not null")
    classes = kept(full.groupBy("code").agg(F.min("doc_id").alias("id")), "classes")
    heads = (full.join(classes, (full["code"] == classes["code"]) & (full["doc_id"] == classes["id"]), "left_semi")
             .dropDuplicates(["doc_id", "code"]))

    def linked(units: DataFrame, link) -> DataFrame:
        return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(link, "a long, b long")

    keyed = heads.select(F.explode("left").alias("key"), F.col("doc_id").alias("id"), "right")
    alike = linked(paired_blocks(keyed, "key", block).select("unit", "id", "right"), _agreeing(0.55))
    families = kept(components(alike), "families")

    def sets(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                values, first = shingle_sets(batch.column("text").to_pylist(), shingle)
                packed = [values[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("family"), pa.array(packed, pa.binary())],
                                                 ["id", "family", "shingles"])

    # Families grow with the documents, so this join is planned alike at every size.
    members = whole.where("text is not null").join(families.hint("merge"), F.col("doc_id") == F.col("id")).select(
        "id", F.col("component").alias("family"), "text")
    members = kept(members.mapInArrow(sets, "id long, family long, shingles binary").where("length(shingles) > 0"), "sets")
    close = linked(paired_blocks(members, "family", block).select("unit", "id", "shingles"), _similar(percent))
    found = components(close).withColumnRenamed("id", "head")
    named = classes.select("code", F.col("id").alias("head")).join(found, "head", "left").select("code", F.coalesce("component", "head").alias("component_id"))
    return measured.join(named, "code", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
