"""Quality scores for documents, learned from labels.

A text becomes a short vector of statistics.  Random Fourier features of that
vector approximate a Gaussian kernel, so a linear ridge fit on them draws
curved borders.  Each partition sums its share of the normal equations, and
only those sums meet.  Isotonic calibration on documents that took no part in
the fit turns the ridge output into the share of good documents.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.storage import kept

STATISTICS = ("log words", "mean word length", "spread of word lengths", "distinct words", "share of the top word",
              "repeated neighbours", "distinct lines", "punctuation", "digits", "capitals", "symbols", "line breaks",
              "words ending in a symbol", "compressed size", "longest word")

_SYMBOLS = bytes(chr(i) in "#$%&*+<=>@\\^_`|~{}[]!" for i in range(256))
_KINDS = np.zeros((4, 256), np.float64)
for _i in range(128):
    _c = chr(_i)
    _KINDS[:, _i] = (not _c.isalnum() and not _c.isspace(), _c.isdigit(), _c.isupper(), bool(_SYMBOLS[_i]))


def statistics(text: str | None) -> list[float]:
    """The statistics of one whole text, named in STATISTICS.  A null or empty text gives zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = [line for line in data.split(b"\n") if line.strip()]
    shares = _KINDS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    n = len(words)
    return [
        float(np.log1p(n)), float(min(lengths.mean(), 30)), float(min(lengths.std(), 30)), len(counts) / n**0.9,
        max(counts.values()) / n, sum(map(bytes.__eq__, words, words[1:])) / n, len(set(lines)) / len(lines), *shares.tolist(),
        len(lines) / n, sum(_SYMBOLS[w[-1]] for w in words) / n, len(zlib.compress(data, 1)) / len(data),
        float(np.log1p(lengths.max())),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics array<double>) of every row of documents."""

    def measure(batches):
        for batch in batches:
            values = [statistics(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.float64()))],
                                             ["doc_id", "statistics"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {doc_id}, statistics array<double>")


@dataclass
class QualityModel:
    """Standardisation, random features, ridge weights and the calibration curve."""

    center: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve_x: np.ndarray
    curve_y: np.ndarray

    def features(self, values: np.ndarray) -> np.ndarray:
        z = np.clip((values - self.center) / self.scale, -6, 6)
        return np.hstack([np.cos(z @ self.waves + self.phases) * np.sqrt(2 / len(self.phases)), z / 4, np.ones((len(z), 1))])

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def score(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(values), self.curve_x, self.curve_y)


def isotonic(x: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the rising curve closest to the shares good/count at sorted x (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for at, g, c in zip(x, good, count, strict=True):
        blocks.append([at * c, g, c])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], np.clip(sums[:, 1] / sums[:, 2], 0, 1)


def _as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def fit_quality(labelled: DataFrame, waves: int = 192, width: float = 5.0, ridge: float = 1e-3, seed: int = 0) -> QualityModel | None:
    """Fit on rows of (statistics, label 0 or 1, calibrate boolean).

    Rows with ``calibrate`` set only shape the calibration curve.  Returns
    None if there is no row to fit on.  The driver receives sums whose size
    depends on ``waves`` alone: one block for each of at most 32 groups of
    partitions, and the calibration scores counted in 2,000 steps.
    """
    fitting = labelled.where(~F.col("calibrate"))
    size = range(len(STATISTICS))
    totals = fitting.agg(
        F.count("*").alias("n"), *(F.avg(F.col("statistics")[i]).alias(f"m{i}") for i in size),
        *(F.stddev_pop(F.col("statistics")[i]).alias(f"s{i}") for i in size)).first()
    if not totals["n"]:
        return None
    rng = np.random.RandomState(seed)
    model = QualityModel(
        np.array([totals[f"m{i}"] for i in size]), np.array([max(totals[f"s{i}"], 1e-3) for i in size]),
        rng.randn(len(STATISTICS), waves) / width, rng.rand(waves) * 2 * np.pi, np.zeros(0), np.zeros(1), np.zeros(1))

    def sums(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                z = model.features(_as_matrix(batch.column(0)))
                total = total + z.T @ np.hstack([z, batch.column(1).to_numpy(zero_copy_only=False)[:, None]])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def added(batches):
        total = sum(np.frombuffer(x, np.float64) for b in batches for x in b.column(0).to_pylist())
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    rows = (fitting.select("statistics", F.col("label").cast("double")).mapInArrow(sums, "sums binary")
            .repartition(32).mapInArrow(added, "sums binary").collect())
    terms = waves + len(STATISTICS) + 1
    total = sum(np.frombuffer(r["sums"], np.float64) for r in rows).reshape(terms, terms + 1)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * totals["n"] * np.eye(terms) / terms, total[:, -1])

    def raw(batches):
        for batch in batches:
            values = np.clip(model.raw(_as_matrix(batch.column(0))), -0.5, 1.5)
            yield pa.RecordBatch.from_arrays([pa.array(np.round(values, 3)), batch.column(1)], ["raw", "label"])

    curve = (labelled.where("calibrate").select("statistics", F.col("label").cast("double"))
             .mapInArrow(raw, "raw double, label double").groupBy("raw").agg(F.sum("label").alias("good"), F.count("*").alias("n"))
             .orderBy("raw").collect())
    if curve:
        x, good, n = np.array([tuple(r) for r in curve]).T
        model.curve_x, model.curve_y = isotonic(x, good, n)
    else:
        model.curve_x, model.curve_y = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def fold(doc_id) -> F.Column:
    """Fold 0 to 4 of a document, from the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def learn_quality(table: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit a model on the labelled rows of a table of (doc_id, statistics).

    ``labels`` has (doc_id, quality 0 or 1).  Fold 0 of the documents is held
    out of all learning, fold 1 shapes the calibration, the rest is fitted.
    Null labels are left out; a document labelled both 0 and 1 counts as 0.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    return fit_quality(table.withColumn("fold", fold("doc_id")).where("fold != 0").join(known, "doc_id")
                       .select("statistics", "label", (F.col("fold") == 1).alias("calibrate")))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: (doc_id, held_out, score), from 0 to 1, higher for better.

    See ``learn_quality`` for the labels.  Neither ids nor languages nor
    sources take part in a score.  Empty texts are scored like any other.
    Without a usable label every score is 0.5.  Each input row gives one
    output row.
    """
    table = kept(document_statistics(docs), "statistics")
    model = learn_quality(table, labels)

    def score(batches):
        for batch in batches:
            values = _as_matrix(batch.column(1))
            scores = model.score(values) if model else np.full(len(values), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    doc_id = table.schema["doc_id"].dataType.simpleString()
    scored = table.select("doc_id", "statistics").mapInArrow(score, f"doc_id {doc_id}, score double")
    return scored.select("doc_id", F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"), "score")


def keep_good(docs: DataFrame, labels: DataFrame, least: float) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns.

    Rows are judged as in ``score_quality``; no row is moved to another task.
    """
    model = learn_quality(kept(document_statistics(docs), "statistics"), labels)
    text = docs.columns.index("text")

    def good(batches):
        for batch in batches:
            if batch.num_rows:
                values = np.array([statistics(t) for t in batch.column(text).to_pylist()])
                yield batch.filter(pa.array(model.score(values) >= least))

    return docs.mapInArrow(good, docs.schema) if model else docs
