"""Personal data in texts: exact patterns, plus a character-level tagger that has learned their shapes.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers that are well formed.  A bidirectional LSTM with CRF transitions,
trained here on the spans the patterns found, adds strings that look the same
but fail a rule, such as a card number with a wrong check digit.  It reads
overlapping windows; their scores are averaged per character and each stretch
of text is then decoded as a whole, so a span never depends on where a window
happened to start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm import spans as S

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP = 64, 32
_PIECE, _SHARED = 64, 8  # windows of a long stretch that are decoded at once, and those on either side that give context
_POOL = 2048  # windows that are scored at once

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CLUE = re.compile(r"[0-9@]")
_DIGIT = re.compile(r"[0-9]")


def _digits(text: str) -> list[int]:
    return [int(c) for c in _DIGIT.findall(text)]


def is_card(text: str) -> bool:
    """12 to 19 digits whose Luhn sum is a multiple of ten."""
    if len(text) > 2 * 19:
        return False
    digits = _digits(text)
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[S.Span]:
    """Matches of [A-Za-z0-9._%+-]+@domain, found from the @ so that long words cost nothing."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            last = m.end()
    return found


def pattern_spans(text: str) -> list[S.Span]:
    """The well-formed e-mail addresses, IP addresses, card and phone numbers of one text."""
    if not _CLUE.search(text):
        return []
    return S.ordered(
        _emails(text)
        + S.matches("ip", _IP, text, lambda t: all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in t.split("."))))
        + S.matches("card", _CARD, text, is_card)
        + S.matches("phone", _PHONE, text, lambda t: 9 <= len(_digits(t)) <= 15), KINDS)


def clue_windows(text: str) -> list[int]:
    """Starts of the windows that hold a digit or an @.

    Every reported span holds one, so the other windows cannot change the result.
    """
    cells = sorted({m.start() // STEP for m in _CLUE.finditer(text)})
    return [STEP * c for c in sorted({max(0, c - 1) for c in cells} | set(cells))]


def encoded(text: str) -> np.ndarray:
    """A code from 1 to 129 per character; 0 is padding."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, points + 1, 129).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + np.squeeze(top, axis)


class Tagger:
    """A small BiLSTM-CRF over characters, written in numpy.

    Tags: 0 for ordinary text, then one for the first and one for each
    further character of every kind.
    """

    TAGS = 1 + 2 * len(KINDS)

    def __init__(self, hidden: int = 16, seed: int = 0):
        rng = np.random.RandomState(seed)
        self.hidden = hidden
        draw = lambda *shape: (rng.randn(*shape) * 0.2).astype(np.float32)
        self.weights = {"out": draw(2 * hidden, self.TAGS), "out_bias": np.zeros(self.TAGS, np.float32),
                        "moves": np.zeros((self.TAGS, self.TAGS), np.float32)}
        for side in ("left", "right"):
            self.weights |= {f"{side}_in": draw(130, 4 * hidden), f"{side}_state": draw(hidden, 4 * hidden)}

    def _read(self, codes: np.ndarray, side: str, keep: bool) -> tuple[np.ndarray, list]:
        """Run one direction; returns the states, and what the gradient needs if asked to keep it."""
        n, steps, size = *codes.shape, self.hidden
        state = cell = np.zeros((n, size), np.float32)
        states, trace = np.empty((n, steps, size), np.float32), []
        for t in range(steps) if side == "left" else reversed(range(steps)):
            gates = self.weights[f"{side}_in"][codes[:, t]] + state @ self.weights[f"{side}_state"]
            opened, new = _sigmoid(gates[:, : 3 * size]), np.tanh(gates[:, 3 * size :])
            last_state, last_cell = state, cell
            cell = opened[:, size : 2 * size] * cell + opened[:, :size] * new
            squashed = np.tanh(cell)
            state = opened[:, 2 * size :] * squashed
            states[:, t] = state
            if keep:
                trace.append((t, opened, new, last_state, last_cell, squashed))
        return states, trace

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Tag scores per window and character."""
        both = np.concatenate([self._read(codes, side, False)[0] for side in ("left", "right")], 2)
        return both @ self.weights["out"] + self.weights["out_bias"]

    def _gradient(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of the tag sequences."""
        w, (n, steps), size = self.weights, codes.shape, self.hidden
        runs = {side: self._read(codes, side, True) for side in ("left", "right")}
        both = np.concatenate([runs["left"][0], runs["right"][0]], 2)
        emit, moves = both @ w["out"] + w["out_bias"], w["moves"]
        ahead, behind = np.empty_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, steps):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + emit[:, t]
        for t in range(steps - 2, -1, -1):
            behind[:, t] = _log_sum(moves + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        d_emit = np.exp(ahead + behind - total[:, None, None])
        np.put_along_axis(d_emit, tags[:, :, None], np.take_along_axis(d_emit, tags[:, :, None], 2) - 1, 2)
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (emit + behind)[:, 1:, None, :] - total[:, None, None, None])
        d_moves = pairs.sum((0, 1))
        np.add.at(d_moves, (tags[:, :-1], tags[:, 1:]), -1)
        d_emit /= n
        grads = {"moves": d_moves / n, "out_bias": d_emit.sum((0, 1)),
                 "out": both.reshape(-1, 2 * size).T @ d_emit.reshape(-1, self.TAGS)}
        d_both = d_emit @ w["out"].T
        for side, d_states in (("left", d_both[:, :, :size]), ("right", d_both[:, :, size:])):
            d_in, d_rec = np.zeros_like(w[f"{side}_in"]), np.zeros_like(w[f"{side}_state"])
            d_state = d_cell = np.zeros((n, size), np.float32)
            for t, opened, new, last_state, last_cell, squashed in reversed(runs[side][1]):
                enter, keep, leave = opened[:, :size], opened[:, size : 2 * size], opened[:, 2 * size :]
                d_state = d_state + d_states[:, t]
                d_cell = d_cell + d_state * leave * (1 - squashed**2)
                d_gates = np.concatenate([
                    d_cell * new * enter * (1 - enter), d_cell * last_cell * keep * (1 - keep),
                    d_state * squashed * leave * (1 - leave), d_cell * enter * (1 - new**2)], 1)
                np.add.at(d_in, codes[:, t], d_gates)
                d_rec += last_state.T @ d_gates
                d_state, d_cell = d_gates @ w[f"{side}_state"].T, d_cell * keep
            grads |= {f"{side}_in": d_in, f"{side}_state": d_rec}
        return grads

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 240, batch: int = 64, rate: float = 0.02) -> Tagger:
        """Adam over random batches.  Digits are redrawn, so that shapes are learned and not numbers."""
        rng = np.random.RandomState(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        zero = ord("0") + 1
        for step in range(1, steps + 1):
            rows = rng.randint(0, len(codes), batch)
            x = codes[rows]
            x = np.where((x >= zero) & (x < zero + 10), rng.randint(zero, zero + 10, x.shape), x)
            pace = rate * (1 - step / (steps + 1))
            for name, grad in self._gradient(x, tags[rows]).items():
                grad = np.clip(grad, -5, 5)
                mean[name] = 0.9 * mean[name] + 0.1 * grad
                square[name] = 0.99 * square[name] + 0.01 * grad**2
                self.weights[name] = (self.weights[name] - pace * (mean[name] / (1 - 0.9**step)) / (
                    np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self

    def decode(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """The best tag sequence of each stretch of scores, many stretches at a time."""
        best: list = [None] * len(stretches)
        by_length = sorted(range(len(stretches)), key=lambda i: len(stretches[i]))
        for at in range(0, len(by_length), 256):
            some = by_length[at : at + 256]
            longest = len(stretches[some[-1]])
            emit = np.zeros((len(some), longest, self.TAGS), np.float32)
            emit[:, :, 1:] = -50  # padding reads as ordinary text
            for row, i in enumerate(some):
                emit[row, : len(stretches[i])] = stretches[i]
            score, back = emit[:, 0], np.zeros((len(some), longest, self.TAGS), np.uint8)
            for t in range(1, longest):
                options = score[:, :, None] + self.weights["moves"]
                back[:, t] = options.argmax(1)
                score = options.max(1) + emit[:, t]
            tags = np.zeros((len(some), longest), np.uint8)
            tags[:, -1] = score.argmax(1)
            for t in range(longest - 1, 0, -1):
                tags[:, t - 1] = back[np.arange(len(some)), t, tags[:, t]]
            for row, i in enumerate(some):
                best[i] = tags[row, : len(stretches[i])]
        return best


def _window_codes(codes: np.ndarray, starts: list[int]) -> np.ndarray:
    padded = np.concatenate([codes, np.zeros(WINDOW, np.uint8)])
    return padded[np.asarray(starts)[:, None] + np.arange(WINDOW)]


def _pieces(starts: list[int]) -> Iterator[tuple[list[int], int, int]]:
    """Stretches of overlapping windows, and which characters each settles.

    A long stretch is cut into pieces that share some windows.  The best tags of
    a piece have long become independent of its ends where the next one takes
    over, so the cuts do not show.
    """
    cuts = [0, *(np.flatnonzero(np.diff(starts) > STEP) + 1).tolist(), len(starts)]
    for first, end in zip(cuts, cuts[1:], strict=False):
        for at in range(first, end, _PIECE):
            last = min(at + _PIECE, end)
            yield starts[max(first, at - _SHARED) : min(end, last + _SHARED)], starts[at], starts[last] if last < end else starts[end - 1] + WINDOW


def _tag(tagger: Tagger, pieces: list[tuple]) -> None:
    """Score and decode pieces (tags of the text, codes of the windows, their starts, settled range) into their texts' tags.

    A character's score is the mean over the windows that cover it, weighted
    towards the middle of a window, where both sides are in sight.
    """
    scores, at, stretches = tagger.scores(np.concatenate([codes for _, codes, *_ in pieces])), 0, []
    weight = np.minimum(np.arange(WINDOW) + 1, WINDOW - np.arange(WINDOW)).astype(np.float32)[:, None]
    for tags, _, starts, _, _ in pieces:
        total = np.zeros((starts[-1] - starts[0] + WINDOW, tagger.TAGS), np.float32)
        share = np.zeros((len(total), 1), np.float32)
        for start in starts:
            total[start - starts[0] :][:WINDOW] += scores[at] * weight
            share[start - starts[0] :][:WINDOW] += weight
            at += 1
        stretches.append((total / share)[: len(tags) - starts[0]])
    for (tags, _, starts, begin, end), best in zip(pieces, tagger.decode(stretches), strict=True):
        tags[begin:end] = best[begin - starts[0] : end - starts[0]]


def learned_spans(texts: list[str], tagger: Tagger) -> list[list[S.Span]]:
    """Spans that the tagger sees in each text, overlapping windows reconciled.

    Besides a few bytes per character of the texts, memory is bounded by
    ``_POOL`` windows, however long a text is.
    """
    tagged, waiting, n_waiting = [np.zeros(len(text), np.uint8) for text in texts], [], 0
    for text, tags in zip(texts, tagged, strict=True):
        if starts := clue_windows(text):
            codes = encoded(text)
            for windows, begin, end in _pieces(starts):
                part = codes[windows[0] : windows[-1] + WINDOW]
                waiting.append((tags, _window_codes(part, np.subtract(windows, windows[0])), windows, begin, end))
                n_waiting += len(windows)
                if n_waiting >= _POOL:
                    _tag(tagger, waiting)
                    waiting, n_waiting = [], 0
    if waiting:
        _tag(tagger, waiting)
    found: list[list[S.Span]] = []
    for tags in tagged:
        kinds = (tags + 1) // 2
        cuts = np.flatnonzero((kinds[1:] != kinds[:-1]) | (tags[1:] % 2 == 1)) + 1
        edges = [0, *cuts.tolist(), len(tags)]
        found.append([(KINDS[kinds[a] - 1], a, b) for a, b in zip(edges, edges[1:], strict=False) if a < b and kinds[a]])
    return found


def plausible(text: str, span: S.Span) -> bool:
    """A learned span counts if it has the substance of its kind."""
    part, kind = text[span[1] : span[2]], span[0]
    digits = len(_DIGIT.findall(part))
    return {"email": "@" in part and "." in part, "ip": digits >= 4 and part.count(".") == 3,
            "card": 12 <= digits <= 19, "phone": 7 <= digits <= 15}[kind]


def _examples(batches):
    """Windows around pattern spans, each with its tags."""
    for batch in batches:
        windows, tags = [], []
        for text in batch.column(0).to_pylist():
            spans = pattern_spans(text or "")
            if not spans:
                continue
            marks = np.zeros(len(text) + WINDOW, np.uint8)
            for kind, start, end in reversed(spans):
                marks[start:end] = 2 * KINDS.index(kind) + 2
                marks[start] -= 1
            starts = clue_windows(text)
            for start, codes in zip(starts, _window_codes(encoded(text), starts), strict=True):
                windows.append(codes.tobytes())
                tags.append(marks[start : start + WINDOW].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array(tags, pa.binary())], ["codes", "tags"])


def train_tagger(docs: DataFrame, max_windows: int = 3000) -> Tagger | None:
    """Fit the tagger on windows around pattern spans; None if there are no such spans.

    At most ``max_windows`` windows, picked by hash from all documents, are
    brought to the driver (128 bytes each).
    """
    rows = (docs.select("text").mapInArrow(_examples, "codes binary, tags binary")
            .dropDuplicates(["codes"]).orderBy(F.xxhash64("codes"), "codes").limit(max_windows).collect())
    if not rows:
        return None
    as_array = lambda name: np.frombuffer(b"".join(r[name] for r in rows), np.uint8).reshape(-1, WINDOW)
    return Tagger().fit(as_array("codes").astype(int), as_array("tags").astype(int))


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Personal data per document: (doc_id, pattern_spans, learned_spans), whole texts.

    Spans count characters, end exclusive.  ``learned_spans`` are the tagger's
    findings that touch no pattern span.  A null or empty text has no spans.
    Each input row gives one output row, also if ids are null or repeated;
    columns other than doc_id and text are not read.
    """
    tagger = tagger or train_tagger(docs)

    def find(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            base = [pattern_spans(t) for t in texts]
            more = learned_spans(texts, tagger) if tagger else [[] for _ in texts]
            more = [[s for s in new if plausible(t, s) and not S.overlaps(s, old)]
                    for t, old, new in zip(texts, base, more, strict=True)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([S.as_structs(x) for x in s], kind) for s in (base, more))],
                ["doc_id", "pattern_spans", "learned_spans"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {doc_id}, pattern_spans {S.SPAN_TYPE}, learned_spans {S.SPAN_TYPE}")
