"""Encoding texts into SentencePiece ids and back.

The encoder looks for the sequence of pieces with the highest total score,
reading a text from left to right.  A piece has a maximal length, so only that
many positions stay open; as soon as all open paths run through one boundary,
the ids before it are final and leave memory.  Words between such boundaries
are encoded once and remembered.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"  # stands for a space inside pieces
_UNKNOWN_PENALTY = 10.0


class PieceCodec:
    """Pieces with scores, byte pieces for characters without one, and a trie to find pieces.

    ``pieces`` lists (piece, score) by id, with None as the score of pieces
    that a text never yields (control pieces).  Byte pieces are named
    ``<0x00>`` to ``<0xFF>``; each scores as much as an unknown character.
    """

    def __init__(self, pieces: list[tuple[str, float | None]], remembered: int = 300_000):
        self.names = [name for name, _ in pieces]
        self.bytes = {i: int(name[3:5], 16) for i, name in enumerate(self.names) if re.fullmatch(r"<0x[0-9A-F]{2}>", name)}
        self.byte_ids = {value: i for i, value in self.bytes.items()}
        if len(self.byte_ids) != 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        normal = {name: (i, score) for i, (name, score) in enumerate(pieces) if score is not None and i not in self.bytes}
        self.unknown = min([score for _, score in normal.values()], default=0.0) - _UNKNOWN_PENALTY
        self.longest = max(map(len, normal), default=1)
        self.trie: dict = {}
        for name, found in normal.items():
            node = self.trie
            for char in name:
                node = node.setdefault(char, {})
            node[""] = found
        self.single = {name for name in normal if len(name) == 1}
        # Where no piece crosses from a character into a space mark or over a line break, words stand alone.
        apart = not any(SPACE in name.lstrip(SPACE) or ("\n" in name and len(name) > 1) for name in normal)
        self.words = re.compile(rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if apart else r"(?s).+")
        self.written = [bytes([self.bytes[i]]) if i in self.bytes else name.replace(SPACE, " ").encode() for i, name in enumerate(self.names)]
        self.remembered, self.known = remembered, {}

    def stream(self, text: str) -> Iterator[list[int]]:
        """Viterbi over one text, yielding ids as soon as they are final.

        Positions at or before ``settled`` are decided.  ``ways[j]`` is the best
        way to reach position j: (score, where its last piece starts, its id).
        """
        ways: dict[int, tuple[float, int, int | None]] = {0: (0.0, 0, None)}
        settled, furthest, n = 0, 0, len(text)
        for i in range(n):
            score = ways[i][0]
            node, j = self.trie, i
            for char in text[i : i + self.longest]:
                node = node.get(char)
                if node is None:
                    break
                j += 1
                found = node.get("")
                if found is not None:
                    total, best = score + found[1], ways.get(j)
                    if best is None or total > best[0]:
                        ways[j] = (total, i, found[0])
                        if j > furthest:
                            furthest = j
            if text[i] not in self.single and (i + 1 not in ways or score + self.unknown > ways[i + 1][0]):
                ways[i + 1] = (score + self.unknown, i, None)
            if furthest <= i:
                furthest = i + 1
            if furthest == i + 1:  # nothing is open beyond it, so every path runs through i + 1
                yield self._ids(text, settled, i + 1, ways)
                ways, settled = {i + 1: ways[i + 1]}, i + 1
            elif i - settled >= 2 * self.longest:
                common = self._meeting(ways, i + 1, settled)
                if common > settled:
                    yield self._ids(text, settled, common, ways)
                    ways = {at: way for at, way in ways.items() if at >= common}
                    settled = common
        if settled < n:
            yield self._ids(text, settled, n, ways)

    @staticmethod
    def _meeting(ways: dict, first: int, settled: int) -> int:
        """The last boundary that all open paths share."""
        open_ = {at for at in ways if at >= first}
        while len(open_) > 1:
            last = max(open_)
            open_.remove(last)
            open_.add(max(ways[last][1], settled))
        return open_.pop() if min(open_) < first else settled

    def _ids(self, text: str, start: int, end: int, ways: dict) -> list[int]:
        """Ids of the best path from ``start`` to ``end``."""
        steps = []
        while end > start:
            _, begin, piece = ways[end]
            steps.append([piece] if piece is not None else [self.byte_ids[b] for b in text[begin:end].encode("utf-8", "surrogatepass")])
            end = begin
        return [i for ids in reversed(steps) for i in ids]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, with a space put before it; an empty text has none."""
        if not text:
            return []
        known, ids = self.known, []
        for word in self.words.findall((" " + text).replace(" ", SPACE)):
            found = known.get(word)
            if found is None:
                found = [i for part in self.stream(word) for i in part]
                if len(word) <= 64:
                    if len(known) >= self.remembered:
                        known.clear()
                    known[word] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids: the exact inverse of ``encode`` unless the text holds the space mark itself."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def codec_from_model(path: str) -> PieceCodec:
    """The codec of a SentencePiece model file.

    Unigram models carry log-probabilities.  The scores of other models are
    merge ranks, which do not add up; there the score is the log-probability
    of that rank under Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = range(model.get_piece_size())
    scores = [model.get_score(i) for i in size]
    ranked = all(s == int(s) for s in scores)
    zipf = lambda s: -math.log((1 - s if s > -1e8 else len(scores)) + 10.0)
    plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in size]
    return PieceCodec([(model.id_to_piece(i), (zipf(s) if ranked else s) if plain[i] else None) for i, s in zip(size, scores, strict=True)])


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids array<int>) of every whole text; a null or empty text has no ids.

    Each input row gives one output row, also if ids are null or repeated;
    columns other than doc_id and text are not read.
    """
    return encode_and_check(docs, model).select("doc_id", "ids")


def encode_and_check(docs: DataFrame, model: str) -> DataFrame:
    """Like ``encode_pieces``, with ``exact``: whether decoding the ids gives the text back."""

    def encode(batches):
        codec = codec_from_model(model)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = [codec.encode(t) for t in texts]
            exact = [codec.decode(i) == t for i, t in zip(ids, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())],
                                             ["doc_id", "ids", "exact"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, ids array<int>, exact boolean")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, text) of rows of (doc_id, ids); null or empty ids give an empty text."""

    def decode(batches):
        codec = codec_from_model(model)
        for batch in batches:
            texts = [codec.decode(i or []) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    doc_id = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {doc_id}, text string")
