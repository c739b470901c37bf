"""Packing documents into training sequences of a fixed length.

Documents longer than a sequence first fill whole sequences.  The rest of
each document goes, longest first, to the open sequence with the least room
that still fits it; a segment tree over the remaining room finds it.  Only
sequences that stay badly filled are joined and cut again, so few documents
are cut and almost nothing is padded.  Every task packs its own documents and
nothing is shuffled.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Byte-level BPE splits a text into these parts before it merges bytes.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizer file in JSON form, in a faster encoder with equal ids."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    model, added = tokenizer["model"], {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = {a + b for a, b in (m if isinstance(m, list) else m.split(" ") for m in model["merges"])}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in model["vocab"].items() if len(piece) == 1 or piece in merged}
    return tiktoken.Encoding("byte_bpe", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens=added)


# Characters that the parts above count as white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(f"[{_SPACE}]{{1000,}}")


def token_ids(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text, added tokens included.

    Long runs of white space are encoded by themselves, since the search for
    parts would go back over each of them: all of a run is one part, but for its
    last character if more text follows, which starts the next part.
    """
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        follows = run.end() < len(text) and not any(text.startswith(t, run.end()) for t in encoder.special_tokens_set)
        end = run.end() - follows
        ids += encoder.encode(text[at : run.start()], allowed_special="all")
        ids += encoder._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoder.encode(text[at:], allowed_special="all")


class OpenSequences:
    """Open sequences by remaining room, in a segment tree: the tightest fit takes log(window) steps."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.at[room].append(sequence)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``need``."""
        node = self.leaves + need
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.at[room].pop()


def best_fit(lengths: list[int], window: int) -> list[list[int]]:
    """Best-fit decreasing: for each sequence, the items it holds."""
    tree, packed = OpenSequences(window), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, sequence = tree.take(lengths[item]) or (window, len(packed))
        if sequence == len(packed):
            packed.append([])
        packed[sequence].append(item)
        if room > lengths[item]:
            tree.add(room - lengths[item], sequence)
    return packed


def _recut(pieces: list[tuple], window: int) -> tuple[list[list[tuple]], list[tuple]]:
    """Join pieces and cut them into full sequences; also returns what is left over."""
    full, open_, room = [], [], window
    for doc, start, ids, total in pieces:
        while len(ids) >= room:
            full.append([*open_, (doc, start, ids[:room], total)])
            start, ids, open_, room = start + room, ids[room:], [], window
        if len(ids):
            open_.append((doc, start, ids, total))
            room -= len(ids)
    return full, open_


def _in_powers(pieces: list[tuple]) -> list[list[tuple]]:
    """Cut the last, partly filled sequence into sequences whose lengths are powers of two."""
    packed = []
    while left := sum(len(p[2]) for p in pieces):
        full, pieces = _recut(pieces, 1 << (left.bit_length() - 1))
        packed += full
    return packed


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, max_padding: int = 24,
                   pool: int = 16_384) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``window`` ids.

    Returns a row per piece: doc_id, start (ids of its document before it),
    length, ids (binary, 32-bit little-endian), doc_tokens, sequence_id and
    offset in the sequence.  A document is its byte-level BPE ids and then
    ``end_id``; a null or empty text is ``end_id`` alone.  Where a text spells an
    added token of the tokenizer, it gets that token's id.  Every id lies in one
    piece.  Sequences are full, at most ``max_padding`` ids short, or as long
    as a power of two (at most a dozen per task, from what is left over).

    ``pool`` is how many document ends a task packs at a time: it bounds the
    memory.  Rows with equal or null ids are packed like any others; columns
    other than doc_id and text are not read.
    """

    def pack(batches):
        encoder = byte_bpe(tokenizer)
        next_id = TaskContext.get().partitionId() << 33
        kept: list[tuple] = []
        doc_type = pa.null()

        def emitted(sequences):
            nonlocal next_id
            columns: list[list] = [[] for _ in range(7)]
            for sequence in sequences:
                offset = 0
                for doc, start, ids, total in sequence:
                    for column, value in zip(columns, (doc, start, len(ids), ids.tobytes(), total, next_id, offset), strict=True):
                        column.append(value)
                    offset += len(ids)
                next_id += 1
            types = (doc_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        def closed(pieces):
            """Pack the pool; badly filled sequences are cut again, and their rest waits for the next pool."""
            packed = [[pieces[i] for i in s] for s in best_fit([len(p[2]) for p in pieces], window)]
            loose = [p for s in packed if sum(len(q[2]) for q in s) < window - max_padding for p in s]
            full, rest = _recut(loose, window)
            return [s for s in packed if sum(len(q[2]) for q in s) >= window - max_padding] + full, rest

        for batch in batches:
            doc_type = batch.column(0).type
            whole = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array([*token_ids(encoder, text or ""), end_id], "<u4")
                cut = len(ids) - len(ids) % window
                whole += [[(doc, at, ids[at : at + window], len(ids))] for at in range(0, cut, window)]
                if cut < len(ids):
                    kept.append((doc, cut, ids[cut:].copy(), len(ids)))
                if len(whole) >= 2048:
                    yield emitted(whole)
                    whole = []
                if len(kept) >= pool:
                    sequences, kept = closed(kept)
                    yield emitted(sequences)
            if whole:
                yield emitted(whole)
        if kept:
            sequences, rest = closed(kept)
            yield emitted(sequences + _in_powers(rest))

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {doc_id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
