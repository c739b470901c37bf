"""Text operators against brute force.  All texts, credentials and personal data are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelake.llm import near_duplicates, packing, personal_data, piece_codec, quality, repeated_passages, secret_scan
from quotelake.llm.fingerprints import Fingerprints

SCHEMA = "doc_id long, text string, repeats string, document long"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def documents(spark, texts):
    """Rows with ids from 1 and two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts, 1)], SCHEMA)


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 7))) for _ in range(n)]


ODD = [None, "", " ", "\n\t", "x", "a b", "é" * 500, "ab " * 3000, "word " * 3 + "    end"]


def test_near_duplicates_equal_brute_force(spark):
    base = words(1, 120)
    texts = ODD + ["A b", " ".join(base), " ".join(base).upper().replace("É", "é"), " ".join(base), " ".join(words(2, 90))]
    for i in range(40):
        copy = list(base)
        for at in random.Random(i).sample(range(120), i % 8):
            copy[at] = f"w{i}x{at}"
        texts.append(" ".join(copy))
    got = near_duplicates.near_duplicates(documents(spark, texts), shingle=4, block=8).collect()
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i + 1: (len(s), g + 1) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_repeated_passages_equal_brute_force(spark):
    shared, tail = " ".join(words(3, 60)), " ".join(words(4, 30))
    texts = ODD + [f"{' '.join(words(10 + i, 20))} {shared[i * 7:]} {tail} {' '.join(words(40 + i, 9))}" for i in range(12)] + [shared, shared[20:150]]
    size = 50
    got = repeated_passages.without_runs(repeated_passages.repeated_passages(documents(spark, texts), size)).select("row.doc_id", "n_removed", "n_spans", "kept").collect()
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    want = {}
    for i, d in enumerate(data, 1):
        cover = np.zeros(len(d) + 2, bool)
        for at in range(len(d) - size + 1):
            if seen[d[at : at + size]] > 1:
                cover[at + 1 : at + 1 + size] = True
        want[i] = (int(cover.sum()), int((np.diff(cover.astype(int)) == 1).sum()), bytes(b for b, c in zip(d, cover[1:], strict=False) if not c))
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_suffixes_of_few_long_texts_are_spread(spark):
    texts = ["".join(words(i, 4000)) for i in range(3)] * 2

    def rows_of(batch):
        for document, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            prints = Fingerprints(text.encode())
            at = np.arange(len(prints.data) - 32)
            yield prints.of(at, at + 16).view(np.int64), prints.of(at + 16, at + 32).view(np.int64), np.full(len(at), document), at.astype(np.int32)

    table = spark.createDataFrame(list(enumerate(texts)), "document long, text string")
    found = repeated_passages.sort_suffixes(table, rows_of).where("repeated").groupBy(F.spark_partition_id()).count().collect()
    sizes = [r["count"] for r in found]
    assert sum(sizes) == sum(len(t.encode()) - 32 for t in texts) and max(sizes) < 0.2 * sum(sizes)


@pytest.mark.parametrize("seed", range(3))
def test_repeats_across_ranges_are_found(spark, seed):
    rng = np.random.default_rng(seed)
    tokens = {d: (rng.zipf(1.3, 3000) % 40, rng.integers(0, 5, 3000) ** 3) for d in range(8)}

    def rows_of(batch):
        for document in batch.column("document").to_pylist():
            first, second = tokens[document]
            yield first.astype(np.int64), second.astype(np.int64), np.full(3000, document), np.arange(3000, dtype=np.int32)

    table = spark.createDataFrame([(d, "x" * 3000) for d in tokens], "document long, text string")
    found = repeated_passages.across_ranges(repeated_passages.sort_suffixes(table, rows_of, sample=0.3, range_rows=500)).collect()
    pairs = {(d, i): (int(a), int(b)) for d, (x, y) in tokens.items() for i, (a, b) in enumerate(zip(x, y, strict=True))}
    times, nexts = Counter(pairs.values()), Counter(first for first, _ in set(pairs.values()))
    assert {(r.document, r.at) for r in found if r.repeated} == {at for at, pair in pairs.items() if times[pair] > 1}
    assert {pairs[r.document, r.at] for r in found if r.contested} == {pair for pair in times if nexts[pair[0]] > 1}


def test_packing_holds_every_id_once(spark):
    texts = ODD + [" ".join(words(i, 5 + 37 * i)) for i in range(60)] + ["<|endoftext|> it's 10,000 　 ok", "a <|endoftext|> b", "a  <|endoftext|><|endoftext|>\n",
                    "a" + " " * 5000 + "b", "x" + "\n" * 2000 + "y" + "\u3000" * 1500 + "\tz", "a" + " " * 2000 + "<|endoftext|>" + " " * 1200 + "é", "\x1c" * 1500 + " q"]
    rows = packing.pack_documents(documents(spark, texts), f"{TOKENIZERS}/byte_bpe_50k.json", window=256, pool=20).collect()
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    for i, text in enumerate(texts, 1):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    for sequence in {r.sequence_id for r in rows}:
        pieces = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        length = sum(r.length for r in pieces)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert 256 - 24 <= length <= 256 or length & (length - 1) == 0


def test_best_fit_takes_the_tightest_sequence():
    assert sorted(map(sorted, packing.best_fit([6, 5, 4, 3, 2], 10))) == [[0, 2], [1, 3, 4]]


def _unigram_model(pieces):
    """A SentencePiece model file for the same pieces, as the library reads it."""
    varint = lambda n: bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])
    field = lambda number, data: varint(number << 3 | 2) + varint(len(data)) + data
    flag = lambda number, value: varint(number << 3) + varint(value)
    out = b""
    for i, (name, score) in enumerate(pieces):
        kind = 2 if i == 0 else 6 if name.startswith("<0x") else 1
        out += field(1, field(1, name.encode()) + varint(2 << 3 | 5) + np.float32(score or 0).tobytes() + flag(3, kind))
    return out + field(2, flag(3, 1) + flag(35, 1)) + field(3, field(1, b"identity") + flag(3, 1) + flag(4, 0) + flag(5, 1))


def test_pieces_equal_the_library_and_decode_exactly():
    rng = random.Random(5)
    names = sorted({"".join(rng.choice("▁abc") if k == 0 else rng.choice("abc") for k in range(rng.randint(1, 5))) for _ in range(120)} | set("▁abc"))
    pieces = [("<unk>", None)] + [(f"<0x{b:02X}>", 0.0) for b in range(256)] + [(n, -float(rng.randint(1, 4000)) / 256) for n in names]
    codec = piece_codec.PieceCodec(pieces)
    library = sentencepiece.SentencePieceProcessor(model_proto=_unigram_model(pieces))
    for i in range(300):
        text = "".join(rng.choice("abc abcé\n") for _ in range(rng.randint(1, 400)))
        ids = codec.encode(text)
        assert ids == library.encode(text), (i, text)
        assert codec.decode(ids) == text
    whole = "".join(rng.choice("abc") for _ in range(5000))
    parts = list(codec.stream(whole))
    assert len(parts) > 10 and "".join(codec.names[x] for p in parts for x in p) == whole


def test_piece_ids_of_documents(spark):
    model = f"{TOKENIZERS}/piece_bpe_32k.model"
    docs = documents(spark, ODD)
    rows = piece_codec.encode_and_check(docs, model).collect()
    assert len(rows) == len(ODD) and all(r.exact for r in rows)
    decoded = piece_codec.decode_pieces(piece_codec.encode_pieces(docs, model), model).collect()
    assert {r.doc_id: r.text for r in decoded} == {i: t or "" for i, t in enumerate(ODD, 1)}


def test_personal_data(spark):
    texts = ODD + ["write to a.b+c@mail.example.com, or x@y", "host 10.0.0.256 and 10.0.0.25", "card 4111 1111 1111 1111.", "card 4111 1111 1111 1112",
                   "+1 (555) 010-9999 x"] + [f"call +1 (555) 010-{i:04} or mail u{i}@example.org" for i in range(40)]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    found = lambda i: [(s.kind, texts[i][s.start : s.end]) for s in rows[i + 1].pattern_spans]
    at = len(ODD)
    assert found(at) == [("email", "a.b+c@mail.example.com")]
    assert found(at + 1) == [("ip", "10.0.0.25")]
    assert found(at + 2) == [("card", "4111 1111 1111 1111")]
    assert found(at + 3) == []
    assert found(at + 4) == [("phone", "+1 (555) 010-9999")]
    assert all(not rows[i + 1].pattern_spans and not rows[i + 1].learned_spans for i in range(at))


def test_tagger_learns_shapes():
    rng = np.random.RandomState(0)
    texts = [f"{'ab ' * rng.randint(1, 9)}id {rng.randint(10**7, 10**8)}{rng.randint(10**7, 10**8)} end of it" for _ in range(200)]
    codes = np.array([personal_data._window_codes(personal_data.encoded(t), [0])[0] for t in texts]).astype(int)
    tags = np.where((codes >= 49) & (codes < 59), 6, 0)
    tags[np.arange(200), tags.argmax(1)] = 5
    tagger = personal_data.Tagger().fit(codes[:150], tags[:150], steps=80)
    right = [personal_data.learned_spans([t], tagger)[0] == [("card", t.index("id ") + 3, t.index("id ") + 19)] for t in texts[150:]]
    assert np.mean(right) > 0.9


def test_secrets(spark):
    key = "q7Zp0XvL2nRk9TfYw4Hb8CdJ"
    texts = ODD + ['TOKEN = "abc123"', "secret: abc", "AKIA" + "A1" * 8, "f" * 24 + " " + "f" * 23, f"the bearer is {key} here", "a password_reset_token_count_max here"]
    rows = {r.doc_id: r for r in secret_scan.find_secrets(documents(spark, texts)).collect()}
    kinds = [[s.kind for s in [*rows[i + 1].pattern_spans, *rows[i + 1].novel_spans]] for i in range(len(texts))]
    assert kinds == [[]] * len(ODD) + [["assign"], [], ["access"], ["hex"], ["novel"], []]
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(documents(spark, texts)).collect()}
    assert clean[len(ODD) + 5] == "the bearer is [secret] here" and clean[1] is None


def test_secrets_before_a_word_and_over_several_lines():
    rng = random.Random(8)
    line = lambda n: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(n))
    novelty = secret_scan.Novelty()
    for last in (8, 40, 64):
        lines = [line(64) for _ in range(24)] + [line(last - 2) + "=="]
        for mark in ("RSA PRIVATE KEY", "PRIVATE KEY"):
            for new_line in ("\n", "\r\n", "\\n"):
                text = f"see below{new_line}-----BEGIN {mark}-----{new_line}{new_line.join(lines)}{new_line}-----END {mark}-----{new_line}Thanks a lot"
                left = list(text)
                for _, start, end in secret_scan.novel_spans(text, [], novelty, 0.7):
                    left[start:end] = " " * (end - start)
                assert "".join(left).replace("\\n", " ").replace("\\", " ").split() == ["see", "below", "-----BEGIN", *mark.split()[:-1], "KEY-----", "-----END", *mark.split()[:-1], "KEY-----", "Thanks", "a", "lot"]
    key = "q7Zp0XvL2nRk9TfYw4Hb8CdJ"
    assert secret_scan.novel_spans(f"use {key} as the password", [], novelty, 0.7) == [("novel", 4, 28)]
    known = secret_scan.pattern_spans(text := f"secret: {line(64)}\n{line(64)}\n{line(64)}\n")
    assert [s[1:] for s in [*known, *secret_scan.novel_spans(text, known, novelty, 0.7)]] == [(0, 72), (73, 137), (138, 202)]


def test_very_long_texts_pass_every_operator(spark):
    texts = ["1234 " * 400_000, " " * 2_000_000 + "x", "a" * 2_000_000, "token_" * 300_000, "short 10.0.0.1", "0" * 5000 + ".1.1.1"]
    docs = documents(spark, texts)
    tagger = personal_data.Tagger()
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, tagger).collect()}
    assert [len(found[i].pattern_spans) for i in range(1, 7)] == [0, 0, 0, 0, 1, 1]
    assert [len(r.pattern_spans) for r in secret_scan.find_secrets(docs).collect()] == [0, 0, 1, 0, 0, 1]
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    packed = packing.pack_documents(docs.where("doc_id != 3"), f"{TOKENIZERS}/byte_bpe_50k.json")
    totals = {r.doc_id: r.doc_tokens for r in packed.select("doc_id", "doc_tokens").distinct().collect()}
    assert totals == {i: len(tokenizer.encode(t).ids) + 1 for i, t in enumerate(texts, 1) if i != 3}
    assert {r.doc_id: r.n_shingles for r in near_duplicates.near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1}
    cut = repeated_passages.without_runs(repeated_passages.repeated_passages(docs)).select("row.doc_id", F.length("kept").alias("left"))
    assert {r.doc_id: r.left for r in cut.collect()} == {1: 0, 2: 1, 3: 0, 4: 0, 5: 14, 6: 6}


def test_long_stretches_decode_as_short_ones(monkeypatch):
    texts = ["".join(np.random.RandomState(i).choice(list("0123456789 .@a"), 6000)) for i in range(3)]
    tagger = personal_data.Tagger(seed=3)
    pieces = personal_data.learned_spans(texts, tagger)
    monkeypatch.setattr(personal_data, "_PIECE", 10**6)
    for part, whole in zip(pieces, personal_data.learned_spans(texts, tagger), strict=True):
        assert len(set(part) ^ set(whole)) < 0.01 * len(whole)  # near ties may fall either way


def test_quality_holds_out_a_fold(spark):
    texts = [" ".join(words(i, 60)) if i % 4 else " ".join(w + "###" for w in words(i, 40)) for i in range(600)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i + 1, int(i % 4 > 0)) for i in range(600)] + [(5000, None)], "doc_id long, quality int")
    rows = quality.score_quality(docs, labels).collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id <= 600]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert np.mean([(r.score >= 0.3) == ((r.doc_id - 1) % 4 > 0) for r in held]) > 0.95
    assert quality.score_quality(docs, labels.where("false")).where("score != 0.5").count() == 0


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicates, repeated_passages.repeated_passages, personal_data.find_personal_data, secret_scan.find_secrets,
    lambda docs: packing.pack_documents(docs, f"{TOKENIZERS}/byte_bpe_50k.json")])
def test_empty_tables(spark, operator):
    assert operator(documents(spark, ["x"]).where(F.lit(False))).count() == 0
