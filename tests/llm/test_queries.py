"""What the queries report, digests and span texts included, against plain re-computation on the small tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotelake.llm import queries
from quotelake.llm.storage import open_table


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r.doc_id: r.text or "" for r in open_table(spark, small_dir, "documents").select("doc_id", "text").collect()}


def luhn(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.findall("[0-9]", t)) <= 15),
}
SECRETS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", None),
    "access": (r"AKIA[A-Z0-9]+", lambda t: len(t) >= 20),
    "hex": (r"[0-9a-f]+", lambda t: len(t) >= 24),
}


def plain_spans(text, kinds):
    found = []
    for rank, (kind, (pattern, holds)) in enumerate(kinds.items()):
        for m in re.finditer(pattern, text, re.ASCII):
            if len(m[2]) >= 6 if holds is None else holds(m[0]):
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(found)]


@pytest.mark.parametrize("report, kinds", [(queries.personal_data_report, PERSONAL), (queries.secret_report, SECRETS)])
def test_spans_and_digests(spark, small_dir, texts, report, kinds):
    rows = {r.doc_id: r for r in report(spark, small_dir).collect()}
    assert rows.keys() == texts.keys()
    for doc, text in texts.items():
        want, row = plain_spans(text, kinds), rows[doc]
        assert [row[f"n_{k}"] for k in kinds] == [sum(s.startswith(k) for s in want) for k in kinds]
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        spans = row.spans.split(",") if row.spans else []
        assert [s for s in spans if s in set(want)] == want
        assert [int(s.split(":")[1]) for s in spans] == sorted(int(s.split(":")[1]) for s in spans)


def test_removed_passages(spark, small_dir, texts):
    data = {doc: text.encode() for doc, text in texts.items()}
    seen = Counter(hash(d[i : i + 200]) for d in data.values() for i in range(len(d) - 199))
    rows = {r.doc_id: r for r in queries.repeated_passage_report(spark, small_dir).collect()}
    assert rows.keys() == data.keys()
    for doc, d in data.items():
        change = np.zeros(len(d) + 2, int)
        for i in range(len(d) - 199):
            if seen[hash(d[i : i + 200])] > 1:
                change[i] += 1
                change[i + 200] -= 1
        covered = np.cumsum(change[: len(d)]) > 0
        rest = np.frombuffer(d, np.uint8)[~covered].tobytes()
        runs = int((np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum())
        assert tuple(rows[doc])[1:] == (len(d), len(d) - len(rest), runs, hashlib.sha256(rest).hexdigest())


def test_packed_pieces(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = queries.packed_sequences(spark, small_dir).collect()
    ids = {doc: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4") for doc, text in texts.items()}
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))


def test_mix_and_quality_cover_every_document(spark, small_dir, texts):
    mix = {r.doc_id: r for r in queries.source_mix(spark, small_dir).collect()}
    assert {d: r.size for d, r in mix.items()} == {d: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for d, t in texts.items()}
    scores = queries.quality_report(spark, small_dir).collect()
    assert {r.doc_id for r in scores} == texts.keys() and all(r.predicted == (r.score >= 0.3) for r in scores)
