"""Secrets in texts: exact patterns, plus strings too random to be code or prose.

The patterns find assigned credentials, access keys and long hexadecimal
strings.  Beyond them, a string that stands close to a sensitive word is
reported if it adds almost its full size to the compressed text: a compressor
primed with common identifiers has already read the surroundings, so words,
names and repeated code cost it little, and random characters cost it most.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from quotelake.llm import spans as S

KINDS = ("assign", "access", "hex", "novel")

_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_HEX_MAP = bytes(chr(i) in "0123456789abcdef" for i in range(256))
_HEX_RUN = b"\x01" * 24

# Words near which a random string is likely a credential.
SENSITIVE = ("password", "passwd", "secret", "token", "apikey", "api_key", "api-key", "credential", "bearer",
             "authorization", "private_key", "access_key", "auth_key", "private key", "access key", "auth key", "api key")
_CONTEXT = re.compile("|".join(map(re.escape, SENSITIVE)), re.IGNORECASE | re.ASCII)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")
_REACH = 60
_LONG = 4096  # a string of more characters is judged once, not after each sensitive word in it
# The next piece of a secret over several lines: nothing but white space, quotes and the like lies between.
_NEXT = re.compile(r"""(?:[\s"'\\,;#>|]|\+(?=\s)){1,40}([A-Za-z0-9+/_=.-]+)""")
_LINE_END = re.compile(r"""["']?(?:[\r\n\\]|\Z)""")
_END_MARK = re.compile(r"""["'\\n\s]*-----END""")

# Identifiers and phrases that are common around credentials without being secret.
IDENTIFIERS = """
import export return function class const static public private string value config settings environment
getenv os.environ process.env client_id client_secret access_token refresh_token token_type expires_in
authorization bearer basic header request response username password example placeholder changeme
your_api_key_here your-secret-here xxxxxxxxxxxxxxxx 0000000000000000 1234567890 abcdefghijklmnopqrstuvwxyz
ABCDEFGHIJKLMNOPQRSTUVWXYZ http://localhost https://example.com/ /usr/local/bin /home/user max_tokens num_tokens
next_token page_token csrf_token token_count secret_name secret_manager password_hash password_reset
"""


def pattern_spans(text: str) -> list[S.Span]:
    """Assigned credentials, access keys and hexadecimal strings of one text."""
    found: list[S.Span] = []
    lowered = text.lower()
    if any(word in lowered for word in _WORDS):
        found += S.matches("assign", _ASSIGN, text, lambda value: len(value) >= 6, group=2)
    if "AKIA" in text:
        found += S.matches("access", _ACCESS, text, lambda value: len(value) >= 20)
    if _HEX_RUN in text.encode("utf-8", "surrogatepass").translate(_HEX_MAP):
        found += S.matches("hex", _HEX, text, lambda value: True)
    return S.ordered(found, KINDS)


class Novelty:
    """Marginal compressed size of a string, given its surroundings and an identifier dictionary."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False, write_checksum=False)

    def share(self, before: str, text: str, after: str) -> float:
        """Compressed bytes that the string adds, per byte of the string."""
        size = lambda part: len(self.compressor.compress(part.encode("utf-8", "surrogatepass")))
        around = before + "\n" + after + "\n"
        return (size(around + text) - size(around)) / max(1, len(text))


def novel_spans(text: str, known: list[S.Span], novelty: Novelty, least: float) -> list[S.Span]:
    """Incompressible strings within reach of a sensitive word, before or after it, that touch no known span.

    A secret may go on over several lines.  From each secret string, those that
    follow directly are taken too, in both directions, while they are
    incompressible or as long as the line next to them.  The last line of such
    a block may be short.
    """
    found: list[S.Span] = []
    lowered = text.lower()
    if not any(word in lowered for word in SENSITIVE):
        return found
    size, mirrored = len(text), text[::-1]
    taken, seen = bytearray(size), set()
    for _, start, end in known:
        taken[start:end] = b"\x01" * (end - start)

    def placed(start: int, end: int, back: bool) -> tuple[int, int]:
        return (size - end, size - start) if back else (start, end)

    def secret(start: int, end: int, sure: bool = False) -> bool:
        """Whether a string is secret; reports it unless it touches a span that is known already."""
        if 1 in taken[start:end]:
            return True
        if sure or novelty.share(text[max(0, start - 300) : start], text[start:end], text[end : end + 300]) >= least:
            found.append(("novel", start, end))
            taken[start:end] = b"\x01" * (end - start)
            return True
        return False

    def follow(start: int, end: int) -> None:
        wrapped = False
        for back in (True, False):
            source, at, last = mirrored if back else text, placed(start, end, back)[1], end - start
            while m := _NEXT.match(source, at):
                length, span = m.end() - m.start(1), placed(*m.span(1), back)
                if length < 16:
                    if not back and m[1][0] != "-" and (wrapped and _LINE_END.match(text, m.end()) or _END_MARK.match(text, m.end())):
                        secret(*span, sure=True)
                    break
                if span in seen or not secret(*span, sure=length == last):
                    break
                seen.add(span)
                wrapped |= length == last
                at, last = m.end(), length

    passed = 0  # where the last very long string ends that holds a sensitive word
    for word in _CONTEXT.finditer(text):
        if word.start() < passed:
            continue  # what lies around the first such word was judged
        if (run := _CANDIDATE.match(text, word.start())) and len(run[0]) > _LONG:
            passed = run.end()
        for back in (False, True):
            source, at = mirrored if back else text, placed(*word.span(), back)[1]
            reach = at + _REACH
            while m := _CANDIDATE.search(source, at, reach + 16):
                m = _CANDIDATE.match(source, m.start())
                at, span = m.end(), placed(*m.span(), back)
                if span not in seen:
                    seen.add(span)
                    if secret(*span):
                        follow(*span)
    return sorted(found, key=lambda s: s[1])


def find_secrets(docs: DataFrame, least_novelty: float = 0.7) -> DataFrame:
    """Secrets per document: (doc_id, pattern_spans, novel_spans), whole texts.

    Spans count characters, end exclusive.  A null or empty text has none.
    Each input row gives one output row, also if ids are null or repeated;
    columns other than doc_id and text are not read.
    """

    def find(batches):
        novelty = Novelty()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            base = [pattern_spans(t) for t in texts]
            more = [novel_spans(t, b, novelty, least_novelty) for t, b in zip(texts, base, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([S.as_structs(x) for x in s], kind) for s in (base, more))],
                ["doc_id", "pattern_spans", "novel_spans"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {doc_id}, pattern_spans {S.SPAN_TYPE}, novel_spans {S.SPAN_TYPE}")


def redact_secrets(docs: DataFrame, mark: str = "[secret]", least_novelty: float = 0.7) -> DataFrame:
    """The same documents with every secret in their text replaced by a mark; null texts stay null."""
    at = docs.columns.index("text")

    def redact(batches):
        novelty = Novelty()
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for i, text in enumerate(texts):
                spans = pattern_spans(text or "")
                spans += novel_spans(text or "", spans, novelty, least_novelty)
                for start, end in reversed(S.merged(spans)):
                    text = text[:start] + mark + text[end:]
                texts[i] = text
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.column(at).type))

    return docs.mapInArrow(redact, docs.schema)
