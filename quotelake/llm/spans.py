"""Character spans found in texts: base matches, their order and their text form."""

from __future__ import annotations

import re

Span = tuple[str, int, int]

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


def ordered(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """Spans by start, then by the order in which the kinds are listed."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def as_structs(spans: list[Span]) -> list[dict]:
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]


def overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[1] < end and start < span[2] for _, start, end in others)


def matches(kind: str, pattern: re.Pattern, text: str, accept, group: int = 0) -> list[Span]:
    """Leftmost non-overlapping matches that pass a check; a failing match is dropped, not retried."""
    return [(kind, m.start(), m.end()) for m in pattern.finditer(text) if accept(m[group])]


def merged(spans: list[Span]) -> list[tuple[int, int]]:
    """The stretches of text that the spans cover, in order."""
    covered: list[tuple[int, int]] = []
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        if covered and start < covered[-1][1]:
            covered[-1] = (covered[-1][0], max(end, covered[-1][1]))
        else:
            covered.append((start, end))
    return covered
