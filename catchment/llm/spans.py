"""Spans of text: byte offsets to code points, and their written form."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from itertools import accumulate

Span = tuple[str, int, int]


def code_points(data: bytes, spans: list[Span]) -> list[Span]:
    """Spans over the bytes of a text as spans over its code points."""
    if not spans or data.isascii():
        return spans
    at, before, place = 0, 0, {}
    for offset in sorted({o for _, a, b in spans for o in (a, b)}):
        before += len(data[at:offset].decode())
        at = offset
        place[offset] = before
    return [(kind, place[a], place[b]) for kind, a, b in spans]


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: list[Span]) -> str:
    """Lowercase hex SHA-256 of the written spans."""
    return hashlib.sha256(written(spans).encode()).hexdigest()


class SpanIndex:
    """Tells whether a range touches any of some spans, or lies within one, by binary search."""

    def __init__(self, spans: list[Span]):
        ordered = sorted((start, end) for _, start, end in spans)
        self.starts = [start for start, _ in ordered]
        self.reach = [0, *accumulate((end for _, end in ordered), max)]  # the furthest end of the first spans

    def touches(self, start: int, end: int) -> bool:
        return self.reach[bisect_left(self.starts, end)] > start

    def holds(self, start: int, end: int) -> bool:
        return self.reach[bisect_right(self.starts, start)] >= end > 0
