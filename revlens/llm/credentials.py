"""Scan for secrets, with parts of one credential linked to each other.

Assignments, access keys and long hexadecimal strings are reported wherever
they stand. Identifiers, endpoints and short or bare secrets are weak: alone
they are mostly harmless. They are reported only if a complementary part lies in
the same paragraph, which an interval join of places and paragraphs finds.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_WEAK = {
    "identifier": re.compile(r"""(?ai:\b(?:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,})"""),
    "key": re.compile(r"""(?ai:\b(?:pwd|pass|private_?key|client_?secret|auth)["']?\x20*[:=]\x20*["']?[\w+/.=!@#$%-]{4,})"""
                      r"""|(?<![A-Za-z0-9+/])(?=[a-z/+]*[A-Z0-9])(?=[A-Z0-9/+]*[a-z])[A-Za-z0-9/+]{40}(?![A-Za-z0-9+/=])"""),
    "endpoint": re.compile(r"""(?ai:\b(?:host(?:name)?|endpoint|server)["']?\x20*[:=]\x20*["']?[\w.:/-]{4,}"""
                           r"""|\b(?:postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp|ssh)://[^\s"'<>]+)"""),
}
# What each weak part must stand together with.
_NEEDS = {"identifier": ("assign", "access", "hex", "key"), "key": ("access", "identifier", "endpoint"),
          "endpoint": ("assign", "access", "hex", "key")}
_SCOPE = re.compile(r"\n\s*\n")


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all secrets in ``text`` by start and kind. Parts
    complement each other anywhere in one paragraph."""
    spans = [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    spans += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    weak = [(m.start(), kind, m.end()) for kind, pattern in _WEAK.items() for m in pattern.finditer(text)]
    if weak:
        strong = sorted((start, end) for start, _, end in spans)
        overlaps = lambda a, b: (i := bisect_left(strong, (b,))) and strong[i - 1][1] > a
        weak = [s for s in weak if not overlaps(s[0], s[2])]
        spans += _linked(spans, weak, [m.start() for m in _SCOPE.finditer(text)])
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def _linked(strong, weak, breaks: list[int]) -> list[tuple[int, str, int]]:
    """The weak spans that share a paragraph with a complementary one. ``breaks`` are the
    places where paragraphs end, in order."""
    held = {(bisect_right(breaks, start), kind) for start, kind, _ in strong + weak}
    return [(start, kind, end) for start, kind, end in weak
            if any((bisect_right(breaks, start), other) in held for other in _NEEDS[kind])]


def secret_spans(text: Column) -> Column:
    """All secrets of each whole text as an array of (kind, start, end) in code
    points, end exclusive; empty for null and empty texts."""

    def scan(column: pa.Array) -> pa.Array:
        return pa.array(([{"kind": kind, "start": start, "end": end}
                          for start, kind, end in find_spans(text.as_py() or "")] for text in column),
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(scan, "array<struct<kind: string, start: int, end: int>>")(text)
