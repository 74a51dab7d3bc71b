"""Marked stretches of text: positions count characters, the end is exclusive."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Span(NamedTuple):
    kind: str
    start: int
    end: int


SPANS = "array<struct<kind:string,start:int,end:int>>"


def outside(found: list[Span], taken: list[Span]) -> list[Span]:
    """Those of ``found`` that touch none of ``taken``; both are sorted here by position."""
    kept, taken, i = [], sorted(taken, key=lambda s: s.start), 0
    for s in sorted(found, key=lambda s: s.start):
        while i < len(taken) and taken[i].end <= s.start:
            i += 1
        if i == len(taken) or taken[i].start >= s.end:
            kept.append(s)
    return kept


def masked(text: str, spans: list[Span]) -> str:
    """The text with every marked stretch replaced by its kind in square brackets; overlaps give one mark."""
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= at:
            out += [text[at : s.start], f"[{s.kind.upper()}]"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


def written(spans: Column, order: list[str], by_kind: bool) -> Column:
    """``kind:start:end`` of all spans, comma-joined; sorted by kind as listed and start, or by start and kind."""
    place = F.create_map(*[x for i, k in enumerate(order) for x in (F.lit(k), F.lit(i))])
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            *([place[s["kind"]].alias("a"), s["start"].alias("b")] if by_kind else [s["start"].alias("a"), place[s["kind"]].alias("b")]),
            s["end"].alias("c"), F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text"),
        ),
    )
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: s["text"]), ",")


def of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def compiled(**patterns: str) -> dict[str, re.Pattern]:
    return {k: re.compile(p, re.ASCII) for k, p in patterns.items()}
