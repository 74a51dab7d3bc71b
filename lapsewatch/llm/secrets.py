"""Credentials in texts: fixed patterns, extended by probabilistic automata learnt from credentials.

Values that the patterns find are labelled credentials.  Their prefix tree over character classes
is folded into a probabilistic automaton: states whose outgoing frequencies do not differ
significantly are merged.  A second automaton is learnt from texts without labelled credentials.  A
long token with digits is then a credential if the first gives it a clearly higher likelihood.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.spans import SPANS, Span, masked, of_kind, outside, written

KINDS = ["assign", "access", "hex"]
ALL_KINDS = [*KINDS, "format"]
_WORDS = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(
    r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
#: What the three patterns find, for Spark's regular expressions.
_LIKELY = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{12}|AKIA[A-Z0-9]{14}|[0-9a-f]{16}"
)
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_CLASSES = str.maketrans({**{c: "0" for c in "0123456789"}, **{c: "a" for c in "abcdef"}, **{c: "g" for c in "ghijklmnopqrstuvwxyz"},
                          **{c: "A" for c in "ABCDEF"}, **{c: "G" for c in "GHIJKLMNOPQRSTUVWXYZ"}})


def find_patterns(text: str) -> list[Span]:
    """Assignments of 12 or more characters to a secret's name, access keys of 18 or more, hex runs of 16 or more."""
    found = []
    lower = text.lower()
    if any(w in lower for w in _WORDS):
        found += [Span("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [Span("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [Span("hex", *m.span()) for m in _HEX.finditer(text)]


def value_of(text: str, span: Span) -> str:
    """The credential itself, without the name it is assigned to."""
    return _ASSIGN.match(text, span.start)[1] if span.kind == "assign" else text[span.start : span.end]


def _mixed(classes: str) -> bool:
    """Letters and digits: plain numbers and words are not candidates."""
    return "0" in classes and not {*"agAG"}.isdisjoint(classes)


class Automaton:
    """A probabilistic automaton inferred from strings by merging compatible states of their prefix tree.

    Two states are compatible if the frequencies of ending and of each next symbol differ by no more
    than the Hoeffding bound at ``alpha``, and so do those of the states that follow.
    """

    def __init__(self, strings: Iterable[str], alpha: float = 0.05, longest: int = 64):
        self.seen, self.ends = [0], [0]
        self.next: list[dict[str, int]] = [{}]
        self.used: list[dict[str, int]] = [{}]
        self.margin = math.sqrt(0.5 * math.log(2 / alpha))
        for s in strings:
            state = 0
            self.seen[0] += 1
            for c in s[:longest]:
                if c not in self.next[state]:
                    self.next[state][c] = len(self.seen)
                    for part, empty in ((self.seen, 0), (self.ends, 0), (self.next, {}), (self.used, {})):
                        part.append(dict(empty) if empty == {} else empty)
                self.used[state][c] = self.used[state].get(c, 0) + 1
                state = self.next[state][c]
                self.seen[state] += 1
            self.ends[state] += 1
        self._merge()

    def _differ(self, x: int, n: int, y: int, m: int) -> bool:
        return abs(x / n - y / m) > self.margin * (n**-0.5 + m**-0.5)

    def _compatible(self, a: int, b: int) -> bool:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = self.seen[a], self.seen[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for c in self.used[a].keys() | self.used[b].keys():
                if self._differ(self.used[a].get(c, 0), n, self.used[b].get(c, 0), m):
                    return False
                if c in self.next[a] and c in self.next[b]:
                    waiting.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Adds the tree below ``b`` to ``a``."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for c, state in self.next[b].items():
                self.used[a][c] = self.used[a].get(c, 0) + self.used[b][c]
                if c in self.next[a]:
                    waiting.append((self.next[a][c], state))
                else:
                    self.next[a][c] = state

    def _merge(self) -> None:
        kept, border = [0], [(0, c) for c in sorted(self.next[0])]
        while border:
            state, c = border.pop(0)
            child = self.next[state][c]
            if child in kept:
                continue
            same = next((k for k in kept if self._compatible(k, child)), None)
            if same is None:
                kept.append(child)
            else:
                self.next[state][c] = same
                self._fold(same, child)
            border = [(k, c) for k in kept for c in sorted(self.next[k]) if self.next[k][c] not in kept]
        self.states = len(kept)

    def score(self, string: str) -> float:
        """Mean log-likelihood of a symbol; unseen symbols and ends count as half a sighting."""
        state, total = 0, 0.0
        for c in string:
            total += math.log(max(self.used[state].get(c, 0), 0.5) / (self.seen[state] + 1))
            state = self.next[state].get(c, 0)
        return total / max(1, len(string))


def _quantile(values: list[float], share: float) -> float:
    return sorted(values)[int(share * (len(values) - 1))]


@dataclass(frozen=True)
class FormatModel:
    """Tells credentials from ordinary tokens: they score ``least`` or more."""

    credentials: Automaton
    ordinary: Automaton
    least: float

    @classmethod
    def fitted(cls, texts: list[str], tokens_a_text: int = 200) -> FormatModel | None:
        """From texts with and without labelled credentials; None if there is nothing to learn from.

        Texts without any may still hold keys that the patterns miss.  So the threshold does not lie above all their
        tokens: one text in a hundred may reach it, and it is never above what nine in ten held-back credentials reach.
        """
        values, clean, around = set(), [], []
        for text in texts:
            base = find_patterns(text)
            values |= {value_of(text, s).translate(_CLASSES) for s in base}
            plain = [Span("", *m.span()) for m in re.finditer(r"[A-Za-z0-9+/_=-]{4,}", text)][:tokens_a_text]
            (around if base else clean).append([text[s.start : s.end].translate(_CLASSES) for s in outside(plain, base)])
        others = clean if sum(map(len, clean)) >= len(values) else clean + around  # else too little is known of ordinary tokens
        if not values or not any(others):
            return None
        known, plain = sorted(values), Automaton(sorted(x for tokens in others for x in tokens))
        trial = Automaton([x for i, x in enumerate(known) if i % 5] or known)
        gap = lambda x: trial.score(x) - plain.score(x)
        highest = [max((gap(x) for x in tokens if len(x) >= 8 and _mixed(x)), default=0.0) for tokens in others]
        reached = [gap(x) for x in known[::5] if _mixed(x)] or [math.inf]
        return cls(Automaton(known), plain, max(0.25, min(_quantile(highest, 0.99) + 0.25, _quantile(reached, 0.1))))

    def more(self, text: str, base: list[Span]) -> list[Span]:
        found = []
        for m in _CANDIDATE.finditer(text):
            x = m[0].translate(_CLASSES)
            if _mixed(x) and self.credentials.score(x) - self.ordinary.score(x) >= self.least:
                found.append(Span("format", *m.span()))
        return outside(found, base)


def fit_formats(texts: DataFrame, training_rows: int) -> FormatModel | None:
    """Fitted on ``training_rows`` different texts with a credential and as many without, those whose hashes are smallest."""
    likely, sample = F.col("text").rlike(_LIKELY), []
    for part in (likely, ~likely):
        hashed = texts.filter(part).select("text", F.xxhash64("text").alias("h"))
        chosen = hashed.select("h").distinct().orderBy("h").limit(training_rows)
        sample += hashed.join(F.broadcast(chosen), "h", "left_semi").dropDuplicates(["h"]).orderBy("h").collect()
    return FormatModel.fitted([r["text"] for r in sample])


def secrets(docs: DataFrame, training_rows: int = 500) -> DataFrame:
    """``doc_id, base, added``: pattern spans and further credentials by format, for each row of ``docs(doc_id, text)``.

    Null and empty texts have no spans; without any labelled credential, only the patterns count.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    model = fit_formats(texts, training_rows)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            base, added = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                found = find_patterns(text)
                base.append([s._asdict() for s in found])
                added.append([s._asdict() for s in model.more(text, found)] if model else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, kind), pa.array(added, kind)], ["doc_id", "base", "added"])

    return texts.mapInArrow(find, f"doc_id long, base {SPANS}, added {SPANS}")


def mask_secrets(docs: DataFrame, training_rows: int = 500) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; all rows and other columns stay."""
    model = fit_formats(docs.select(F.col("text").cast("string")), training_rows)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, texts = batch.schema.names.index("text"), []
            for value in batch.column(batch.schema.names.index("text")):
                text = value.as_py()
                found = find_patterns(text or "")
                found += model.more(text or "", found) if model else []
                texts.append(masked(text, found) if found else text)
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their places, and all spans."""
    found = secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id", *[of_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(written(F.col("base"), KINDS, by_kind=False), 256).alias("base_sha256"),
        written(F.concat("base", "added"), ALL_KINDS, by_kind=False).alias("spans"),
    )
