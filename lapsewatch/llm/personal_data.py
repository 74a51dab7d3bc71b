"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers that stand alone.  They
miss what runs into its neighbours or is written differently the second time.  The random field
labels every token that has a digit or an at sign.  Neighbouring tokens share a potential, and so
do all tokens that repeat each other, whatever their punctuation and distance, through a node of
their group; loopy belief propagation makes the labels of a document agree.  Its weights are fitted on what the patterns find.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.spans import SPANS, Span, compiled, of_kind, outside, written

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["other", *KINDS]
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Runs are taken whole (possessively), so that long ones cost no more than their length.
_PATTERNS = compiled(
    domain=r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ip=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    card=r"[0-9]++(?:[ -][0-9]++)*+",
    phone=r"\+[0-9][ ().0-9-]+[0-9]",
    any=r"[0-9@]",
)
_TOKEN = re.compile(r"\S+")
_SHAPES = [(re.compile(p), s) for p, s in ((r"[0-9]+", lambda m: str(min(len(m[0]), 20)) + "#"), (r"[^\W\d_]+", lambda m: "w"))]


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _PATTERNS["domain"].match(text, at + 1) if start < at else None
        if domain:
            yield Span("email", start, domain.end())
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def find_patterns(text: str) -> list[Span]:
    """E-mail addresses, IP addresses with parts up to 255, cards of 16-19 digits that pass Luhn, phones of 8-15 digits."""
    if not _PATTERNS["any"].search(text):
        return []
    found = list(_emails(text))
    for m in _PATTERNS["ip"].finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
            found.append(Span("ip", *m.span()))
    for m in _PATTERNS["card"].finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(Span("card", *m.span()))
    for m in _PATTERNS["phone"].finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(Span("phone", *m.span()))
    return found


def _shape(token: str) -> str:
    for pattern, mark in _SHAPES:
        token = pattern.sub(mark, token[:80])
    return token[:24]


@dataclass(frozen=True)
class Candidates:
    """The tokens of a text that can be personal data, with their features and the edges between them.

    ``skip`` ties each token that occurs again to the node of its group; those nodes are numbered after the tokens.
    """

    places: list[tuple[int, int]]
    features: list[list[str]]
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def of(cls, text: str) -> Candidates:
        tokens = [m.span() for m in _TOKEN.finditer(text)] if _PATTERNS["any"].search(text) else []
        chosen = [i for i, (a, b) in enumerate(tokens) if _PATTERNS["any"].search(text, a, b)]
        features, chain, groups = [], [], {}
        for n, i in enumerate(chosen):
            near = [_shape(text[slice(*tokens[j])]) if 0 <= j < len(tokens) else "|" for j in (i - 1, i, i + 1)]
            features.append([f"is {near[1]}", f"after {near[0]}", f"before {near[2]}", f"pair {near[0]} {near[1]}", "any"])
            if n and chosen[n - 1] == i - 1:
                chain.append((n - 1, n))
            same = "".join(filter(str.isalnum, text[slice(*tokens[i])])).lower()
            groups.setdefault(same, []).append(n)
        repeated = [g for g in groups.values() if len(g) > 1]
        skip = [(n, len(chosen) + k) for k, g in enumerate(repeated) for n in g]
        return cls([tokens[i] for i in chosen], features, *(np.array(x, int).reshape(-1, 2) for x in (chain, skip)))

    def labels(self, spans: list[Span]) -> np.ndarray:
        """What the patterns say; a token has the label of the first span that touches it."""
        out, spans, i = np.zeros(len(self.places), int), sorted(spans, key=lambda s: s.start), 0
        for n, (a, b) in enumerate(self.places):
            while i < len(spans) and spans[i].end <= a:
                i += 1
            if i < len(spans) and spans[i].start < b:
                out[n] = LABELS.index(spans[i].kind)
        return out

    def with_groups(self, labels: np.ndarray) -> np.ndarray:
        """``labels``, then those of the groups: the personal data that most of their labelled tokens are."""
        votes = np.zeros((self.skip.max(initial=len(labels) - 1) + 1 - len(labels), 5))
        np.add.at(votes, (self.skip[:, 1] - len(labels), labels[self.skip[:, 0]]), 1)
        votes[:, 0] = 0
        return np.concatenate([labels, votes.argmax(1)])


@dataclass(frozen=True)
class SkipChainField:
    """Log-potentials: of features, of neighbouring labels, and of the labels of a repeated token and its group; ``groups`` without any evidence."""

    weights: dict[str, np.ndarray]
    chain: np.ndarray
    skip: np.ndarray
    groups: np.ndarray

    @classmethod
    def fitted(cls, texts: list[str], steps: int = 60) -> SkipChainField:
        """Features by logistic regression, edges by their log-odds over independence, on labels of the patterns."""
        nodes, labels, pairs = [], [], {"chain": np.ones((5, 5)), "skip": np.ones((5, 5)) + 4 * np.eye(5)}
        for text in texts:
            c = Candidates.of(text)
            y = c.labels(find_patterns(text))
            nodes += c.features
            labels.append(y)
            for name, table in pairs.items():
                np.add.at(table, tuple(c.with_groups(y)[getattr(c, name)].T), 1)
        names = {f: i for i, f in enumerate(f for f, n in Counter(f for x in nodes for f in x).items() if n > 1)}
        y = np.concatenate([*labels, np.zeros(0, int)])
        at = np.array([[names.get(f, len(names)) for f in x] for x in nodes], int).reshape(-1, 5)
        w = np.zeros((len(names) + 1, 5))
        share = np.bincount(at.ravel(), minlength=len(names) + 1)[:, None] + 1.0
        for _ in range(steps if len(y) else 0):
            p = np.exp(w[at].sum(1))
            error = np.eye(5)[y] - p / p.sum(1, keepdims=True)
            step = np.zeros_like(w)
            np.add.at(step, at, error[:, None, :])
            w += step / share - 0.002 * w
            w[-1] = 0
        odds = {k: np.log(t * t.sum() / np.outer(t.sum(1), t.sum(0))) for k, t in pairs.items()}
        return cls({f: w[i] for f, i in names.items()}, odds["chain"], odds["skip"], np.log(pairs["skip"].sum(0) / pairs["skip"].sum()))

    def beliefs(self, c: Candidates, known: np.ndarray, rounds: int = 1000) -> np.ndarray:
        """Label probabilities of each token by loopy belief propagation; ``known`` labels above 0 are held fast.

        So is the label of a group with a known token: all its tokens are told alike, however many they are.
        Messages pass until none changes by more than 0.001; ``rounds`` ends those that swing for ever.
        """
        none = np.zeros(5)
        own = np.array([sum((self.weights.get(f, none) for f in x), none) for x in c.features]).reshape(-1, 5)
        known = c.with_groups(known)
        own = np.concatenate([own, np.repeat(self.groups[None], len(known) - len(own), 0)])
        own[known > 0] = np.where(np.eye(5)[known[known > 0]] > 0, 0.0, -1e6)
        ends = np.concatenate([c.chain, c.skip])
        tables = np.concatenate([np.repeat(t[None], len(e), 0) for t, e in ((self.chain, c.chain), (self.skip, c.skip))])
        source, target = np.concatenate([ends, ends[:, ::-1]]).T
        tables, back = np.concatenate([tables, tables.transpose(0, 2, 1)]), np.roll(np.arange(2 * len(ends)), len(ends))
        sent = np.zeros((len(source), 5))
        for _ in range(rounds if len(source) else 0):
            total = own.copy()
            np.add.at(total, target, sent)
            new = np.logaddexp.reduce((total[source] - sent[back])[:, :, None] + tables, axis=1)
            change = 0.5 * (new - new.max(1, keepdims=True) - sent)
            sent = sent + change
            if np.abs(change).max() < 0.001:
                break
        total = own.copy()
        np.add.at(total, target, sent)
        total = total[: len(c.places)]
        p = np.exp(total - total.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)

    def more(self, text: str, base: list[Span], least: float = 0.9) -> list[Span]:
        """Tokens outside the base spans that are personal data with probability ``least`` or more."""
        c = Candidates.of(text)
        if not c.places:
            return []
        p = self.beliefs(c, c.labels(base))
        best = p.argmax(1)
        found = [Span(LABELS[k], *place) for k, place, q in zip(best, c.places, p.max(1)) if k and q >= least]
        return outside(found, base)


def personal_data(docs: DataFrame, training_rows: int = 1000) -> DataFrame:
    """``doc_id, base, added``: pattern spans and further spans of the random field, for each row of ``docs(doc_id, text)``.

    The field is fitted on the ``training_rows`` texts with digits whose hashes are smallest.
    Null and empty texts have no spans.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sample = texts.filter(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("h")).dropDuplicates(["h"])
    field = SkipChainField.fitted([r["text"] for r in sample.orderBy("h").limit(training_rows).collect()])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            base, added = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                found = find_patterns(text)
                base.append([s._asdict() for s in found])
                added.append([s._asdict() for s in field.more(text, found)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, kind), pa.array(added, kind)], ["doc_id", "base", "added"])

    return texts.mapInArrow(find, f"doc_id long, base {SPANS}, added {SPANS}")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, a digest of their places, and all spans."""
    found = personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id", *[of_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(written(F.col("base"), KINDS, by_kind=True), 256).alias("base_sha256"),
        written(F.concat("base", "added"), KINDS, by_kind=True).alias("spans"),
    )
