"""The language of every word and of every text, also where a text switches between languages.

A linear-chain conditional random field labels the words of a text.  A word is seen through its character
n-grams (those with the space before or after it are its affixes) and its entry in a lexicon, all hashed;
learned transitions say how languages follow one another.  Forward-backward gives each word's probabilities,
and their mean over all words is the text's.  Whole batches go through numpy at once: one step handles the
t-th word of all texts that are that long.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: ASCII characters other than letters separate words.
LETTERS = bytes(i if i >= 128 or chr(i).isalpha() else 32 for i in range(256))
BUCKETS, BLOCK = 1 << 16, 1 << 20
_LETTER = regex.compile(r"\p{L}")
RESULT = "doc_id long, lang_pred string, score double, stretches array<struct<lang:string,n_words:long>>"


def _hashed(values: np.ndarray, factor: int) -> np.ndarray:
    return (values * np.uint32(factor)) >> np.uint32(16)


def _blocks(raw: bytes) -> Iterator[tuple[int, int]]:
    """Ranges of about a megabyte that end at a space."""
    at = 0
    while at < len(raw):
        end = min(len(raw), at + BLOCK)
        if end < len(raw):
            cut = raw.rfind(b" ", at, end)
            end = (cut if cut > at else raw.find(b" ", end) if raw.find(b" ", end) >= 0 else len(raw) - 1) + 1
        yield at, end
        at = end


@dataclass
class Words:
    """The words of a block: where they begin, and the buckets of their n-grams and lexicon entries."""

    starts: np.ndarray
    edges: np.ndarray
    grams: tuple[np.ndarray, ...]
    entries: np.ndarray

    @classmethod
    def of(cls, block: bytes) -> Words:
        padded = np.frombuffer(b" " + block + b"    ", np.uint8)
        blank = padded == 32
        starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
        b = padded.astype(np.uint32)
        three = b[:-3] | (b[1:-2] << 8) | (b[2:-1] << 16)
        four = np.where(blank[2:-1], three, three | (b[3:] << 24))
        grams = three & np.uint32(0xFFFF), _hashed(three, 0x9E3779B1), _hashed(four, 0x85EBCA6B)
        size = np.minimum(ends - starts, 4)
        inside = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)[size]
        head, tail = four[starts] & inside, four[ends - size] & inside
        entries = _hashed(head * np.uint32(0xC2B2AE35) ^ tail * np.uint32(0x27D4EB2F) ^ (ends - starts).astype(np.uint32), 0x165667B1)
        return cls(starts - 1, np.stack([starts - 1, ends - 1], axis=1).ravel(), grams, entries)

    def scores(self, tables: np.ndarray) -> np.ndarray:
        """One row for each word: its weight for each language."""
        if not len(self.starts):
            return np.zeros((0, tables.shape[2]), np.float32)
        each = tables[0][self.grams[0]]
        for table, gram in zip(tables[1:], self.grams[1:]):
            each += table[gram]
        return np.add.reduceat(each, self.edges, axis=0)[::2] + tables[3][self.entries]

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        sizes = self.edges[1::2] - self.edges[::2]
        at = np.repeat(self.edges[::2] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        spread = np.repeat(errors, sizes, axis=0)
        out = [[np.bincount(gram[at], spread[:, k], BUCKETS) for k in range(errors.shape[1])] for gram in self.grams]
        out.append([np.bincount(self.entries, errors[:, k], BUCKETS) for k in range(errors.shape[1])])
        return np.array(out).transpose(0, 2, 1)


def forward_backward(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probabilities and the expected number of moves between languages.

    Row i has the words ``bounds[i]:bounds[i + 1]``; ``moves`` has the weight of each pair of neighbours.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    longest = int(sizes.max(initial=0))
    active = np.searchsorted(-sizes[order], -np.arange(longest), "left")  # texts with a t-th word
    begin = np.concatenate([[0], np.cumsum(active)])
    step = np.repeat(np.arange(longest), active)
    at = bounds[:-1][order[np.arange(len(step)) - begin[step]]] + step
    seen = scores[at]
    seen = np.exp(np.maximum(seen - seen.max(axis=1, keepdims=True), -50)) if len(seen) else seen
    follow, ahead = np.exp(moves - moves.max()).astype(np.float32), np.empty_like(seen)
    state = np.ones((len(order), scores.shape[1]), np.float32)
    for t in range(longest):
        a, b = begin[t], begin[t + 1]
        state = (state[: b - a] @ follow if t else state[: b - a]) * seen[a:b]
        state /= state.sum(axis=1, keepdims=True)
        ahead[a:b] = state
    back, found, pairs = np.ones((len(order), scores.shape[1]), np.float32), np.empty_like(seen), np.zeros_like(follow, np.float64)
    for t in range(longest - 1, -1, -1):
        a, b = begin[t], begin[t + 1]
        found[a:b] = ahead[a:b] * back[: b - a]
        if t:
            later, before = back[: b - a] * seen[a:b], ahead[begin[t - 1] : begin[t - 1] + b - a]
            earlier = later @ follow.T
            pairs += (before / (before * earlier).sum(axis=1, keepdims=True)).T @ later
            back[: b - a] = earlier / earlier.sum(axis=1, keepdims=True)
    out = np.empty_like(found)
    out[at] = found / found.sum(axis=1, keepdims=True)
    return out, pairs * follow


@dataclass
class LanguageField:
    """The random field: weights of all buckets for each language, and of each pair of neighbouring words."""

    names: list[str]
    tables: np.ndarray
    moves: np.ndarray

    @classmethod
    def fitted(cls, texts: list[tuple[str, str]], steps: int = 30, seed: int = 3) -> LanguageField:
        """From pairs of language and text.  As many sequences again are put together from pieces of several texts,
        so that the field also learns how a text changes its language."""
        names = sorted({lang for lang, _ in texts})
        known = [(names.index(lang), _plain([text]).split()) for lang, text in texts]
        known = [(k, words) for k, words in known if words]
        chance, rows = random.Random(seed), [[part] for part in known]
        for _ in range(len(known)):
            pieces = [(k, words, chance.randrange(len(words))) for k, words in chance.choices(known, k=chance.randint(2, 5))]
            rows.append([(k, words[at : at + chance.randint(3, 40)]) for k, words, at in pieces])
        truth = np.array([k for row in rows for k, words in row for _ in words], np.int64)
        bounds = np.concatenate([[0], np.cumsum([sum(len(words) for _, words in row) for row in rows])]).astype(np.int64)
        words, size = Words.of(b" ".join(w for row in rows for _, part in row for w in part)), len(names)
        inner = np.setdiff1d(np.arange(1, len(truth)), bounds)
        real = np.bincount(truth[inner - 1] * size + truth[inner], minlength=size * size).reshape(size, size)
        model = cls(names, np.zeros((4, BUCKETS, size), np.float32), np.zeros((size, size)))
        first, second = [np.zeros_like(model.tables), np.zeros_like(model.moves)], [np.zeros_like(model.tables), np.zeros_like(model.moves)]
        for n in range(1, steps + 1):
            errors, pairs = forward_backward(words.scores(model.tables), bounds, model.moves)
            errors[np.arange(len(truth)), truth] -= 1
            slopes = words.gradient(errors) / len(truth) + 1e-7 * model.tables, (pairs - real) / len(truth)
            for weights, slope, m, v in zip((model.tables, model.moves), slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.05 * (slope * slope - v)
                weights -= 0.05 * (m / (1 - 0.9**n)) / (np.sqrt(v / (1 - 0.95**n)) + 1e-8)
        return model

    def word_probabilities(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The probabilities of all words, and ``bounds``: text i has the rows ``bounds[i]:bounds[i + 1]``."""
        sizes = np.array([len(t.encode()) + 1 for t in texts], np.int64)
        raw, scores, starts = _plain(texts), [], []
        for at, end in _blocks(raw):
            words = Words.of(raw[at:end])
            scores.append(words.scores(self.tables))
            starts.append(words.starts + at)
        bounds = np.searchsorted(np.concatenate([*starts, []]), np.concatenate([[0], np.cumsum(sizes)]))
        return forward_backward(np.concatenate([*scores, np.zeros((0, len(self.names)), np.float32)]), bounds, self.moves)[0], bounds


def _plain(texts: list[str]) -> bytes:
    """Texts one after another, each with a space at its end."""
    return "".join(f"{t} " for t in texts).encode().translate(LETTERS)


def _groups(texts: pa.Array, most: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about four megabytes together, or a single longer one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // most, prepend=0))
    for a, b in zip([0, *cuts], [*cuts, len(texts)]):
        if a < b:
            yield int(a), int(b)


def fit_languages(docs: DataFrame, rows_per_language: int = 150, characters: int = 1000) -> LanguageField | None:
    """Fitted on ``docs(text, lang)``: of each language the ``rows_per_language`` texts whose hashes are smallest,
    and of each text at most ``characters`` in a row, from a place that its hash tells.  None without such texts."""
    known = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).filter("lang is not null").filter(F.col("text").rlike(r"\p{L}"))
    hashed = known.select("lang", F.xxhash64("text").alias("hash")).distinct()
    # first within 64 parts of each language, so that one with a third of all texts is not ranked by a single task
    chosen = hashed.withColumn("part", F.pmod("hash", F.lit(64)))
    for group in (["lang", "part"], ["lang"]):
        chosen = chosen.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("hash"))).filter(F.col("place") <= rows_per_language)
    start = F.pmod("hash", F.greatest(F.length("text") - characters, F.lit(0)) + 1).cast("int") + 1
    sample = known.withColumn("hash", F.xxhash64("text")).join(F.broadcast(chosen.drop("part", "place")), ["lang", "hash"])
    rows = sample.select("lang", "hash", F.substring("text", start, F.lit(characters)).alias("text")).dropDuplicates(["lang", "hash"]).collect()
    texts = [(r["lang"], r["text"].lower()) for r in sorted(rows, key=lambda r: (r["lang"], r["hash"]))]
    return LanguageField.fitted(texts) if any(_plain([t]).split() for _, t in texts) else None


def text_languages(docs: DataFrame, model: LanguageField | None) -> DataFrame:
    """``doc_id, lang_pred, score, stretches`` for each row of ``docs(doc_id, text)``; repeated rows stay.

    ``score`` is the mean probability of ``lang_pred`` over the text's words, ``stretches`` its runs of words of one
    language.  A text that is null or has no letter is ``und`` with score 0, and so is every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in batches:
            lower = pc.utf8_lower(batch.column(1))
            for a, b in _groups(lower):
                texts = [t if t and _LETTER.search(t) else "" for t in lower.slice(a, b - a).to_pylist()]
                if field is None:
                    texts = [""] * len(texts)
                    found, bounds = np.zeros((0, 1)), np.zeros(len(texts) + 1, np.int64)
                else:
                    found, bounds = field.word_probabilities(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), *_verdicts(found, bounds, field.names if field else ["und"])], ["doc_id", "lang_pred", "score", "stretches"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(label, RESULT)


def _verdicts(found: np.ndarray, bounds: np.ndarray, names: list[str]) -> list[pa.Array]:
    sizes, labels = np.diff(bounds), pa.array(names)
    sums = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0, dtype=np.float64)])
    shares = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(sizes, 1)[:, None]
    best, empty = shares.argmax(axis=1), sizes == 0
    score = np.clip(np.where(empty, 0.0, shares.max(axis=1)), 0, 1)
    word = found.argmax(axis=1)
    fresh = np.ones(len(word), bool)
    fresh[1:] = word[1:] != word[:-1]
    fresh[bounds[:-1][~empty]] = True
    runs = np.flatnonzero(fresh)
    lengths = np.diff(np.append(runs, len(word)))
    stretches = pa.StructArray.from_arrays([labels.take(pa.array(word[runs])), pa.array(lengths, pa.int64())], ["lang", "n_words"])
    offsets = pa.array(np.searchsorted(runs, bounds), pa.int32())
    return [pc.if_else(pa.array(empty), "und", labels.take(pa.array(best))), pa.array(score), pa.ListArray.from_arrays(offsets, stretches)]


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the other quarter (``held_out``) tests it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.filter(~held_out))
    return text_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "stretches")
