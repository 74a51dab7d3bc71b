"""Benchmark passages in training documents, found with an FM-index of each shard.

A shard is one batch of whole documents.  Its text is reduced to what can match: runs of words that
all occur in the benchmark.  The runs become one sequence of word numbers, indexed by its
Burrows-Wheeler transform in a wavelet matrix.  All benchmark windows are searched backwards
through it at once; the positions of the hits come from sampled suffix positions, and overlapping
hits merge into removal spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.words import ALNUM_ONLY


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode().translate(ALNUM_ONLY).split()


class BitRank:
    """Ones before a position, from counts at every 64-bit word and a popcount within it."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)]), bitorder="little").view("<u8")
        self.words = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) > 0


class FMIndex:
    """Full-text index of a sequence of numbers from 1; 0 ends it."""

    def __init__(self, sequence: np.ndarray, every: int = 8):
        sequence = np.concatenate([sequence, [0]]).astype(np.int64)
        suffixes = self._sorted_suffixes(sequence)
        last = sequence[suffixes - 1]
        self.size, self.top = len(sequence), int(sequence.max())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=self.top + 1))])
        self.levels = []
        for bit in reversed(range(max(1, self.top.bit_length()))):
            ones = (last >> bit) & 1 > 0
            self.levels.append(BitRank(ones))
            last = np.concatenate([last[~ones], last[ones]])
        sampled = suffixes % every == 0
        self.sampled, self.places = BitRank(sampled), suffixes[sampled]

    @staticmethod
    def _sorted_suffixes(sequence: np.ndarray) -> np.ndarray:
        """Prefix doubling: ranks by 1, 2, 4, ... numbers, until all differ."""
        n, width = len(sequence), 1
        rank = sequence
        while True:
            after = np.concatenate([rank[width:] + 1, np.zeros(min(width, n), np.int64)])[:n]
            key = rank * (int(rank.max()) + 2) + after
            order = np.argsort(key, kind="stable")
            ranks = np.cumsum(np.concatenate([[0], np.diff(key[order]) > 0]))
            rank = np.empty(n, np.int64)
            rank[order] = ranks
            if ranks[-1] == n - 1:
                return order
            width *= 2

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before a position of the transform."""
        low = np.zeros_like(at)
        for bit, level in zip(reversed(range(len(self.levels))), self.levels):
            one = (symbol >> bit) & 1 > 0
            low, at = (np.where(one, level.zeros + level.ones(x), x - level.ones(x)) for x in (low, at))
        return at - low

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of all rows of a matrix of numbers, by backward search."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        alive = np.flatnonzero((patterns > 0).all(axis=1) & (patterns <= self.top).all(axis=1))
        high[np.setdiff1d(np.arange(len(patterns)), alive)] = 0
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[alive, column]
            low[alive] = self.smaller[symbol] + self._rank(symbol, low[alive])
            high[alive] = self.smaller[symbol] + self._rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: steps back through the text until one with a kept position."""
        place, steps, open_, at = np.zeros(len(rows), np.int64), 0, np.arange(len(rows)), rows
        while len(open_):
            hit = self.sampled.get(at)
            place[open_[hit]] = self.places[self.sampled.ones(at[hit])] + steps
            open_, at, steps = open_[~hit], at[~hit], steps + 1
            symbol, down = np.zeros_like(at), at
            for level in self.levels:
                one = level.get(down)
                down = np.where(one, level.zeros + level.ones(down), down - level.ones(down))
                symbol = symbol * 2 + one
            at = self.smaller[symbol] + self._rank(symbol, at)
        return place % self.size


@dataclass(frozen=True)
class Phrases:
    """The windows of all benchmark items: ``width`` words each, or a shorter item as a whole."""

    numbers: dict[bytes, int]
    windows: dict[int, np.ndarray]
    items: dict[int, list[list[int]]]

    @classmethod
    def of(cls, items: list[tuple[int | None, str | None]], width: int) -> Phrases:
        numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], list[int]] = {}
        for item, text in items:
            words = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
            n = min(width, len(words))
            for k in range(len(words) - n + 1 if n else 0):
                owners.setdefault(tuple(words[k : k + n]), []).append(item)
        sizes = sorted({len(w) for w in owners})
        by_size = {n: [w for w in owners if len(w) == n] for n in sizes}
        return cls(numbers, {n: np.array(w) for n, w in by_size.items()}, {n: [owners[x] for x in w] for n, w in by_size.items()})


@dataclass(frozen=True)
class Overlap:
    """What the benchmark covers of one document: its words, the merged word ranges, and the items."""

    words: int
    ranges: list[tuple[int, int]]
    items: list[int]


def overlaps(texts: list[str | None], phrases: Phrases) -> list[Overlap]:
    """Indexes the texts as one shard and looks up all windows in it."""
    shortest = min(phrases.windows, default=0)
    sizes, runs, origin, at = [], [], [], 0
    for text in texts:
        words = words_of(text)
        known = np.fromiter(map(phrases.numbers.get, words, [0] * len(words)), np.int64, len(words))
        sizes.append(len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], known > 0, [0]]).astype(np.int8)))
        for a, b in zip(edges[::2], edges[1::2]):
            if b - a >= shortest:
                runs += [known[a:b], [0]]
                origin.append(np.arange(at + a, at + b + 1))
        at += len(words)
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    covered, items = np.zeros(at + 1, np.int64), [set() for _ in texts]
    if runs:
        separator = len(phrases.numbers) + 1
        sequence = np.concatenate(runs).astype(np.int64)
        sequence[sequence == 0] = separator
        index, origin = FMIndex(sequence), np.concatenate(origin)
        for width, windows in phrases.windows.items():
            low, high = index.search(windows)
            count = high - low
            rows = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            place = origin[index.locate(rows)]
            np.add.at(covered, place, 1)
            np.add.at(covered, place + width, -1)
            for document, window in set(zip((np.searchsorted(starts, place, "right") - 1).tolist(), np.repeat(np.arange(len(windows)), count).tolist())):
                items[document].update(phrases.items[width][window])
    hit = np.cumsum(covered) > 0
    out = []
    for a, b, found in zip(starts, starts[1:], items):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b], [0]]).astype(np.int8))) if found else np.zeros(0, int)
        out.append(Overlap(int(b - a), list(zip(edges[::2].tolist(), edges[1::2].tolist())), sorted(found, key=str)))
    return out


def without_words(text: str, ranges: list[tuple[int, int]]) -> str:
    """The text without the words in these ranges and what stands between them."""
    raw = text.encode()
    plain = np.frombuffer(b" " + raw.translate(ALNUM_ONLY) + b" ", np.uint8) != 32
    starts, ends = np.flatnonzero(plain[1:] & ~plain[:-1]), np.flatnonzero(plain[:-1] & ~plain[1:])
    cuts = [(int(starts[a]), int(ends[b - 1])) for a, b in ranges]
    bounds = [0, *chain.from_iterable(cuts), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(bounds[::2], bounds[1::2])).decode()


def load_phrases(benchmark: DataFrame, width: int, most_mb: int = 64) -> Phrases:
    """The benchmark's windows, to be sent to every task; a set beyond ``most_mb`` of text is refused, not cut."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > most_mb * 1_000_000:
        raise ValueError(f"the benchmark has {size} bytes of text; screen it in parts of {most_mb} MB at most")
    return Phrases.of([(r[0], r[1]) for r in benchmark.select("item_id", "text").collect()], width)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, width: int = 10, shard_rows: int = 2000) -> DataFrame:
    """``doc_id, n_words, n_hit, items, spans`` for each row of ``docs(doc_id, text)``.

    ``spans`` are merged word ranges inside occurrences of windows.  Null texts and texts without words are clean.
    """
    phrases = docs.sparkSession.sparkContext.broadcast(load_phrases(benchmark, width))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for shard in (batch.slice(k, shard_rows) for k in range(0, len(batch), shard_rows)):
                found = overlaps(shard.column(1).to_pylist(), phrases.value)
                columns = [
                    shard.column(0), pa.array([x.words for x in found], pa.int64()), pa.array([sum(b - a for a, b in x.ranges) for x in found], pa.int64()),
                    pa.array([x.items for x in found], pa.list_(pa.int64())), pa.array([[{"start": a, "end": b} for a, b in x.ranges] for x in found], span),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "items", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, n_words long, n_hit long, items array<long>, spans array<struct<start:long,end:long>>"
    )


def remove_overlap(docs: DataFrame, benchmark: DataFrame, width: int = 10, shard_rows: int = 2000) -> DataFrame:
    """``docs`` with the benchmark's passages cut out of ``text``; all other columns and rows stay."""
    phrases = docs.sparkSession.sparkContext.broadcast(load_phrases(benchmark, width))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index("text")
            for shard in (batch.slice(k, shard_rows) for k in range(0, len(batch), shard_rows)):
                texts = shard.column(at).to_pylist()
                texts = [without_words(t, x.ranges) if x.ranges else t for t, x in zip(texts, overlaps(texts, phrases.value))]
                yield shard.set_column(at, "text", pa.array(texts, shard.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)


def document_benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the words and items of ``benchmark`` it contains, in windows of ten words."""
    found = benchmark_overlap(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    items = F.array_join(F.sort_array(F.transform(F.array_distinct("items"), lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )
