"""Main text of web pages: a recurrent labeller reads all blocks of a page and keeps those of the article.

A block is the text between two block-level tags.  It is described by its tag path (with classes
and ids) and its words, both hashed.  A bidirectional LSTM in numpy passes over the blocks of a
page, so every decision knows what stands before and after.  It learns from pages whose landmarks
tell the answer, with menus, comments, adverts and notices of many styles planted among their blocks.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATHS, WORDS, HIDDEN, INPUT = 512, 128, 16, 24
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|select|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CLOSED_BY_SAME = frozenset("p li dt dd tr td th option".split())
#: Landmarks that hold an article, and those that never belong to it.
_ARTICLE = frozenset("article main articlebody post-content entry-content article-body story-body".split())
_LANDMARK = rf"(?i)<(?:article|main)[\s>/]|(?:class|id|role)\s*=[^>]*(?:{'|'.join(sorted(_ARTICLE))})"
_ASIDE = frozenset(
    "nav aside footer header form button menu dialog comments comment reader-comments sidebar ad ads advert advertisement banner "
    "cookie-notice notice promo newsletter share social related breadcrumb breadcrumbs navigation contentinfo complementary".split()
)


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: float = 0.0


def blocks_of(page: str | None) -> list[Block]:
    """The page's text blocks in order, white space collapsed and character references decoded."""
    page = page or ""
    found, stack, pieces, linked, at = [], [], [], 0, 0

    def close() -> None:
        nonlocal pieces, linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            path = tuple(n for _, names in stack for n in names)
            found.append(Block(path, text, min(1.0, linked / len(text))))
        pieces, linked = [], 0

    for m in _TAG.finditer(page):
        if m.start() > at:
            pieces.append(page[at : m.start()])
            linked += (m.start() - at) * any(t == "a" for t, _ in stack[-4:])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            close()
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None and (tag not in _INLINE or all(t in _INLINE for t, _ in stack[depth:])):
                del stack[depth:]
        elif tag not in _VOID:
            if tag in _CLOSED_BY_SAME:
                while stack and (stack[-1][0] in _INLINE or stack[-1][0] == tag):
                    stack.pop()
            names = " ".join(filter(None, (x for g in _NAMES.findall(m[4]) for x in g))).lower().split() if m[4] else []
            stack.append((tag, (tag, *(f".{n}" for n in names))))
    pieces.append(page[at:])
    close()
    return found


def by_landmarks(block: Block) -> bool:
    """In an article and in no part of it that is set aside."""
    names = {n.lstrip(".") for n in block.path}
    return bool(names & _ARTICLE) and not names & _ASIDE


def features(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), PATHS + WORDS + 3), np.float32)
    for row, b in zip(out, blocks):
        for name in b.path:
            row[crc32(name.encode()) % PATHS] = 1
        words = [crc32(w) % WORDS for w in b.text.lower().encode().split()]
        row[PATHS : PATHS + WORDS] = np.bincount(words, minlength=WORDS) / (len(words) + 9)
        row[-3:] = np.log1p(len(b.text)) / 8, b.linked, 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Sheet:
    """The blocks of several pages, one after another, and where each stands on a (block, page) grid."""

    rows: np.ndarray
    at: tuple[np.ndarray, np.ndarray]
    mask: np.ndarray

    @classmethod
    def of(cls, pages: list[list[Block]]) -> Sheet:
        sizes = [len(p) for p in pages]
        at = np.concatenate([np.arange(n) for n in sizes]), np.repeat(np.arange(len(pages)), sizes)
        sheet = cls(np.concatenate([features(p) for p in pages]), at, np.zeros((max(sizes), len(pages)), np.float32))
        sheet.mask[at] = 1
        return sheet

    def grid(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros((*self.mask.shape, rows.shape[1]), np.float32)
        out[self.at] = rows
        return out


@dataclass
class BlockLabeller:
    """A projection of the features, an LSTM in each direction, and a logistic output."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fitted(cls, pages: list[list[Block]], labels: list[np.ndarray], steps: int = 120, seed: int = 5) -> BlockLabeller:
        rng, size = np.random.default_rng(seed), PATHS + WORDS + 3
        shapes = {"in": (size, INPUT), "out": (2 * HIDDEN + 1, 1)} | {k: (INPUT + HIDDEN + 1, 4 * HIDDEN) for k in ("ahead", "back")}
        model = cls({k: (rng.standard_normal(s) * 0.5 / np.sqrt(min(s[0], 40))).astype(np.float32) for k, s in shapes.items()})
        sheet, y = Sheet.of(pages), np.concatenate(labels).astype(np.float32)
        moments = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in model.weights.items()}
        for step in range(1, steps + 1):
            for k, g in model._gradients(sheet, y).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                model.weights[k] -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return model

    def _pass(self, z: np.ndarray, mask: np.ndarray, name: str) -> tuple[np.ndarray, list]:
        """States of one direction; where there is no block, the state stays as it is."""
        w, h = self.weights[name], np.zeros((z.shape[1], HIDDEN), np.float32)
        c, states, kept = h, np.zeros((*z.shape[:2], HIDDEN), np.float32), []
        ones = np.ones((z.shape[1], 1), np.float32)
        order = range(len(z)) if name == "ahead" else reversed(range(len(z)))
        for t in order:
            joined = np.concatenate([z[t], h, ones], axis=1)
            gates = joined @ w
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g, m = np.tanh(gates[:, 3 * HIDDEN :]), mask[t][:, None]
            new = f * c + i * g
            kept.append((t, joined, i, f, o, g, c, new, m))
            c, h = m * new + (1 - m) * c, m * (o * np.tanh(new)) + (1 - m) * h
            states[t] = h
        return states, kept

    def _forward(self, sheet: Sheet):
        z = np.tanh(sheet.rows @ self.weights["in"])
        (ahead, a), (back, b) = (self._pass(sheet.grid(z), sheet.mask, k) for k in ("ahead", "back"))
        states = np.concatenate([ahead[sheet.at], back[sheet.at], np.ones((len(z), 1), np.float32)], axis=1)
        return z, a, b, states, _sigmoid(states @ self.weights["out"])[:, 0]

    def _gradients(self, sheet: Sheet, y: np.ndarray) -> dict[str, np.ndarray]:
        z, a, b, states, p = self._forward(sheet)
        error = ((p - y) / len(y))[:, None]
        grads = {"out": states.T @ error}
        below = sheet.grid(error @ self.weights["out"].T)
        dz = np.zeros((*sheet.mask.shape, INPUT), np.float32)
        for name, kept, part in (("ahead", a, below[:, :, :HIDDEN]), ("back", b, below[:, :, HIDDEN : 2 * HIDDEN])):
            w, total = self.weights[name], np.zeros_like(self.weights[name])
            dh = dc = np.zeros((sheet.mask.shape[1], HIDDEN), np.float32)
            for t, joined, i, f, o, g, before, new, m in reversed(kept):
                dh = dh + part[t]
                bent = np.tanh(new)
                inner = m * (dh * o * (1 - bent**2) + dc)
                gates = np.concatenate([inner * g * i * (1 - i), inner * before * f * (1 - f), m * dh * bent * o * (1 - o), inner * i * (1 - g**2)], axis=1)
                total += joined.T @ gates
                lower = gates @ w.T
                dz[t] += lower[:, :INPUT]
                dh, dc = lower[:, INPUT : INPUT + HIDDEN] + (1 - m) * dh, inner * f + (1 - m) * dc
            grads[name] = total
        grads["in"] = sheet.rows.T @ (dz[sheet.at] * (1 - z**2))
        return grads

    def labels(self, pages: list[list[Block]], together: int = 64) -> list[np.ndarray]:
        """Whether each block belongs to the article; pages of similar length go through together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        for k in range(0, len(order), together):
            chosen = order[k : k + together]
            *_, p = self._forward(Sheet.of([pages[i] for i in chosen]))
            for i, part in zip(chosen, np.split(p >= 0.5, np.cumsum([len(pages[i]) for i in chosen])[:-1])):
                out[i] = part
        return out


def varied(blocks: list[Block], chance: random.Random) -> list[Block]:
    """The page in another style: its article under another landmark, with sections set aside planted anywhere."""
    article = chance.choice([("article",), ("main",), ("article",), ("div", ".post-content"), ("main", "article"), ("div", ".article-body")])
    out = []
    for b in blocks:
        at = b.path.index("article") if "article" in b.path else None
        out.append(b if at is None else Block((*b.path[:at], *article, *b.path[at + 1 :]), b.text, b.linked))
    texts = [b.text for b in blocks]
    for _ in range(chance.randint(0, 5)):
        name, place = chance.choice(sorted(_ASIDE)), chance.randint(0, len(out))
        around = out[min(place, len(out) - 1)].path[:-1]
        tag = (name,) if name in ("nav", "aside", "footer", "header", "form", "button", "menu", "dialog") else (chance.choice(["div", "section", "ul"]), f".{name}")
        for _ in range(chance.randint(1, 4)):
            words = chance.choice(texts).split()
            path = (*around, *tag, *chance.choice([(), ("p",), ("li",), ("div",), ("h3",)]))
            out.insert(place, Block(path, " ".join(words[: chance.randint(1, 60)]), float(chance.random() < 0.3)))
    return out


def around_edges(blocks: list[Block], most: int = 160) -> list[Block]:
    """At most ``most`` blocks of a page: a longer one is cut to what surrounds the start and the end of its article."""
    inside = [i for i, b in enumerate(blocks) if by_landmarks(b)]
    if len(blocks) <= most or not inside:
        return blocks
    part = most // 4
    near = {i for edge in (inside[0], inside[-1] + 1) for i in range(edge - part, edge + part)}
    return [b for i, b in enumerate(blocks) if i in near]


def fit_labeller(pages: DataFrame, training_rows: int = 200) -> BlockLabeller | None:
    """Fitted on the ``training_rows`` pages with an article's landmark whose hashes are smallest; None if no page has one.

    Pages of every length count; of each, at most 160 blocks are used (see ``around_edges``).
    """
    marked = pages.select(F.col("html").cast("string"), F.xxhash64("html").alias("h")).filter(F.col("html").rlike(_LANDMARK))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = pa.list_(pa.struct([("path", pa.list_(pa.string())), ("text", pa.string()), ("linked", pa.float64())]))
            rows = [[vars(b) for b in around_edges(blocks_of(x.as_py()))] for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, kind)], ["h", "blocks"])

    parsed, rest = [], marked
    while not parsed:  # again only if all landmarks of a sample stand in parts that are set aside
        chosen = [r["h"] for r in rest.select("h").distinct().orderBy("h").limit(training_rows).collect()]
        if not chosen:
            return None
        sample = marked.filter(F.col("h").isin(chosen)).dropDuplicates(["h"])
        rows = sample.mapInArrow(parse, "h long, blocks array<struct<path:array<string>,text:string,linked:double>>").collect()
        parsed = [[Block(tuple(b["path"]), b["text"], b["linked"]) for b in r["blocks"]] for r in sorted(rows, key=lambda r: r["h"])]
        parsed = [p for p in parsed if any(map(by_landmarks, p))]
        rest = marked.filter(F.col("h") > chosen[-1])
    chance = random.Random(11)
    parsed += [varied(p, chance) for p in parsed]
    return BlockLabeller.fitted(parsed, [np.array([*map(by_landmarks, p)]) for p in parsed])


def main_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages(page_id, url, html)``; a null or empty page has the text ''."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                parsed = [blocks_of(x.as_py()) for x in part.column(2)]
                texts = [" ".join(b.text for b, keep in zip(p, y) if keep) for p, y in zip(parsed, model.labels(parsed))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string"
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page; an empty table gives an empty result."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    model = fit_labeller(pages)
    if model is None and not pages.filter("trim(html) <> ''").isEmpty():
        raise ValueError("no page has an article to learn from")
    return main_text(pages, model or BlockLabeller()).withColumn("n_chars", F.length("text").cast("long"))
