"""Word hashing over Arrow string columns: whole batches at once in numpy, no Python object per word."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

_LOWER = {i: i + 32 for i in range(65, 91)}
#: ASCII upper case becomes lower case; words are then separated by space and 0x09-0x0D.
BLANK_SEPARATED = bytes(32 if 9 <= i <= 13 else _LOWER.get(i, i) for i in range(256))
#: The same, but every ASCII character other than a letter or digit separates words.
ALNUM_ONLY = bytes(_LOWER.get(i, i) if i >= 128 or chr(i).isalnum() else 32 for i in range(256))

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 3
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _byte_codes() -> np.ndarray:
    digest = b"".join(hashlib.blake2b(bytes([i]), digest_size=8).digest() for i in range(256))
    return np.frombuffer(digest, dtype="<u8")


class WordHasher:
    """64-bit hashes of all words of a string column, with the row each word belongs to.

    A word's hash is a polynomial of its bytes, read off prefix sums, so the cost is a
    few vector operations per byte whatever the word lengths are.
    """

    def __init__(self, table: bytes):
        self.table, self.codes = table, _byte_codes()
        self._grow(_BLOCK)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(hashes, bounds)``: row i has the words ``hashes[bounds[i]:bounds[i + 1]]``; null rows have none."""
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        valid = np.asarray(texts.is_valid())
        first = int(offsets[0]) if len(texts) else 0
        data = texts.buffers()[2]
        raw = data.slice(first, int(offsets[-1]) - first).to_pybytes().translate(self.table) if data and len(texts) else b""
        ends = np.where(valid, offsets[1:], offsets[:-1]) - first
        starts = offsets[:-1] - first
        hashes, at = self._words(raw, starts)
        lo, hi = np.searchsorted(at, starts), np.searchsorted(at, ends)
        if not valid.all():
            keep = np.repeat(valid, np.searchsorted(at, offsets[1:] - first) - lo)
            hashes, lengths = hashes[keep], hi - lo
        else:
            lengths = hi - lo
        return hashes, np.concatenate([[0], np.cumsum(lengths)])

    def _words(self, raw: bytes, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and start positions; a word also ends where the next row begins."""
        found, at, begin = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        while begin < len(raw):
            end = min(len(raw), begin + _BLOCK)
            if end < len(raw):  # cut at a separator or a row's start, never inside a word
                cut = max(raw.rfind(b" ", begin, end) + 1, int(breaks[np.searchsorted(breaks, end, "right") - 1]))
                if cut <= begin:
                    blank, row = raw.find(b" ", end), np.searchsorted(breaks, end, "right")
                    cut = min(blank + 1 if blank >= 0 else len(raw), int(breaks[row]) if row < len(breaks) else len(raw))
                end = cut
            part = np.frombuffer(raw, dtype=np.uint8, count=end - begin, offset=begin)
            if len(part) > len(self.up):
                self._grow(len(part))
            inside = np.concatenate([[False], part != 32, [False]])
            first, last = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
            edge = breaks[np.searchsorted(breaks, begin) : np.searchsorted(breaks, end)] - begin
            first[edge] |= inside[1:][edge]
            last[edge] |= inside[:-1][edge]
            s, e = np.flatnonzero(first), np.flatnonzero(last)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes[part] * self.up[: len(part)])])
            found.append((sums[e] - sums[s]) * self.down[s])
            at.append(s + begin)
            begin = end
        return np.concatenate(found), np.concatenate(at)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; a shorter text is one shingle, no words give none."""
    if not len(words):
        return words
    n = min(width, len(words))
    size = len(words) - n + 1
    total = np.full(size, n, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : k + size]
    total = mix(total)
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]
