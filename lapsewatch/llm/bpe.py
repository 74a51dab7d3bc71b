"""Byte-pair encodings of all prefixes of a string, by dynamic programming.

The encoding of a prefix ends in one token, and what comes before it is itself the encoding of a
shorter prefix.  A token may follow another exactly if the merges of both strings together give
these two tokens again.  So a single pass finds, for every prefix, its last token; walking back
from any position then yields the tokens up to there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import ahocorasick


class PrefixEncoder:
    """``rank(left, right)`` is the priority of merging two neighbours (lowest first), or None.

    Single characters are tokens even where the vocabulary lacks them.
    """

    PAIRS_KEPT = 1_000_000

    def __init__(self, tokens: Iterable[str], rank: Callable[[str, str], float | None]):
        self.tokens, self.rank = [*tokens], rank
        self.nothing = len(self.tokens)  # stands for the start of the text and for unknown characters
        self.allowed: dict[int, bool] = {}
        self.matches = ahocorasick.Automaton()
        for i, token in enumerate(self.tokens):
            self.matches.add_word(token, (len(token), i))
        self.matches.make_automaton()

    def merged(self, text: str) -> list[str]:
        """Merges carried out one by one; meant for strings of two tokens."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.rank(*pair)) is not None]
            if not ranked:
                break
            i = min(ranked)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, pair: int) -> bool:
        left, right = divmod(pair, self.nothing + 1)
        tokens = [self.tokens[i] for i in (left, right) if i != self.nothing]
        if len(self.allowed) >= self.PAIRS_KEPT:
            self.allowed.clear()
        found = self.allowed[pair] = self.merged("".join(tokens)) == tokens
        return found

    def prefixes(self, text: str) -> tuple[list[int], list[int]]:
        """At p: the number of tokens of ``text[:p]``, and the index of the last one."""
        allowed, size, nothing = self.allowed, self.nothing + 1, self.nothing
        last, counts, seen = [-1] * (len(text) + 1), [0] * (len(text) + 1), 0
        last[0] = nothing
        for at, (length, token) in self.matches.iter(text):
            if at > seen:
                self._unknown(last, counts, seen + 1, at)
                seen = at
            end = at + 1
            if last[end] < 0:
                pair = last[end - length] * size + token
                follows = allowed.get(pair)
                if self._may_follow(pair) if follows is None else follows:
                    last[end], counts[end] = token, counts[end - length] + 1
        self._unknown(last, counts, seen + 1, len(text))
        return counts, last

    def _unknown(self, last: list[int], counts: list[int], begin: int, end: int) -> None:
        """Characters that no token covers stand alone."""
        for p in range(begin, end + 1):
            if last[p] < 0:
                last[p], counts[p] = self.nothing, counts[p - 1] + 1


class PathEncoder(PrefixEncoder):
    """The encoding of a whole string only, found without that of every prefix.

    Tokens are arcs between positions.  The search follows the longest arc that may come next and turns back
    where none may.  A position can be reached in one way only, so one that was left is never tried again.
    """

    def __init__(self, tokens: Iterable[str], rank: Callable[[str, str], float | None]):
        super().__init__(tokens, rank)
        number = {token: i for i, token in enumerate(self.tokens)}
        self.sizes = [*map(len, self.tokens), 1]
        self.most = max(self.sizes)
        #: For every beginning of a token: the longest token that it begins with.
        self.longest: dict[str, int] = {}
        for begin in sorted({t[:n] for t in self.tokens for n in range(1, len(t) + 1)}, key=len):
            self.longest[begin] = number.get(begin, self.longest.get(begin[:-1], self.nothing))
        #: For every token: the next shorter one at the same place; -1 after the last.
        self.shorter = [self.longest.get(t[:-1], self.nothing) if len(t) > 1 else -1 for t in self.tokens] + [-1]

    def _arc(self, text: str, at: int) -> int:
        ahead = text[at : at + self.most]
        return self.longest.get(ahead[: self.matches.longest_prefix(ahead)], self.nothing)

    def encode(self, text: str) -> list[int]:
        """Indexes of the tokens; ``nothing`` for a character without one."""
        allowed, sizes, size, nothing = self.allowed, self.sizes, self.nothing + 1, self.nothing
        path, at, left, closed = [], 0, nothing, set()
        arc = self._arc(text, 0)
        while at < len(text):
            while arc >= 0:
                if at + sizes[arc] not in closed:
                    follows = arc == nothing or allowed.get(left * size + arc)
                    if self._may_follow(left * size + arc) if follows is None else follows:
                        break
                arc = self.shorter[arc]
            if arc >= 0:
                path.append(arc)
                at += sizes[arc]
                left, arc = arc, self._arc(text, at)
            else:
                closed.add(at)
                back = path.pop()
                at -= sizes[back]
                left, arc = path[-1] if path else nothing, self.shorter[back]
        return path


class BoundedCache(dict):
    """Values by key, computed when missing; emptied when full, so that memory stays bounded."""

    def __init__(self, compute: Callable, entries: int = 800_000, longest: int = 48):
        super().__init__()
        self.compute, self.entries, self.longest = compute, entries, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.entries:
                self.clear()
            self[key] = value
        return value
