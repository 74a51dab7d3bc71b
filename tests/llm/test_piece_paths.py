"""The path search over pieces against merging whole strings pair by pair."""

from __future__ import annotations

import random
from itertools import product

from lapsewatch.llm.bpe import PathEncoder


def test_paths_equal_merging_for_every_short_string():
    chance = random.Random(7)
    for _ in range(30):
        tokens = ["a", "b", "c"]
        while len(tokens) < 12:
            merged = chance.choice(tokens) + chance.choice(tokens)
            if merged not in tokens:
                tokens.append(merged)
        rank = {t: i for i, t in enumerate(tokens)}
        encoder = PathEncoder(tokens, lambda a, b: rank.get(a + b))
        for n in range(7):
            for text in map("".join, product("abc", repeat=n)):
                assert [tokens[i] for i in encoder.encode(text)] == encoder.merged(text)


def test_a_character_without_a_token_stands_alone():
    encoder = PathEncoder(["a", "b", "ab"], lambda a, b: 0 if a + b == "ab" else None)
    assert encoder.encode("") == []
    assert encoder.encode("xabya") == [encoder.nothing, 2, encoder.nothing, 0]
