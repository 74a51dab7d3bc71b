"""The manifest and the prefix trie against brute force, the language field on texts it has not seen.

All rows, turns and texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import dataset_manifest, prefix_trie, word_languages


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def whole_tree(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("height", [1, 2, 11])
def test_manifest_has_the_roots_of_whole_trees_and_finds_changed_rows(spark, monkeypatch, height):
    monkeypatch.setattr(dataset_manifest, "HEIGHT", height)
    rows = [(i, lang, f"text {i}") for lang, n in ((None, 1), ("", 2), ("de", 13), ("é", 5), ("en", 17)) for i in range(n)] + [(None, "de", None), (3, "de", "text 3")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit("clashing name"))
    leaves = docs.select("doc_id", "lang", "root", dataset_manifest.row_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    claimed = leaves.withColumn("claimed", F.when(F.expr("lang = 'en' and doc_id = 4"), F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf")))
    got = dataset_manifest.verified(dataset_manifest.witnessed(claimed, "lang", "doc_id"), "claimed").collect()
    plain = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees: dict = {}
    for doc_id, lang, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees.setdefault(lang, []).append(digest(plain(doc_id), plain(text)))
    roots = {lang: whole_tree(nodes) for lang, nodes in trees.items()}
    root = whole_tree([roots[lang] for lang in sorted(roots, key=lambda x: (x is not None, (x or "").encode()))])
    assert len(got) == len(rows)
    assert all(r["root"] == root and r["subroot"] == roots[r["lang"]] for r in got)
    assert [(r["lang"], r["doc_id"]) for r in got if not r["verified"]] == [("en", 4)]


def test_manifest_of_an_empty_table_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert dataset_manifest.witnessed(docs, "lang", "doc_id").count() == 0


def expected_nodes(chats: dict[int, tuple]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for chat, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(chat)
    children: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below, who = children.get(node, []), members[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = (len(who) - 1) * (len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0) + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in sorted(who) if len(chats[c]) == len(node))
        out.add((min(who), len(node), min(members[node[:-1]]) if node else None, len(who), len(below), leaves[node], saved[node], digest(ends)))
    return out


@pytest.mark.parametrize("shard_size", [1, 7, 20_000])
def test_prefix_nodes_match_brute_force(spark, shard_size):
    chance = random.Random(shard_size)
    said = [("user", "hi"), ("assistant", "hi"), ("", ""), ("user", "long  text\nof words"), ("user", "é 日本"), ("us", "erhi")]
    chats = {i: tuple(chance.choice(said[: chance.randint(1, 6)]) for _ in range(chance.randint(1, 6))) for i in range(120)}
    chats |= {i: chats[5] for i in range(200, 260)} | {300: (), 301: ()}
    rows = [(c, n or None, *(x or None for x in turn), "x") for c, turns in chats.items() for n, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_nodes(turns, ids, shard_size).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_nodes(chats)


def test_prefix_nodes_of_an_empty_table(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_double_array_finds_its_sequences_and_no_others():
    chance = random.Random(2)
    words = [bytes([i]) for i in range(90)]
    sequences = sorted({tuple(chance.choices(words, k=chance.randint(1, 5))) for _ in range(800)})
    trie = prefix_trie.DoubleArrayTrie([list(s) for s in sequences])
    prefixes = {s[:d] for s in sequences for d in range(len(s) + 1)}
    assert len(trie.order) == len(set(trie.order)) == len(prefixes)
    for s in {tuple(chance.choices(words, k=3)) for _ in range(500)} | set(sequences):
        assert len(trie.path(list(s))) - 1 == max(d for d in range(len(s) + 1) if s[:d] in prefixes)


def test_forward_backward_equals_the_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    sizes, scores, moves = [3, 0, 1, 5], rng.normal(size=(9, 2)).astype(np.float32), rng.normal(size=(2, 2))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    found, pairs = word_languages.forward_backward(scores, bounds, moves)
    expected, moved = np.zeros((9, 2)), np.zeros((2, 2))
    for a, b in zip(bounds, bounds[1:]):
        paths = list(product(range(2), repeat=int(b - a)))
        weight = np.array([np.exp(sum(scores[a + t, k] for t, k in enumerate(p)) + sum(moves[i, j] for i, j in zip(p, p[1:]))) for p in paths])
        for p, w in zip(paths, weight / weight.sum()):
            for t, k in enumerate(p):
                expected[a + t, k] += w
            for i, j in zip(p, p[1:]):
                moved[i, j] += w
    assert np.allclose(found, expected, atol=1e-5) and np.allclose(pairs, moved, atol=1e-4)


SYLLABLES = {"aa": "ka lo mi sut", "bb": "bre gon tash wi", "cc": "é ñu ça où"}


def invented(lang: str, chance: random.Random, words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(chance.choices(parts, k=chance.randint(1, 4))) for _ in range(words))


def test_languages_of_unseen_and_of_mixed_texts(spark):
    chance = random.Random(6)
    known = [(invented(lang, chance, 60), lang, "clash") for lang in SYLLABLES for _ in range(25)] + [(None, "aa", ""), ("123", "bb", ""), ("x", None, "")]
    model = word_languages.fit_languages(spark.createDataFrame(known, "text string, lang string, score string"))
    new = [(i, invented(lang, chance, 5 + i % 40), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    mixed = f"{invented('aa', chance, 30)}. {invented('cc', chance, 20)}"
    odd = [(900, None), (901, ""), (902, "12 -- 3_4 ²"), (903, mixed), (903, mixed), (None, "ka " * 400_000), (905, "lo" * 700_000)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in new] + odd, "doc_id long, text string")
    rows = word_languages.text_languages(docs, model).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(new) + len(odd)
    assert sum(got[i]["lang_pred"] == lang for i, _, lang in new) >= 0.97 * len(new)
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert got[None]["lang_pred"] == "aa" and sum(s["n_words"] for s in got[None]["stretches"]) == 400_000
    assert got[905]["lang_pred"] == "aa"
    stretches = [(s["lang"], s["n_words"]) for s in got[903]["stretches"]]
    assert stretches[0][0] == "aa" and stretches[-1][0] == "cc" and abs(stretches[0][1] - 30) <= 2
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_without_labelled_texts_every_language_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = word_languages.fit_languages(docs)
    assert model is None and [r["lang_pred"] for r in word_languages.text_languages(docs, model).collect()] == ["und"]
