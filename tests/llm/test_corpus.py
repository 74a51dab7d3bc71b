"""Corpus operators against brute force, exact round trips and planted cases.

All texts, credentials, addresses and chat turns here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from lapsewatch.llm import benchmark_overlap, chat_format, licenses, near_duplicates, page_text, personal_data, quality_rules, secrets
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.sentencepiece_codec import PieceTransducer, decode_pieces, encode_pieces
from lapsewatch.llm.token_counts import TokenCounter, token_counts

ODD = [None, "", " \n\t", "x", "a b", "a b", "é日本😀 <|endoftext|> </s>", "word " * 3000, "y" * 20000]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, repeated and very long texts, a null key, and a column named like a result."""
    rows = [(i if i != 3 else None, t, "other") for i, t in enumerate(ODD)] + [(4, ODD[4], "other")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3), (7, 8), (8, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)} | {7: 7, 8: 7}


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, width, percent):
    chance = random.Random(width)
    vocabulary_ = [f"w{i}" for i in range(300)]
    common = chance.choices(vocabulary_, k=60)
    texts = [None, "", "one two", "ONE  two"]
    for _ in range(6):
        base = chance.choices(vocabulary_, k=chance.randint(30, 200)) + (common if chance.random() < 0.5 else [])
        for _ in range(25):
            copy = list(base)
            for _ in range(chance.randint(0, 9)):
                copy[chance.randrange(len(copy))] = chance.choice(vocabulary_)
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        n = min(width, len(w))
        sets.append({tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    operator = near_duplicates.NearDuplicates(width, percent)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in operator(docs).collect()}
    assert got == {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))}
    assert {r["doc_id"] for r in operator.distinct_documents(docs).collect()} == set(group)


def test_near_duplicates_of_odd_rows(odd):
    operator = near_duplicates.NearDuplicates()
    assert operator(odd).count() == odd.count()
    assert operator(odd.limit(0)).count() == 0
    kept = operator.distinct_documents(odd)
    assert kept.columns == odd.columns and kept.filter("text is null or trim(text) = ''").count() == 2 and kept.filter("text = 'a b'").count() == 1


def test_pattern_spans_match_plain_regular_expressions():
    chance = random.Random(1)
    parts = ["a", "b.", "@", "x.y", "1", "4111 1111 1111 1111", "1111", "+1 ", "(", " ", "-", ".", "10.0.0.1", "256", "é", "AKIA", "0123456789ABCDEF", "token=", "deadbeef", "ſecret:"]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "hex": r"[0-9a-f]+"}
    for _ in range(3000):
        text = "".join(chance.choices(parts, k=10))
        found = personal_data.find_patterns(text) + secrets.find_patterns(text)
        for kind, least in (("email", 0), ("hex", 16)):
            want = [m.span() for m in re.finditer(plain[kind], text) if len(m[0]) >= least]
            assert [(s.start, s.end) for s in found if s.kind == kind] == want


def test_random_field_finds_a_repeated_number_the_pattern_misses():
    texts = [f"call +1 (555) 555-{i:04d} now, or write to me{i}@example.com today" for i in range(300)] + ["in 1999 there were 12 of 40"] * 50
    field = personal_data.SkipChainField.fitted(texts)
    text = "call +1 (555) 555-0042 now, it is 555-0042 again"
    assert len(field.more(text, personal_data.find_patterns(text))) <= 1
    assert field.more("in 1999 there were 12 of 40", []) == []
    assert field.more("", []) == []


def test_random_field_tells_all_repeats_of_a_number_alike():
    # made-up numbers and addresses
    texts = [f"his number is +49151{i:08d} and +49151{i:08d} is it, or write to me{i}@example.com" for i in range(300)] + ["in 1999 there were 12 of 40"] * 50
    field = personal_data.SkipChainField.fitted(texts)
    for repeats in (1, 15, 200):
        text = "reach +4915112345678 now" + " and some words then 4915112345678 again" * repeats
        assert [s.kind for s in field.more(text, personal_data.find_patterns(text))] == ["phone"] * repeats


def test_formats_learnt_from_credentials():
    chance = random.Random(2)
    key = lambda n: "".join(chance.choices("0123456789abcdef", k=n))
    model = secrets.FormatModel.fitted([f'some plain words in version 2 token = "{key(40)}" and more of them' for _ in range(200)])
    split_key = "-".join(["0a1b2c3d4e5f", "6a7b8c9d0e1f", "2a3b4c5d6e7f"])  # too short in parts for the patterns
    assert [(s.kind, s.start) for s in model.more(f"see {split_key} here", [])] == [("format", 4)]
    assert model.more("see some-plain-words-in-version-2 here", []) == []
    assert secrets.FormatModel.fitted(["nothing"]) is None


def test_keys_in_the_training_texts_are_still_found(spark):
    chance = random.Random(3)
    key = lambda n: "".join(chance.choices("0123456789abcdef", k=n))
    bare = ["-".join(key(12) for _ in range(3)) for _ in range(6)]  # made-up keys, too short in parts for the patterns
    texts = [f'plain words in version {i} token = "{key(40)}" and more {bare[i] if i < 4 else "of them"}' for i in range(100)]
    texts += [f"the part-number-{i}-of-the-series is listed with {bare[4 + i] if i < 2 else 'others'}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {texts[r["doc_id"]][s["start"] : s["end"]] for r in secrets.secrets(docs).collect() for s in r["added"]}
    assert added == set(bare)


def test_formats_are_learnt_from_assigned_values_alone(spark):
    chance = random.Random(4)
    key = lambda: "".join(chance.choices("XYZKLMNPQRSTxyzklmnpqrst0123456789_-", k=24))  # made-up keys
    bare = key()
    texts = [f'set Api_Key = "{key()}" for the part {i}' for i in range(60)] + [f"line {i} of some ordinary words" for i in range(60)] + [f"and {bare} too"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [texts[r["doc_id"]][s["start"] : s["end"]] for r in secrets.secrets(docs).collect() for s in r["added"]] == [bare]


def test_spans_and_masks_of_odd_rows(odd, spark):
    for found in (personal_data.personal_data(odd), secrets.secrets(odd), licenses.license_notices(odd)):
        assert found.count() == odd.count()
    docs = spark.createDataFrame([(1, 'token = "0123456789abcdef0123"', 3)], "doc_id long, text string, n int")
    assert secrets.mask_secrets(docs).first()["text"] == '[ASSIGN]"'
    assert secrets.mask_secrets(odd).count() == odd.count()


def test_token_counts_equal_the_library(odd):
    library = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    got = sorted((r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in token_counts(odd, vocabulary("byte_bpe_50k.json"), 50).collect())
    texts = [t or "" for t in [*ODD, ODD[4]]]
    assert got == sorted((len(t.encode()), count(t), count(t) > 50) for t in texts)
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    chance = random.Random(4)
    for _ in range(500):
        text = "".join(chance.choices(["the", "ing", " ", "  ", "\n", "'re", "é", "日", "12", "½", "--", "\x1c", "<|endoftext|>"], k=9))
        words = counter.words(text)
        counts = counter.word_counts(words)
        assert sum(counts) == count(text)
        assert count(text[: counter.fitting(words, counts, 3)]) <= 3


def test_pieces_equal_the_library_and_round_trip(odd):
    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    encoded = encode_pieces(odd, model)
    for r in encoded.collect():
        assert r["piece_ids"] == library.encode(r["text"] or "") and r["n_pieces"] == len(r["piece_ids"])
    assert sorted(r["text"] for r in decode_pieces(encoded, model).collect()) == sorted(t or "" for t in [*ODD, ODD[4]])
    assert all(r["restored"] for r in encode_pieces(odd, model, decode=True).collect())
    with open(model, "rb") as file:
        transducer = PieceTransducer(file.read())
    chance = random.Random(5)
    for _ in range(500):
        text = "".join(chance.choices(["the", "ing", " ", "   ", "\n", "é", "日", "𐍈", "12", "ﬁ", "<s>", "lo", "er"], k=9))
        assert np.frombuffer(transducer.encode(text), np.int32).tolist() == library.encode(text)


def test_quality_measures_and_verdict(spark, odd):
    good = " ".join(f"word{i}" for i in range(80)) + "."
    rows = [(i, good + f" tail{i}", "k") for i in range(60)] + [(100 + i, " ".join(f"a{k}###" for k in range(80)), "k") for i in range(10)]
    rows += [(200, "a b c a b c " * 20, "k"), (201, "one\n\none\ntwo", "k"), (202, None, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    table = quality_rules.measured(docs).checkpoint()
    assert table.columns == ["doc_id", "text", "n_words", "quality"]
    got = {r["doc_id"]: r for r in quality_rules.verdict(table).collect()}
    assert all(got[i]["kept"] for i in range(60)) and not any(got[i]["kept"] for i in (100, 105, 200, 201, 202))
    assert got[200]["quality"]["n_repeat_words"] == 120 and got[201]["quality"]["n_dup_lines"] == 1
    assert quality_rules.verdict(quality_rules.measured(odd)).count() == odd.count()
    assert quality_rules.verdict(quality_rules.measured(odd.limit(0))).count() == 0


def test_benchmark_overlap_matches_brute_force(spark, odd):
    chance = random.Random(6)
    for _ in range(150):
        make = lambda n: chance.choice([None, "", *[" ".join(chance.choices(["a", "b", "É", "zz"], k=chance.randint(0, n))) for _ in range(5)]])
        items, texts, width = [(i, make(7)) for i in range(3)], [make(30) for _ in range(4)], chance.randint(1, 4)
        got = benchmark_overlap.overlaps(texts, benchmark_overlap.Phrases.of(items, width))
        for text, overlap in zip(texts, got):
            words, hit, found = (text or "").lower().split(), set(), set()
            for item, phrase in items:
                p = (phrase or "").lower().split()
                n = min(width, len(p))
                for k in range(len(p) - n + 1 if n else 0):
                    for at in range(len(words) - n + 1):
                        if words[at : at + n] == p[k : k + n]:
                            hit |= set(range(at, at + n))
                            found.add(item)
            assert {w for a, b in overlap.ranges for w in range(a, b)} == hit and overlap.items == sorted(found)
    bench = spark.createDataFrame([(1, "a b"), (None, None)], "item_id long, text string")
    cleaned = benchmark_overlap.remove_overlap(odd, bench, 10)
    assert cleaned.columns == odd.columns and cleaned.count() == odd.count() and cleaned.filter("text = 'a b'").count() == 0
    assert benchmark_overlap.benchmark_overlap(odd, bench.limit(0)).filter("n_hit > 0").count() == 0


def test_page_text_on_held_back_pages(spark):
    page = lambda i: (
        f"<html><head><title>t</title></head><body><nav><ul><li><a href=/a>menu {i}</a></li></ul></nav><article><h1>Title {i}</h1>"
        f"<p>First <b>part</b> &amp; {'more words ' * (i % 9)}<br>next<p>Last {i}</article><div class=comments><p>reader says {i}</p></div><footer>&copy; me</footer></body>"
    )
    rows = [(i, "u", page(i)) for i in range(120)] + [(900, None, None), (901, "u", ""), (901, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    model = page_text.fit_labeller(pages, training_rows=60)
    got = {r["page_id"]: r["text"] for r in page_text.main_text(pages, model).collect()}
    want = {i: " ".join(f"Title {i} First part & {'more words ' * (i % 9)} next Last {i}".split()) for i in range(120)}
    assert sum(got[i] == t for i, t in want.items()) >= 118 and got[900] == got[901] == ""
    assert page_text.fit_labeller(pages.limit(0)) is None


def test_chats_read_back(spark):
    turns = [(1, 0, "user", "a|b \\p <|end|>\n"), (1, 1, "assistant", "x\\"), (1, 2, "assistant", None), (2, None, None, "</s>[INST]"), (None, 1, "assistant", "q")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat_format.formatted_chats(table.withColumn("parts", chat_format.text_parts(F.col("text"))))
    got = {r["conv_id"]: r for r in chats.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_loss(F.col("formatted"), F.col("loss_mask")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [(r, t or "") for _, _, r, t in turns[:3]] and got[1]["loss"] == "x\\"
    assert [tuple(t) for t in got[2]["turns"]] == [("", "</s>[INST]")] and got[None]["loss"] == "q"
    parts = spark.createDataFrame([(1, 0, "user", [("text", "see ", None, None), ("image", None, "a.png", 64), ("audio", None, "b.wav", None)])], f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    chat = chat_format.formatted_chats(parts).first()
    assert chat["formatted"] == "<|user|>\nsee <|image|><|audio|><|end|>\n" and chat["expanded_tokens"] == 65
    assert [tuple(a) for a in chat["attachments"]] == [("image", "a.png", 64), ("audio", "b.wav", 1)]


def test_license_families_of_unseen_sentences():
    model = licenses.LicenseModel.fitted([f"An ordinary line about topic {i}." for i in range(100)])
    cases = {"We release this code under the MIT licence": "MIT", "Licensed under the Apache 2.0 license": "Apache", "Licensed under CC BY-NC 4.0": "CC-BY-NC",
             "A hunting license is required here": "unknown", "": "unknown"}
    assert {text: model.family(text)[0] for text in cases} == cases


def test_every_license_of_a_line_is_found():
    model = licenses.LicenseModel.fitted([f"An ordinary line about topic {i}." for i in range(100)])
    named = lambda text: [n["family"] for n in licenses.notices_of(text, model)]
    filler = "and more of the ordinary words "
    assert named("Licensed under the Apache License, Version 2.0. " + "Licensed under CC BY-NC 4.0.") == ["Apache", "CC-BY-NC"]
    assert named("This is under the MIT license or the Apache License 2.0") == ["MIT", "Apache"]
    for between in (3, 9, 40):
        line = filler * 30 + "SPDX-License-Identifier: MIT " + filler * between + "Licensed under CC BY-NC 4.0. " + filler * 30
        assert named(line) == ["MIT", "CC-BY-NC"]
    text = "First line.\nReleased under the MIT License.\nLast line."
    assert [text[n["start"] : n["end"]] for n in licenses.notices_of(text, model)] == ["Released under the MIT License."]
    assert named(None) == named("") == []


def test_further_licenses_are_told_from_no_notice():
    model = licenses.LicenseModel.fitted([f"An ordinary line about topic {i}." for i in range(100)])
    named = lambda text: [n["family"] for n in licenses.notices_of(text, model)]
    for text in ("Licensed under the Eclipse Public License 2.0.", "Released under the ISC license.", "Copyright 2019 Some Company. All rights reserved.",
                 "This is free and unencumbered software released into the public domain.", "Licensed under the Foo Bar License, version 3."):
        assert named(text) == ["other"], text
    for text in ("The shop lost its license in 2019.", "Copyright law is complex.", "Her driving license was released under protest."):
        assert named(text) == [], text
    assert named("Released under the MIT license or the Eclipse Public License.") == ["MIT", "other"]


def test_page_text_of_long_pages_and_of_none(spark, tmp_path):
    body = lambda i: "".join(f"<p>part {k} of story {i} {'with more words ' * 5}</p>" for k in range(200))
    rows = [(i, "u", f"<body><nav><ul><li><a href=/a>menu {i}</a></li></ul></nav><article>{body(i)}</article><footer>the end</footer></body>") for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for name, table in (("long", pages), ("none", pages.limit(0))):
        table.write.parquet(f"{tmp_path}/{name}/pages.parquet")
    got = page_text.page_main_text(spark, f"{tmp_path}/long").collect()
    assert len(got) == 20 and all(r["text"].startswith("part 0 of") and "part 199 of" in r["text"] and "menu" not in r["text"] for r in got)
    assert page_text.page_main_text(spark, f"{tmp_path}/none").count() == 0
