"""Exact token counts of texts and of their prefixes, for a byte-level BPE vocabulary.

Every word keeps a table of the token count at each of its prefixes; running sums over the words
give the count at every word boundary of a text.  Both together answer how many tokens a text has
and how much of it fits a budget, without encoding anything again.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.bpe import BoundedCache, PrefixEncoder

#: How byte-level vocabularies of this family split text into words before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: The same in the faster syntax of ``re``, for texts whose only numbers are decimal digits and which lack 0x1C-0x1F.
FAST_SPLIT = r" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def unusual_characters() -> frozenset[str]:
    """All that ``re`` sorts differently: numbers other than decimal digits, and 0x1C-0x1F."""
    every = map(chr, range(sys.maxunicode + 1))
    return frozenset(c for c in every if unicodedata.category(c) in ("Nl", "No") or "\x1c" <= c <= "\x1f")


class TokenCounter:
    """Counts tokens as the vocabulary file (JSON text) defines them; its special strings are one token each."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(spec["model"]["merges"])}
        self.encoder = PrefixEncoder(spec["model"]["vocab"], lambda a, b: ranks.get((a, b)))
        self.alphabet = byte_alphabet()
        self.specials = frozenset(t["content"] for t in spec["added_tokens"])
        special = "|".join(regex.escape(t) for t in sorted(self.specials, key=len, reverse=True))
        self.split, self.fast_split = regex.compile(SPLIT), re.compile(FAST_SPLIT)
        self.unusual = unusual_characters()
        self.special = regex.compile(f"({special})") if special else None
        self.counts = BoundedCache(lambda word: self.table(word)[-1])

    def table(self, word: str) -> list[int]:
        """Token counts at every byte of a word, as far as ``0 .. bytes``."""
        return self.encoder.prefixes(word.encode().decode("latin-1").translate(self.alphabet))[0]

    def words(self, text: str) -> list[str]:
        split = (self.fast_split if self.unusual.isdisjoint(text) else self.split).findall
        if self.special is None or not any(s in text for s in self.specials):
            return split(text)
        return [w for part in self.special.split(text) for w in ([part] if part in self.specials else split(part))]

    def word_counts(self, words: list[str]) -> list[int]:
        if self.specials.isdisjoint(words):
            return list(map(self.counts.__getitem__, words))
        return [1 if w in self.specials else self.counts[w] for w in words]

    def fitting(self, words: list[str], counts: list[int], budget: int) -> int:
        """Characters of the longest prefix of a text that its tables show to have ``budget`` tokens at most.

        It ends at a word boundary or within a word of letters, digits or signs; a special string,
        white space and a contraction are kept or left as a whole.
        """
        sums = list(accumulate(counts, initial=0))
        whole = max(i for i, n in enumerate(sums) if n <= budget)
        chars = sum(map(len, words[:whole]))
        if whole < len(words) and (word := words[whole]) not in self.specials and not word.isspace() and word[0] != "'":
            table, at, best = self.table(word), 0, 0
            for i, char in enumerate(word, 1):
                at += len(char.encode())
                best = i if sums[whole] + table[at] <= budget else best
            chars += best
        return chars


def token_counts(docs: DataFrame, vocabulary_file: str, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit, n_chars_in_limit`` for each row of ``docs(doc_id, text)``.

    A null text counts as empty: no bytes, no tokens, within the limit.  Repeated rows stay.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary.value)
        for batch in batches:
            sizes, totals, fits = [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                words = counter.words(text)
                counts = counter.word_counts(words)
                sizes.append(len(text.encode()))
                totals.append(sum(counts))
                fits.append(len(text) if totals[-1] <= limit else counter.fitting(words, counts, limit))
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, totals)), pa.array([n > limit for n in totals]), pa.array(fits, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit", "n_chars_in_limit"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, n_chars_in_limit long"
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary in ``$TOKENIZER_DIR``, against a limit of 1,024."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 1024)
