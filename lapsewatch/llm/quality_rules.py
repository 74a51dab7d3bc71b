"""Document quality by weak supervision: rules vote, and a label model weighs their votes.

No rule alone decides.  Each votes for (1) or against (-1) a text, or abstains (0).  How often each
is right is not known, so it is estimated with the hidden quality itself by expectation
maximisation over the counts of vote patterns - a table whose size depends on the number of
rules only.  The posterior then replaces a filter that all rules must pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.session import write_table

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
RULES = 6
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_windows(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: the words inside three-word windows that occur twice or more in ``_words``.

    Windows are sorted by hash with their position in the low bits, so equal ones become neighbours;
    the words themselves confirm that they are equal.
    """
    n = F.size("_words")
    bits = F.ceil(F.log2(n + 1.0)).cast("int")
    at = lambda k: F.get(F.col("_words"), k)
    hashed = F.when(n >= 3, F.transform(
        F.slice("_words", F.lit(1), F.greatest(n - 2, F.lit(0))),
        lambda w, i: F.call_function("shiftleft", F.xxhash64(w, at(i + 1), at(i + 2)), F.col("_bits")).bitwiseOR(i.cast("long")),
    ))
    docs = docs.withColumn("_bits", bits).withColumn("_sorted", F.sort_array(F.coalesce(hashed, F.array().cast("array<long>"))))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    docs = docs.withColumn("_mask", mask)
    place = lambda x: x.bitwiseAND(F.col("_mask")).cast("int")

    def same(x: Column, y: Column) -> Column:
        p, q = place(x), place(y)
        equal = x.bitwiseXOR(y).bitwiseAND(F.bitwise_not("_mask")) == 0
        return F.coalesce(equal, F.lit(False)) & (at(p) == at(q)) & (at(p + 1) == at(q + 1)) & (at(p + 2) == at(q + 2))

    again = F.filter("_sorted", lambda x, k: same(x, F.get(F.col("_sorted"), k + 1)) | same(x, F.get(F.col("_sorted"), k - 1)))
    docs = docs.withColumn("_again", F.sort_array(F.transform(again, place)))
    covered = F.aggregate(
        "_again", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda sum_, p: F.struct((sum_["n"] + F.least(F.lit(3), p - sum_["last"])).alias("n"), p.alias("last")),
        lambda sum_: sum_["n"].cast("long"),
    )
    return docs.withColumn("n_repeat_words", covered).drop("_bits", "_mask", "_sorted", "_again")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``quality``: the measures of each whole text, and the votes of the rules.

    A null text counts as empty.  Texts are measured with built-in functions only.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    given = docs.drop("quality")
    staged = given.select(F.struct("*").alias("_row"), F.col("text").cast("string").alias("_text"))
    staged = staged.withColumn("_words", F.array_remove(F.split(text, BLANK), "")).withColumn("_lines", lines)
    staged = _repeated_windows(staged).select(
        "_row", "n_repeat_words", F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, BLANK, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long").alias("capitals"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )
    return staged.select("_row.*", F.struct(*MEASURES, votes().alias("votes")).alias("quality"))


def votes() -> Column:
    """One vote for each rule; thresholds leave a band in which a rule abstains."""

    def rule(value: Column, bad: float, good: float) -> Column:
        low, high = (value >= bad, value <= good) if bad > good else (value <= bad, value >= good)
        return F.when(low, -1).when(high, 1).otherwise(0)

    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return F.array(
        rule(F.col("n_words"), 20, 50),
        rule(F.col("n_repeat_words") / words, 0.5, 0.2),
        rule(F.col("n_symbols") / words, 0.3, 0.05),
        rule(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.6, 0.1),
        rule(F.col("capitals") / chars, 0.5, 0.2),
        F.when(chars / words > 20, -1).when(chars / words < 1.5, -1).when((chars / words).between(2.5, 12), 1).otherwise(0),
    )


@dataclass(frozen=True)
class LabelModel:
    """The share of good texts, and how often each rule votes -1, 0 and 1 on bad and on good ones.

    A rule looks at one fault, so most bad texts pass most rules: a vote for a text says little, a
    vote against it much.  That is why votes are weighed by their frequencies in both classes.
    """

    share: float
    bad: list[list[float]]
    good: list[list[float]]

    @classmethod
    def fitted(cls, docs: DataFrame, rounds: int = 50) -> LabelModel:
        """Expectation maximisation on the counts of vote patterns of all rows (3 ** rules patterns at most)."""
        rows = [(r["votes"], r["count"]) for r in docs.groupBy(F.col("quality.votes").alias("votes")).count().collect()]
        rules, total = len(rows[0][0]) if rows else RULES, sum(n for _, n in rows)
        prior_bad, prior_good = [0.2, 0.05, 0.75], [0.005, 0.045, 0.95]  # a bad text has about one fault
        model = cls(0.8, [prior_bad] * rules, [prior_good] * rules)
        for _ in range(rounds if rows else 0):
            bad, good = ([[10 * x for x in prior] for _ in range(rules)] for prior in (prior_bad, prior_good))
            share = 0.0
            for v, n in rows:
                p = 1 / (1 + math.exp(-model._odds(v)))
                share += n * p / total
                for j, x in enumerate(v):
                    bad[j][x + 1] += n * (1 - p)
                    good[j][x + 1] += n * p
            bad, good = ([[x / sum(row) for x in row] for row in table] for table in (bad, good))
            model = cls(min(0.99, max(0.01, share)), bad, [cls._sound(row) for row in good])
        return model

    @staticmethod
    def _sound(row: list[float], most: float = 0.01) -> list[float]:
        """No rule may be thought to vote against more than 1 % of good texts, or one fault could pass for good style."""
        against = min(row[0], most)
        return [against, *(x * (1 - against) / (1 - row[0]) for x in row[1:])]

    def _weights(self) -> list[list[float]]:
        """Log-odds of each vote; a vote against a text never speaks for it, nor the reverse."""
        raw = [[math.log(g / b) for g, b in zip(*rows)] for rows in zip(self.good, self.bad)]
        return [[min(0.0, against), abstained, max(0.0, for_)] for against, abstained, for_ in raw]

    def _odds(self, pattern: list[int]) -> float:
        return math.log(self.share / (1 - self.share)) + sum(w[x + 1] for w, x in zip(self._weights(), pattern))

    def probability(self) -> Column:
        """The posterior probability of good quality, from the column that ``measured`` adds."""
        odds = F.lit(math.log(self.share / (1 - self.share)))
        for j, (against, abstained, for_) in enumerate(self._weights()):
            vote = F.col("quality.votes")[j]
            odds += F.when(vote < 0, against).when(vote > 0, for_).otherwise(abstained)
        return 1 / (1 + F.exp(-odds))


def verdict(table: DataFrame) -> DataFrame:
    """A written table with ``quality``, and besides it ``p_good``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated three-word windows.
    ``kept``: not that, and good with a probability of one half or more.
    """
    n, repeated = F.col("quality.n_words"), F.col("quality.n_repeat_words")
    failed, good = (n < 50) | (100 * repeated > 50 * n), LabelModel.fitted(table).probability()
    return table.select("*", good.alias("p_good"), failed.alias("base_failed"), (~failed & (good >= 0.5)).alias("kept"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    table = write_table(measured(docs).select("doc_id", "quality"), spark, "quality_rules")
    found = verdict(table).select("doc_id", "quality.*", "p_good", "base_failed", "kept")
    return found.select("doc_id", *MEASURES, "base_failed", "kept", "p_good")
