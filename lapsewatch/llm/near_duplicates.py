"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

1. Each document becomes its set of word shingles and a signature of ``coordinates`` minimum hashes.
   Documents with equal sets form one class; everything below works on classes.
2. Two sets as similar as asked agree on at least ``matches`` coordinates (but for a chance below
   one in a million).  So it is enough to post a class under its rarest coordinate values - the
   prefix - and to skip the long posting lists of values that common passages cause: a pair that
   agrees often enough meets in at least one prefix list.
3. A list is not expanded into pairs.  All its members are compared with one leader, the class
   whose signature values are the most common: in a group of near copies, the one at its centre.  What lies close to the leader is described by its differences from it, and
   two members similar to each other but not both to the leader must share some of these: they are
   found by joining on differences.  What lies far from the leader is compared within the rest of the list.
4. Collisions on the whole signature filter the pairs, and full shingle sets confirm them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.components import connected_components
from lapsewatch.llm.words import BLANK_SEPARATED, WordHasher, shingle_set
from lapsewatch.session import checkpoint_dir, write_table

#: Around a leader, members up to distance SETTLED are done once their differences are joined.
SETTLED = 0.5
#: Width of the bitmaps that tell sets of differences apart, in 64-bit words.
BITMAP = 8
SKETCH = "doc_id long, n_shingles long, cls long, signature array<int>"


def least_matches(similarity: float, coordinates: int, miss: float = 1e-6) -> int:
    """The largest number of agreeing coordinates that a pair of this similarity falls short of with chance < ``miss``."""
    total = 0.0
    for k in range(coordinates + 1):
        total += comb(coordinates, k) * similarity**k * (1 - similarity) ** (coordinates - k)
        if total >= miss:
            return k
    return coordinates


def _class_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def _rows(column: pa.Array) -> list[np.ndarray]:
    """The rows of a list column as numpy views."""
    values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(offsets, offsets[1:])]


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit per shingle, by its lowest bits; two sets differ in at least as many members as their bitmaps in bits."""
    bits = np.zeros(64 * BITMAP, dtype=bool)
    bits[shingles & (64 * BITMAP - 1)] = True
    return np.packbits(bits).view(np.int64)


def _agreeing() -> Column:
    """On how many coordinates the signatures ``s_a`` and ``s_b`` agree."""
    return F.size(F.filter(F.zip_with("s_a", "s_b", lambda x, y: x == y), lambda same: same))


@dataclass(frozen=True)
class NearDuplicates:
    """Groups documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Words are separated by blanks and lower-cased (A-Z).  A text shorter than ``width`` words is one
    shingle.  Null and blank texts have no shingles and link with nothing.
    Classes are keyed by a 64-bit hash of the whole set.
    """

    width: int = 5
    percent: int = 80
    coordinates: int = 64

    @property
    def similarity(self) -> float:
        return self.percent / 100

    def sketches(self, docs: DataFrame) -> DataFrame:
        width, count = self.width, self.coordinates

        def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher(BLANK_SEPARATED)
            odd = np.random.default_rng(7).integers(1, 2**63, count, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
            for batch in batches:
                words, bounds = hasher(batch.column(1))
                sizes, classes, signatures = [], [], []
                for a, b in zip(bounds, bounds[1:]):
                    s = shingle_set(words[a:b], width)
                    sizes.append(len(s))
                    classes.append(_class_id(s) if len(s) else None)
                    low = [((s[k : k + 4096] * odd) >> np.uint64(32)).min(axis=1) for k in range(0, len(s), 4096)]
                    signatures.append(np.min(low, axis=0).astype(np.uint32).view(np.int32) if low else np.zeros(0, np.int32))
                columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), _lists(signatures, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "cls", "signature"])

        return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sketch, SKETCH)

    def prefix_lists(self, classes: DataFrame) -> DataFrame:
        """``(key, cls, reach)``: each class under its rarest signature values, where another class has them too.

        ``reach`` is how often its signature values occur in all.
        """
        postings = classes.select("cls", F.posexplode("signature").alias("at", "value")).select(
            "cls", (F.col("at").cast("long") * F.lit(2**32) + F.col("value")).alias("key")
        )
        shared = postings.groupBy("key").count().filter("count > 1")
        length = self.coordinates - least_matches(self.similarity, self.coordinates) + 1
        ranked = postings.join(shared, "key").groupBy("cls").agg(
            F.sort_array(F.collect_list(F.struct("count", "key"))).alias("values"), F.sum("count").alias("reach")
        )
        alone = F.lit(self.coordinates) - F.size("values")  # the rarest values are those of this class alone
        prefix = ranked.select("cls", "reach", F.explode(F.slice("values", F.lit(1), F.greatest(F.lit(0), length - alone))).alias("v"))
        return prefix.select("cls", F.col("v.key").alias("key"), "reach")

    def shingles(self, docs: DataFrame, wanted: DataFrame) -> DataFrame:
        """``(cls, shingles)`` of the classes in ``wanted(cls, doc_id)``, from the text of one document each."""
        width = self.width

        def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher(BLANK_SEPARATED)
            for batch in batches:
                words, bounds = hasher(batch.column(1))
                sets = [shingle_set(words[a:b], width) for a, b in zip(bounds, bounds[1:])]
                same = [i for i, (s, c) in enumerate(zip(sets, batch.column(0).to_pylist())) if len(s) and _class_id(s) == c]
                columns = [batch.column(0).take(pa.array(same, pa.int64())), _lists([sets[i].view(np.int64) for i in same], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["cls", "shingles"])

        texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
        found = texts.join(wanted, F.col("id").eqNullSafe(F.col("doc_id"))).select("cls", "text")
        return found.mapInArrow(expand, "cls long, shingles array<long>").dropDuplicates(["cls"])

    def compare(self, pairs: DataFrame, classes: DataFrame, sets: DataFrame, least: float, differences: bool = False) -> DataFrame:
        """Exact similarity of ``pairs(a, b)`` that agree on as many coordinates as similarity ``least`` implies.

        Returns ``a, b, similar`` and the sizes of both sets; with ``differences``, also what ``b``
        lacks of ``a`` (removed) and has besides it (added), with a bitmap of both, for pairs of similarity
        ``least`` or more.
        """
        matches, percent = least_matches(least, self.coordinates), self.percent

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = {k: [] for k in ("row", "similar", "size_a", "size_b", "removed", "added", "bitmap")}
                for i, (x, y) in enumerate(zip(_rows(batch.column(2)), _rows(batch.column(3)))):
                    common = np.intersect1d(x, y, assume_unique=True)
                    union = len(x) + len(y) - len(common)
                    similar = 100 * len(common) >= percent * union
                    if similar or (differences and len(common) >= least * union):
                        parts = [np.setdiff1d(z, common, assume_unique=True) if differences else common[:0] for z in (x, y)]
                        for k, v in zip(out, (i, similar, len(x), len(y), *parts, _bitmap(np.concatenate(parts)))):
                            out[k].append(v)
                rows = pa.array(out["row"], pa.int64())
                columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(out["similar"], pa.bool_())]
                columns += [pa.array(out[k], pa.int64()) for k in ("size_a", "size_b")] + [_lists(out[k], pa.int64()) for k in ("removed", "added", "bitmap")]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "similar", "size_a", "size_b", "removed", "added", "bitmap"])

        sides = [classes.select(F.col("cls").alias(k), F.col("signature").alias(f"s_{k}")) for k in "ab"]
        close = pairs.join(sides[0], "a").join(sides[1], "b").filter(_agreeing() >= matches).select("a", "b")
        full = [sets.select(F.col("cls").alias(k), F.col("shingles").alias(f"x_{k}")) for k in "ab"]
        return close.join(full[0], "a").join(full[1], "b").select("a", "b", "x_a", "x_b").mapInArrow(
            measure, "a long, b long, similar boolean, size_a long, size_b long, removed array<long>, added array<long>, bitmap array<long>"
        )

    def links(self, docs: DataFrame, classes: DataFrame) -> DataFrame:
        """``(a, b)``: enough similar pairs of classes to connect every class with all it is similar to."""
        spark = docs.sparkSession
        lists = write_table(self.prefix_lists(classes), spark, "near_duplicates/lists")
        leaders = lists.groupBy("key").agg(F.max(F.struct("reach", "cls"))["cls"].alias("leader"), F.count("*").alias("n")).filter("n > 1")
        members = lists.join(leaders, "key").select("key", "cls", "leader").checkpoint()
        wanted = members.select("cls").distinct().join(classes.select("cls", "doc_id"), "cls")
        sets = write_table(self.shingles(docs, wanted), spark, "near_duplicates/shingles")

        apart = 1 - self.similarity
        to_leader = members.filter("cls <> leader").select(F.col("leader").alias("a"), F.col("cls").alias("b")).distinct()
        around = write_table(
            self.compare(to_leader, classes, sets, 1 - SETTLED - apart, differences=True), spark, "near_duplicates/around"
        )
        settled = around.filter(F.size("removed") + F.size("added") <= SETTLED * (F.col("size_a") + F.size("added")))
        rest = members.filter("cls <> leader").join(
            settled.select(F.col("a").alias("leader"), F.col("b").alias("cls")), ["leader", "cls"], "left_anti"
        )
        posted = write_table(self._posted_differences(around), spark, "near_duplicates/differences")
        first = write_table(self._nearest_in_circle(posted), spark, "near_duplicates/nearest")
        tied = write_table(
            self.compare(first.select("a", "b").distinct(), classes, sets, self.similarity).filter("similar").select("a", "b"),
            spark, "near_duplicates/tied",
        )
        in_circle = first.join(tied, ["a", "b"]).select("leader", F.col("a").alias("b")).distinct()
        pairs = self._sharing_differences(posted, in_circle).unionByName(self._within_lists(rest, classes)).distinct()
        more = self.compare(pairs, classes, sets, self.similarity)
        return around.unionByName(more).filter("similar").select("a", "b").unionByName(tied)

    def _posted_differences(self, around: DataFrame) -> DataFrame:
        """The members around each leader under the differences from it by which similar ones are found.

        With d as the number of differences from the leader and r = (1 - s) / (1 + s), similar sets have at
        most r (|x| + |y|) differences from each other.  So x and y share at least
        c = (d_x + d_y - r (|x| + |y|)) / 2 differences.  With all differences in one order, rarest first, the
        first one they share is among the first d_x - c + 1 of x and the first d_y - c + 1 of y.  What many
        members have in common, such as a passage that the leader lacks, comes late and is not joined on.
        Pairs of which both are similar to the leader need no link of their own and are left out of account.
        """
        r = (1 - self.similarity) / (1 + self.similarity)
        groups = around.groupBy("a").agg(F.count("*").alias("n"), F.min("similar").alias("all")).filter("n > 1 and not all").select("a")
        members = around.join(groups, "a")
        d = F.size("removed") + F.size("added")
        each = members.select("a", "b", F.explode(F.concat("added", "removed")).alias("shingle"))
        shared = each.groupBy("a", "shingle").count().filter("count > 1")
        ranked = each.join(shared, ["a", "shingle"]).groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("found"))
        sized = members.select("a", "b", "similar", "size_a", "size_b", "bitmap", d.alias("d")).join(ranked, ["a", "b"])
        # the smallest c over all partners; differences that no other member has come first and are not listed
        c = F.floor((F.col("d") - r * F.when(F.col("similar"), F.col("size_b") - F.col("size_a")).otherwise(F.col("size_a") + F.col("size_b"))) / 2 - 1e-6)
        alone = F.col("d") - F.size("found")
        taken = F.greatest(F.lit(0), F.col("d") - F.greatest(F.lit(1), c).cast("int") + 1 - alone)
        posted = sized.select(
            "a", "b", "similar", "size_b", "bitmap", "d", alone.alias("alone"), F.posexplode(F.slice("found", F.lit(1), taken)).alias("at", "v")
        ).select("a", "b", "similar", "bitmap", F.col("v.shingle").alias("shingle"), F.col("size_b").alias("size"), "d", (F.col("at") + F.col("alone")).alias("at"))
        return posted.withColumnRenamed("a", "leader")

    def _met(self, x: DataFrame, y: DataFrame, wanted: Column) -> DataFrame:
        """``(leader, b_x, b_y)``: rows of posted differences that share one and can be similar.

        Each pair must meet early enough in the order of differences, and the bitmaps of both must not
        differ in more than r (|x| + |y|) places.
        """
        r = (1 - self.similarity) / (1 + self.similarity)
        x, y = (side.select("leader", "shingle", *[F.col(c).alias(f"{c}_{k}") for c in side.columns if c not in ("leader", "shingle")])
                for k, side in (("x", x), ("y", y)))
        allowed = r * (F.col("size_x") + F.col("size_y")) + 1e-6
        least = F.greatest(F.lit(1.0), (F.col("d_x") + F.col("d_y") - allowed) / 2)
        early = (F.col("at_x") <= F.col("d_x") - least) & (F.col("at_y") <= F.col("d_y") - least)
        apart = sum(F.bit_count(F.col("bitmap_x")[k].bitwiseXOR(F.col("bitmap_y")[k])) for k in range(BITMAP))
        return x.join(y, ["leader", "shingle"]).filter(wanted & early & (apart <= allowed)).select("leader", "b_x", "b_y")

    def _nearest_in_circle(self, posted: DataFrame) -> DataFrame:
        """``(leader, a, b)``: for members ``a`` not similar to their leader, some ``b`` that are and may be similar to ``a``.

        One such link ties ``a`` to everything in the leader's circle, so each difference offers only
        the member of the circle with the fewest differences.
        """
        nearest = posted.filter("similar").groupBy("leader", "shingle").agg(F.min(F.struct("d", "b", "size", "at", "bitmap")).alias("n"))
        met = self._met(posted.filter("not similar"), nearest.select("leader", "shingle", "n.*"), F.lit(True))
        return met.select("leader", F.col("b_x").alias("a"), F.col("b_y").alias("b")).distinct()

    def _sharing_differences(self, posted: DataFrame, in_circle: DataFrame) -> DataFrame:
        """Pairs ``(a, b)`` that can be similar and of which one is not tied to the leader's circle yet."""
        tied = in_circle.withColumn("found", F.lit(True))
        members = posted.join(tied, ["leader", "b"], "left").withColumn("tied", F.col("similar") | F.col("found").isNotNull()).drop("found")
        met = self._met(members.filter("not tied"), members, F.col("tied_y") | (F.col("b_x") < F.col("b_y")))
        return met.select(F.least("b_x", "b_y").alias("a"), F.greatest("b_x", "b_y").alias("b")).distinct()

    def _within_lists(self, rest: DataFrame, classes: DataFrame) -> DataFrame:
        """Pairs of what is far from its leader, each from the first list that both are in, if their signatures agree enough."""
        keys = rest.groupBy("cls").agg(F.sort_array(F.collect_set("key")).alias("keys"))  # at most one per coordinate
        full = rest.select("key", "cls").join(keys, "cls").join(classes.select("cls", F.col("signature").alias("s")), "cls")
        x, y = (full.select("key", F.col("cls").alias(k), F.col("keys").alias(f"keys_{k}"), F.col("s").alias(f"s_{k}")) for k in "ab")
        first = F.element_at(F.array_intersect("keys_a", "keys_b"), 1) == F.col("key")
        enough = _agreeing() >= least_matches(self.similarity, self.coordinates)
        return x.join(y, "key").filter((F.col("a") < F.col("b")) & first & enough).select("a", "b")

    def __call__(self, docs: DataFrame) -> DataFrame:
        """``doc_id, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text)``.

        ``component_id`` is the smallest doc_id that links lead to, and ``kept`` marks the row that has it.
        Repeated rows each get their own result; a null doc_id is ignored when the smallest one is taken.
        """
        rows, ids = self._groups(docs)
        return rows.select("doc_id", "n_shingles", "cls").join(ids, "cls", "left").select(
            "doc_id", "n_shingles",
            F.when(F.col("cls").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))

    def _groups(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The sketch of each row, and ``(cls, component_id, chosen)``: whether a class has its component's document to keep."""
        spark = docs.sparkSession
        checkpoint_dir(spark)
        rows = write_table(self.sketches(docs), spark, "near_duplicates/sketches")
        classes = write_table(
            rows.filter("cls is not null").groupBy("cls").agg(
                F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
            ),
            spark, "near_duplicates/classes",
        )
        groups = connected_components(self.links(docs, classes))
        labelled = classes.select("cls", "doc_id").join(groups.withColumnRenamed("node", "cls"), "cls", "left")
        labelled = labelled.withColumn("component", F.coalesce("component", "cls"))
        best = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "cls"))
        smallest = labelled.groupBy("component").agg(best.alias("best"))
        return rows, labelled.join(smallest, "component").select(
            "cls", F.col("best.doc_id").alias("component_id"), (F.col("cls") == F.col("best.cls")).alias("chosen")
        )

    def distinct_documents(self, docs: DataFrame) -> DataFrame:
        """``docs`` with one row of each group of near copies; texts without words all stay.

        The row with the smallest doc_id stays; of repeated rows with this id, any one.
        """
        _, ids = self._groups(docs)
        marked = self.with_class(docs)
        single = marked.filter("_cls is null").drop("_cls")
        chosen = marked.join(ids.filter("chosen").select(F.col("cls").alias("_cls"), "component_id"), "_cls")
        first = chosen.filter(F.col("doc_id").cast("long").eqNullSafe(F.col("component_id"))).dropDuplicates(["_cls"])
        return first.select(docs.columns).unionByName(single)

    def with_class(self, docs: DataFrame) -> DataFrame:
        """``docs`` and the hash of each row's shingle set as ``_cls``; null for texts without words."""
        width = self.width

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher(BLANK_SEPARATED)
            for batch in batches:
                words, bounds = hasher(batch.column(batch.schema.names.index("text")))
                classes = [_class_id(shingle_set(words[a:b], width)) if b > a else None for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(classes, pa.int64())], [*batch.schema.names, "_cls"])

        return docs.mapInArrow(mark, docs.select("*", F.lit(None).cast("long").alias("_cls")).schema)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near copies: three-word shingles, similarity of 85 % or more."""
    return NearDuplicates(width=3, percent=85)(spark.read.parquet(f"{sf_dir}/documents.parquet"))
