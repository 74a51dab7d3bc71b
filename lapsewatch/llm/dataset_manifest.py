"""A hash tree over a table: one digest for all of it, and for every row a witness that leads there.

Rows are dealt to trees (one for each language, say) and ordered within them.  Aligned blocks of rows
are appended to a tree one by one: completed subtrees stay open until their sibling is complete, and
each leaf's partial witness then gains that sibling.  The blocks' roots are appended to the next tree
in the same way, until one digest is left, so no task ever holds more than one block.

A node is the SHA-256 of its two children's hex digests; the last one of an odd row is hashed alone.
A witness lists the steps from a leaf to the root: ``<digest`` has its sibling on the left, ``>digest``
on the right, and ``-`` has none.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from lapsewatch.operators.ranking import exact_rank
from lapsewatch.session import write_table

#: Leaves of a block: a power of two, so that blocks are whole subtrees.
HEIGHT = 11


def row_digest(*values: Column) -> Column:
    """SHA-256 of values as text: ``-`` for null, else the number of UTF-8 bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class WitnessTree:
    """Takes nodes one by one; ``witnesses`` are as complete as the nodes so far allow."""

    def __init__(self, height: int = 0):
        self.height, self.witnesses = height, []
        self.open: list[tuple[int, str, int]] = []  # complete subtrees: height, root, first leaf

    def append(self, digest: str, height: int | None = None) -> None:
        """A node lower than the others (an incomplete block) is hashed alone until it is as high as they are."""
        first = len(self.witnesses)
        self.witnesses.append([])
        low = self.height if height is None else height
        self._settle(self._raised((low, digest, first), self.height))

    def close(self) -> tuple[str, int]:
        """The root and its height; all witnesses are complete."""
        while len(self.open) > 1:
            self._settle(self._raised(self.open.pop(), self.open[-1][0]))
        return self.open[0][1], self.open[0][0]

    def _raised(self, node: tuple[int, str, int], height: int) -> tuple[int, str, int]:
        low, digest, first = node
        for _ in range(low, height):
            digest = _hash(digest)
            self._extend(first, len(self.witnesses), "-")
        return height, digest, first

    def _settle(self, node: tuple[int, str, int]) -> None:
        while self.open and self.open[-1][0] == node[0]:
            height, right, middle = node
            _, left, first = self.open.pop()
            self._extend(first, middle, ">" + right)
            self._extend(middle, len(self.witnesses), "<" + left)
            node = height + 1, _hash(left + right), first
        self.open.append(node)

    def _extend(self, first: int, end: int, step: str) -> None:
        for witness in self.witnesses[first:end]:
            witness.append(step)


def _climb(nodes: DataFrame, level: int = 0) -> DataFrame:
    """``nodes(_tree, _at, _digest, _height, ...)`` with ``_witness`` and ``_root`` of their trees; ``_at`` counts from 0."""
    spark = nodes.sparkSession
    goal = level * HEIGHT

    def seal(block: pa.Table) -> pa.Table:
        block = block.sort_by("_at")
        digests, heights = block["_digest"].to_pylist(), block["_height"].to_pylist()
        alone = len(digests) == 1 and block["_at"][0].as_py() == 0  # the tree is complete already
        tree = WitnessTree(heights[0] if alone else goal)
        for digest, height in zip(digests, heights):
            tree.append(digest, height)
        root, height = tree.close()
        n = len(digests)
        return (block.append_column("_witness", pa.array(tree.witnesses, pa.list_(pa.string())))
                .append_column("_root", pa.array([root] * n)).append_column("_top", pa.array([height] * n, pa.int32())))

    fields = [StructField("_witness", ArrayType(StringType())), StructField("_root", StringType()), StructField("_top", IntegerType())]
    blocks = nodes.withColumn("_block", F.shiftright("_at", HEIGHT))
    sealed = write_table(blocks.groupBy("_tree", "_block").applyInArrow(seal, StructType([*blocks.schema, *fields])), spark, "manifest_blocks")
    if sealed.filter("_block > 0").isEmpty():
        return sealed.drop("_block", "_top")
    roots = sealed.filter(F.col("_at") == F.shiftleft("_block", HEIGHT)).select(
        "_tree", F.col("_block").alias("_at"), F.col("_root").alias("_digest"), F.col("_top").alias("_height")
    )
    above = _climb(roots, level + 1).select("_tree", F.col("_at").alias("_block"), F.col("_witness").alias("_more"), F.col("_root").alias("_end"))
    whole = sealed.join(above, ["_tree", "_block"])
    return whole.withColumn("_witness", F.concat("_witness", "_more")).withColumn("_root", F.col("_end")).drop("_block", "_top", "_more", "_end")


def witnessed(rows: DataFrame, tree: str, order: str, leaf: str = "leaf") -> DataFrame:
    """All columns of ``rows`` with ``subroot`` (of the row's tree), ``root`` (of all trees) and ``witness``.

    Trees are ordered by their text, null first; rows by ``order`` (null first), equal ones by ``leaf``.
    Repeated rows are leaves of their own.  An empty table gives an empty result.
    """
    spark, kept = rows.sparkSession, [c for c in rows.columns if c not in ("subroot", "root", "witness")]
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = write_table(rows.select(*kept, name.alias("_tree"), F.col(leaf).alias("_digest"), F.lit(0).alias("_height")), spark, "manifest_leaves")
    placed = exact_rank(leaves, [F.col(order), F.col(leaf)], ["_tree"], "_at").withColumn("_at", F.col("_at") - 1)
    rows_up = _climb(placed)
    trees = rows_up.filter("_at = 0").select(F.col("_tree").alias("_name"), F.lit("").alias("_tree"), F.col("_root").alias("_digest"), F.lit(0).alias("_height"))
    ordered = exact_rank(trees, [F.col("_name")], None, "_at").withColumn("_at", F.col("_at") - 1)
    trees_up = _climb(ordered).select(F.col("_name").alias("_tree"), F.col("_witness").alias("_more"), F.col("_root").alias("root"))
    return rows_up.join(trees_up, "_tree").select(*kept, F.col("_root").alias("subroot"), "root", F.concat("_witness", "_more").alias("witness"))


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to; another one than the table's if the row was changed."""
    sibling = lambda step: F.substr(step, F.lit(2))

    def up(node: Column, step: Column) -> Column:
        both = F.when(F.startswith(step, F.lit("<")), F.concat(sibling(step), node)).when(F.startswith(step, F.lit(">")), F.concat(node, sibling(step)))
        return F.sha2(F.coalesce(both, node), 256)

    return F.aggregate(witness, leaf, up)


def siblings_digest(witness: Column) -> Column:
    """SHA-256 of all siblings on the way up, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(F.filter(witness, lambda s: s != "-"), lambda s: F.substr(s, F.lit(2))), ""), 256)


def verified(manifest: DataFrame, claimed: str) -> DataFrame:
    """``manifest`` with ``proof_sha256``, ``folded_root`` (from the digests in column ``claimed``) and ``verified``."""
    root = manifest.withColumn("proof_sha256", siblings_digest(F.col("witness"))).withColumn("folded_root", folded(F.col(claimed), F.col("witness")))
    return root.withColumn("verified", F.col("folded_root") == F.col("root"))
