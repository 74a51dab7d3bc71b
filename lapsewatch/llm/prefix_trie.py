"""The trie of all conversation prefixes, with what sharing each of them would save.

A turn becomes a record of fixed width (a digest of role and text, and its number of words), a
conversation the string of its records.  Equal conversations are counted as one sequence.  The distinct
sequences are dealt to shards in lexical order, so a shard holds neighbouring prefixes, whatever they are,
and popular openings are spread over many shards.  Each shard packs its sequences into a double-array
trie and adds up what lies below every node.  It also gets the last sequence of the shard before it and the
first of the one after: nodes on these two paths exist in several shards and are merged across them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.session import write_table

#: Bytes of a turn's record: 16 of the digest and 4 of the number of words.
WIDTH = 20
NOTHING = sha256(b"").hexdigest()
NODES = "key binary, up binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, spent long, once long, ends string"


class DoubleArrayTrie:
    """``base[s] + i`` is the child of slot ``s`` for turn ``i``, provided that ``check`` of it is ``s``.

    Turns get dense ids in the order in which the trie first uses them, so siblings mostly lie side by side.
    ``order`` has all slots, parents before children.
    """

    def __init__(self, sequences: list[list[bytes]]):
        """``sequences`` are sorted and distinct."""
        self.ids: dict[bytes, int] = {}
        self.base, self.check, self.gaps = [0], [-2], []
        self.order, waiting = [0], [(0, 0, len(sequences), 0)]
        while waiting:
            slot, at, end, depth = waiting.pop()
            if at < end and len(sequences[at]) == depth:
                at += 1
            children = []
            while at < end:
                record, first = sequences[at][depth], at
                while at < end and sequences[at][depth] == record:
                    at += 1
                children.append((self.ids.setdefault(record, len(self.ids)), first, at))
            if children:
                base = self.base[slot] = self._place([i for i, _, _ in children], slot)
                self.order += [base + i for i, _, _ in children]
                waiting += [(base + i, a, b, depth + 1) for i, a, b in children]

    def _place(self, ids: list[int], parent: int) -> int:
        """The base at which all ids fall on free slots: in one of the latest gaps, or else at the end."""
        low, size = min(ids), len(self.check)
        base = size - low
        for _ in range(min(len(self.gaps), 16)):
            gap = self.gaps.pop()
            if self.check[gap] == -1 and all(gap - low + i >= size or self.check[gap - low + i] == -1 for i in ids):
                base = gap - low
                break
        more = base + max(ids) + 1 - size
        if more > 0:
            self.check += [-1] * more
            self.base += [0] * more
        for i in ids:
            self.check[base + i] = parent
        if more > 1:
            self.gaps += [s for s in range(size, size + more) if self.check[s] == -1]
        return base

    def path(self, sequence: list[bytes]) -> list[int]:
        """The slots from the root down; it ends early where the trie has no such child."""
        slots = [0]
        for record in sequence:
            slot = self.base[slots[-1]] + self.ids.get(record, -1 << 60)
            if not 0 <= slot < len(self.check) or self.check[slot] != slots[-1]:
                break
            slots.append(slot)
        return slots


def _records(sequence: bytes) -> list[bytes]:
    return [sequence[k : k + WIDTH] for k in range(0, len(sequence), WIDTH)]


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """Every node of a shard; ``key`` is set where other shards have it too, ``up`` where they have its parent.

    A sequence without members comes from a neighbouring shard: ``side`` is -1 for the one before, 1 for the one after.
    """
    rows = sorted(zip(*(shard[c].to_pylist() for c in ("sequence", "side", "n", "first_id", "ends"))))
    sequences = [_records(r[0]) for r in rows]
    trie = DoubleArrayTrie(sequences)
    size = len(trie.check)
    members, lowest, depth, words = [0] * size, [None] * size, [0] * size, [0] * size
    spent, once, children, leaves = [0] * size, [0] * size, [0] * size, [0] * size
    ends, keys, earlier, inner = {}, {}, set(), set()
    for (whole, side, n, first, digest), sequence in zip(rows, sequences):
        slots = trie.path(sequence)
        if side:
            prefix = sha256()
            for d, slot in enumerate(slots):
                prefix.update(whole[(d - 1) * WIDTH : d * WIDTH] if d else b"")
                keys[slot] = prefix.copy().digest()
            if side < 0:
                earlier.update(slots)
        else:
            members[slots[-1]], lowest[slots[-1]], ends[slots[-1]] = n, first, digest
        for d, slot in enumerate(slots[1:], 1):
            if not depth[slot]:
                depth[slot], words[slot] = d, int.from_bytes(sequence[d - 1][16:], "big")
    for slot in reversed(trie.order):
        if not members[slot]:
            inner.add(trie.check[slot])  # a neighbour's node: here it only shows that its parent has children
            continue
        own = slot not in earlier
        leaves[slot] += slot not in inner
        spent[slot] += members[slot] * words[slot]
        once[slot] += own * words[slot]
        parent = trie.check[slot]
        if parent >= 0:
            inner.add(parent)
            members[parent] += members[slot]
            lowest[parent] = lowest[slot] if lowest[parent] is None else min(lowest[parent], lowest[slot])
            children[parent] += own
            for total in (leaves, spent, once):
                total[parent] += total[slot]
    out = []
    for slot in trie.order:
        if members[slot]:
            parent = trie.check[slot]
            out.append((keys.get(slot), keys.get(parent), depth[slot], lowest[slot], lowest[parent] if parent >= 0 else None, members[slot],
                        children[slot], leaves[slot], spent[slot], once[slot], ends.get(slot)))
    kinds = [pa.binary()] * 2 + [pa.int64()] * 8 + [pa.string()]
    columns = list(zip(*out)) or [[]] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in NODES.split(", ")])


def conversation_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, sequence`` of ``turns(conv_id, turn, role, text)``, ordered by turn (null first), equal turns by content.

    Null roles and texts are empty.  ``conversations(conv_id)`` may name more conversations, which have no turns.
    The turns of one conversation, 20 bytes each, pass through one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), 8, "0")
    records = turns.select("conv_id", F.struct("turn", F.concat(digest, words).alias("record")).alias("said"))
    if conversations is not None:
        records = records.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    said = F.sort_array(F.collect_list("said"))
    return records.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(said, lambda s: s["record"]), "")).alias("sequence"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of each key as text, one piece for each run of a key in a batch."""
    for batch in batches:
        keys, ids = batch["key"].to_pylist(), batch["conv_id"].to_pylist()
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)] if keys else [0]
        runs = list(zip(cuts, cuts[1:]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([keys[a] for a, _ in runs], pa.binary()), pa.array([ids[a] for a, _ in runs], pa.int64()),
             pa.array([b - a for a, b in runs], pa.int64()), pa.array([",".join(map(str, ids[a:b])) for a, b in runs], pa.string())],
            ["key", "first_id", "n", "ids"],
        )


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each key; its pieces arrive in order and are hashed as they come."""
    names, key, first, n, digest = ["first_id", "n", "ends"], None, None, 0, sha256()
    for batch in batches:
        done = []
        for k, low, count, ids in zip(*(batch[c].to_pylist() for c in ("key", "first_id", "n", "ids"))):
            if k != key:
                if n:
                    done.append((first, n, digest.hexdigest()))
                key, first, n, digest = k, low, 0, sha256()
            digest.update((("," if n else "") + ids).encode())
            n += count
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))], names)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([n]), pa.array([digest.hexdigest()])], names)


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """``sequence, n, first_id, ends`` for each distinct sequence of ``(conv_id, sequence)``.

    ``ends`` is the SHA-256 of its conversations' ids in ascending order, joined by commas.  The ids of a sequence
    that very many conversations share are joined in many tasks; only the hashing of the joined text is one stream.
    """
    keyed = sequences.select("conv_id", F.unhex(F.sha2("sequence", 256)).alias("key"))
    pieces = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(
        _joined_ids, "key binary, first_id long, n long, ids string")
    groups = pieces.repartition("key").sortWithinPartitions("key", "first_id").mapInArrow(_hashed_ids, "first_id long, n long, ends string")
    return groups.join(sequences.withColumnRenamed("conv_id", "first_id"), "first_id")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_size: int = 20_000) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included; an empty table has none.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so, ``parent_conv_id`` that of the node
    above.  ``n_children`` counts the nodes right below; ``n_leaves`` those below (or this one) without children.
    ``saved_tokens`` is the number of words that need no second reading if all shared turns from here on are read once.
    ``ends_sha256`` digests the ids of the conversations that end here.  Rows without a conv_id are left out.
    ``shard_size`` is the number of distinct conversations that a task packs at once.
    """
    spark = turns.sparkSession
    sequences = write_table(conversation_sequences(turns, conversations).filter("conv_id is not null"), spark, "trie_sequences")
    distinct = write_table(distinct_sequences(sequences), spark, "trie_distinct")
    shards = -(-distinct.count() // shard_size) or 1
    dealt = write_table(distinct.repartitionByRange(shards, "sequence").withColumn("shard", F.spark_partition_id()), spark, "trie_shards")
    edges, row = dealt.groupBy("shard").agg(F.min("sequence").alias("low"), F.max("sequence").alias("high")), Window.orderBy("shard")
    beside = edges.select("shard", F.lag("high").over(row).alias("before"), F.lead("low").over(row).alias("after"))
    beside = beside.select("shard", F.explode(F.create_map(F.lit(-1), "before", F.lit(1), "after")).alias("side", "sequence")).filter("sequence is not null")
    rows = dealt.withColumn("side", F.lit(0)).unionByName(beside.withColumns({"n": F.lit(0).cast("long"), "first_id": F.lit(0).cast("long"), "ends": F.lit("")}))
    nodes = write_table(rows.groupBy("shard").applyInArrow(_shard_nodes, NODES), spark, "trie_nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "spent", "once")]
    upper = write_table(nodes.filter("key is not null").groupBy("key").agg(
        F.max("up").alias("up"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums, F.max("ends").alias("ends")), spark, "trie_upper")
    parents = upper.select(F.col("key").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    lower = nodes.filter("key is null").drop("key")
    whole = lower.filter("up is null").unionByName(
        lower.filter("up is not null").drop("parent_conv_id").join(parents, "up")).unionByName(upper.drop("key").join(parents, "up", "left"))
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("spent") - F.col("once")).alias("saved_tokens"),
                        F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256"))
