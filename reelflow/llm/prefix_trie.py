"""Prefix trie of conversations, measured by an Euler tour.

Conversations that begin with the same turns share those turns' nodes.  The
trie is walked once around: every node has an arc that enters it and an arc
that leaves it, and each arc knows the next.  Ranking this list gives, at every
arc, the sums over all arcs from there on; a node's subtree is what lies
between its two arcs, so its totals are differences of two such sums.

The list is ranked in two levels.  Arcs first jump over each other to the next
of some randomly chosen arcs, a few tens of arcs away; then the chosen arcs
jump to the end.  No step needs a node's children or the list in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from reelflow.llm.tables import text_of, written
from reelflow.operators.partitioning import sequence_within

TURNS_AT_ONCE = 1000
CHOSEN_ONE_IN = 32
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "p", "q"]  # a node is known by its depth and two hashes of the turns that lead to it


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, the node it ends at, that node's parent (up_p, up_q), and the turn's words.

    The hashes of a prefix are exclusive-or sums over its turns, each hashed
    with its place, so a long conversation is added up in pieces.
    """
    rows = sequence_within(turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text_of("role").alias("role"),
                                        text_of().alias("text")).where("conv_id IS NOT NULL"),
                           "conv_id", ["turn", "role", "text"], few_groups=False)
    rows = rows.select("conv_id", (F.col("seq") + 1).alias("depth"), F.floor(F.col("seq") / TURNS_AT_ONCE).alias("piece"),
                       F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
                       F.xxhash64("seq", "role", "text").alias("h"), F.xxhash64("text", F.lit("|"), "role", "seq").alias("i"))
    rows = written(rows, "turn-hashes")
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("conv_id", "piece").agg(F.bit_xor("h").alias("h"), F.bit_xor("i").alias("i")).select(
        "conv_id", "piece", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}0") for c in "hi"))
    so_far = Window.partitionBy("conv_id", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.join(pieces, ["conv_id", "piece"])
    p, q = (F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"{c}0")) for c in "hi")
    return rows.select("conv_id", "depth", p.alias("p"), q.alias("q"), "words", "h", "i").select(
        "conv_id", *NODE, F.col("p").bitwiseXOR(F.col("h")).alias("up_p"), F.col("q").bitwiseXOR(F.col("i")).alias("up_q"), "words")


def suffix_sums(arcs: DataFrame, values: list[str]) -> DataFrame:
    """For a linked list of rows (arc, next, values): each arc's sums of the values from itself to the end.

    ``next`` is null at the end.  Half of what is still open is settled per
    jump, and each jump is written, so lost executors repeat one jump at most.
    """
    def jumped(table: DataFrame) -> DataFrame:
        while not table.where("NOT settled").isEmpty():
            over = table.select(F.col("arc").alias("next"), F.col("next").alias("after"), F.col("settled").alias("after_settled"),
                                *(F.col(v).alias(f"{v}_after") for v in values))
            moved = table.where("NOT settled").join(over, "next").select(
                "arc", F.col("after").alias("next"), F.col("after_settled").alias("settled"), "chosen",
                *((F.col(v) + F.col(f"{v}_after")).alias(v) for v in values))
            table = written(table.where("settled").unionByName(moved), "arc-jumps")
        return table

    def chosen(arc: str) -> Column:
        return F.pmod(F.xxhash64(arc), F.lit(CHOSEN_ONE_IN)) == 0

    near = jumped(written(arcs.select("arc", "next", *values, chosen("arc").alias("chosen"),
                                      (F.col("next").isNull() | chosen("next")).alias("settled")), "arcs"))
    ends = jumped(written(near.where("chosen").withColumn("settled", F.col("next").isNull()), "chosen-arcs"))
    rest = ends.select(F.col("arc").alias("next"), *(F.col(v).alias(f"{v}_after") for v in values))
    return near.join(rest, "next", "left").select(
        "arc", *((F.col(v) + F.coalesce(f"{v}_after", F.lit(0))).alias(v) for v in values))


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's comma-joined ids in ascending order; the ids pass as a stream."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: dict[int, tuple[int, list[str]]] = {}
            for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                pieces.setdefault(node, (conv, []))[1].append(str(conv))
            yield pa.RecordBatch.from_arrays([pa.array(pieces.keys(), pa.int64()), pa.array([c for c, _ in pieces.values()], pa.int64()),
                                              pa.array([",".join(ids) for _, ids in pieces.values()], pa.string())], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            nodes, found = [], []
            for n, ids in zip(batch.column(0).to_pylist(), batch.column(2)):
                if n != node:
                    if state:
                        nodes.append(node)
                        found.append(state.hexdigest())
                    node, state = n, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(found, pa.string())], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        join, "node long, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0) down.

    ``turns`` has conv_id, turn, role and text; turns are ordered by ``turn``
    (null first), then role and text, and null roles and texts count as empty.
    Conversations without turns take part if ``conversations`` lists their
    conv_id.  Rows without conv_id are left out; repeated rows are turns of
    their own.  Without conversations there are no nodes.

    Returns conv_id (the smallest that begins like this), depth, parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes from here down), saved_tokens
    (words that a cache of shared beginnings saves from here down) and
    ends_sha256 (over the ids of the conversations that end here).
    """
    rows = written(_prefixes(turns), "turn-prefixes")
    everyone = rows.select("conv_id") if conversations is None else rows.select("conv_id").unionByName(
        conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL"))
    none = F.lit(0).cast("long")
    starts = everyone.distinct().select("conv_id", *(none.alias(c) for c in (*NODE, "up_p", "up_q", "words")))
    members = written(rows.unionByName(starts), "trie-members")

    nodes = members.groupBy(*NODE, "up_p", "up_q").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"))
    nodes = written(nodes.withColumn("node", F.monotonically_increasing_id()), "trie-nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("p").alias("up_p"), F.col("q").alias("up_q"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = written(nodes.join(parents, ["depth", "up_p", "up_q"], "left"), "trie-parents")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))

    placed = written(sequence_within(nodes.where("parent IS NOT NULL").select("parent", "conv_id", "node"), "parent", ["conv_id"],
                                     few_groups=False), "trie-siblings")
    first = placed.where("seq = 0").select(F.col("parent").alias("node"), F.col("node").alias("child"))
    following = placed.select("parent", (F.col("seq") - 1).alias("seq"), F.col("node").alias("sibling"))
    siblings = placed.join(following, ["parent", "seq"], "left").select("node", "sibling")
    nodes = written(nodes.join(children, "node", "left").join(first, "node", "left").join(siblings, "node", "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0))), "trie-links")

    def arc(node: str, leaves: bool) -> Column:
        return F.col(node) * 2 + int(leaves)

    entering = nodes.select(arc("node", False).alias("arc"), F.coalesce(arc("child", False), arc("node", True)).alias("next"),
                            F.when(F.col("child").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
                            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    leaving = nodes.select(arc("node", True).alias("arc"), F.coalesce(arc("sibling", False), arc("parent", True)).alias("next"),
                           none.alias("n_leaves"), none.alias("saved_tokens"))
    sums = suffix_sums(entering.unionByName(leaving), ["n_leaves", "saved_tokens"])
    sign = 1 - 2 * F.pmod("arc", F.lit(2))
    within = sums.groupBy(F.floor(F.col("arc") / 2).alias("node")).agg(
        *(F.sum(F.col(v) * sign).alias(v) for v in ("n_leaves", "saved_tokens")))

    last = members.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    ended = _hashed_ids(written(last.join(nodes.select(*NODE, "node"), NODE).select("node", "conv_id"), "conversation-ends"))
    return nodes.join(within, "node").join(ended, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
