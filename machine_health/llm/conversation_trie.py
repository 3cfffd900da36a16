"""A prefix trie of conversations: which openings are shared, and what sharing them saves.

A node is a distinct sequence of first turns.  The trie is built as a burst trie:
conversations lie in containers by their next turns, and a container that holds
too many turns bursts into a trie head, with a container for each next turn.

Every turn carries a fingerprint of all turns up to it, so one count of the
fingerprints tells at once which containers burst, however deep.  What follows the
heads fits in memory: tasks hold many containers each, sort their conversations
and sweep over them, with the nodes of the current one on a stack.  Heads are
shared by too many conversations for that.  Their figures are sums over
conversations, where each node counts for the smallest conversation in it, and
the ids that end at a head are hashed in order as they stream past.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from machine_health.workspace import new_run_folder

#: Turns, counted in each conversation, that a container holds before it bursts.
CONTAINER_TURNS = 20_000
#: Nodes returned at once.
BATCH_NODES = 10_000

NODE_COLUMNS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_NODE_TYPES = [pa.int64()] * 7 + [pa.string(), pa.bool_()]
_SWEPT = f"{NODE_COLUMNS}, top boolean"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _ends_digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


class _Node:
    """An open node: what its closed children and the conversations that end at it add up to."""

    def __init__(self, depth: int, chars: int):
        self.depth, self.chars = depth, chars
        self.convs = self.leaves = self.saved = 0
        self.smallest: int | None = None
        self.ends: list[int] = []
        self.children: list[tuple] = []

    def add(self, convs: int, leaves: int, saved: int, smallest: int) -> None:
        self.convs, self.leaves, self.saved = self.convs + convs, self.leaves + leaves, self.saved + saved
        self.smallest = smallest if self.smallest is None else min(self.smallest, smallest)


def sweep(suffixes: list[tuple[list, int, list[int]]], depth: int, parent: int) -> Iterator[tuple]:
    """Nodes of a container, whose conversations share the first turn that it holds.

    A suffix has the fingerprints of its turns, the conversation, and the
    characters of the turns.  ``depth`` is that of the first turn and ``parent``
    the conversation that names the head above.
    """
    stack: list[_Node] = []

    def close(down_to: int) -> Iterator[tuple]:
        while len(stack) > down_to:
            node = stack.pop()
            for conv in node.ends:
                node.add(1, 0, 0, conv)
            if not node.children:
                node.leaves = 1
            node.saved += (node.convs - 1) * node.chars
            for child in node.children:
                yield (*child[:2], node.smallest, *child[2:], False)
            own = (node.smallest, node.depth, node.convs, len(node.children), node.leaves, node.saved, _ends_digest(node.ends))
            if stack:
                stack[-1].add(node.convs, node.leaves, node.saved, node.smallest)
                stack[-1].children.append(own)
            else:
                yield (*own[:2], parent, *own[2:], True)

    before: list = []
    for turns, conv, chars in sorted(suffixes):
        shared = 0
        while shared < min(len(turns), len(before)) and turns[shared] == before[shared]:
            shared += 1
        yield from close(shared)
        stack += [_Node(depth + k, chars[k]) for k in range(shared, len(turns))]
        stack[-1].ends.append(conv)
        before = turns
    yield from close(0)


def _sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all containers of a task; rows come by container, conversation and depth."""

    def containers() -> Iterator[tuple]:
        current, suffixes, top = None, [], ()
        for batch in batches:
            for container, parent, conv, depth, turn, chars in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if container != current:
                    if suffixes:
                        yield suffixes, *top
                    current, suffixes, top = container, [], (depth, parent)
                if not suffixes or suffixes[-1][1] != conv:
                    suffixes.append(([], conv, []))
                suffixes[-1][0].append(turn)
                suffixes[-1][2].append(chars)
        if suffixes:
            yield suffixes, *top

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(_NODE_TYPES)
        names = [x.split()[0] for x in _SWEPT.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _NODE_TYPES, strict=True)], names)

    rows: list[tuple] = []
    for container in containers():
        rows += sweep(*container)
        if len(rows) >= BATCH_NODES:
            yield batch_of(rows)
            rows = []
    yield batch_of(rows)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of the conversations of each node; rows come by node and id."""
    current, digest = None, None

    def batch_of() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"node": current, "ends_sha256": digest.hexdigest()}])

    for batch in batches:
        for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if node != current:
                if digest:
                    yield batch_of()
                current, digest = node, hashlib.sha256(str(conv).encode())
            else:
                digest.update(f",{conv}".encode())
    if digest:
        yield batch_of()


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each turn and, at depth 0, each conversation, with a 128-bit fingerprint of the turns up to it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    spoken = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.lit(1).alias("spoken"), F.col("turn").cast("long"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.length(text).cast("long").alias("chars"),
    )
    ids = spoken.select("conv_id").union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null")).distinct()
    nothing = F.lit(0).cast("long")
    opening = ids.select("conv_id", F.lit(0).alias("spoken"), *[nothing.alias(c) for c in ("turn", "a", "b", "chars")])
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("spoken", F.asc_nulls_first("turn"), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = opening.union(spoken).select(
        "*", (F.row_number().over(order) - 1).cast("long").alias("depth"), (F.count(F.lit(1)).over(whole) - 1).alias("turns")
    )

    def fingerprint(part: str):
        # A sequence is the set of its turns with their places, so their hashes may be mixed in any order.
        own = F.when(F.col("spoken") == 1, F.xxhash64("depth", part)).otherwise(nothing)
        return F.bit_xor(own).over(so_far)

    return placed.select("conv_id", "depth", "turns", "chars", F.struct(fingerprint("a").alias("a"), fingerprint("b").alias("b")).alias("node"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """The nodes of the prefix trie of conversations, with the columns of ``NODE_COLUMNS``.

    ``turns`` has ``conv_id, turn, role, text``; turns go by ``turn``, null
    first, and equal ones by a hash of their content.  A null role or text counts
    as empty, and repeated rows as further turns.  ``conversations`` may name more
    ids, of conversations without turns: those end at the root.  Rows without
    ``conv_id`` are left out, and without any conversation there are no nodes.

    A node is named by the smallest conversation that starts with it, and by its
    depth; the root has depth 0 and no parent.  ``n_convs`` are the conversations
    that start with it, ``n_leaves`` the childless nodes from it down, and
    ``saved_tokens`` the characters that need no second reading when each node
    from it down is read once.  ``ends_sha256`` digests the ids, ascending and
    joined by commas, of the conversations that end at it.

    Fingerprints are intermediate results in the shared checkpoint folder.
    """
    spark = turns.sparkSession
    folder = new_run_folder(spark, "conversation-trie")
    _paths(turns, turns.select("conv_id") if conversations is None else conversations).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")

    held = F.sum(F.col("turns") - F.col("depth") + 1)
    counts = paths.groupBy("node").agg(
        F.min("conv_id").alias("smallest"), F.count(F.lit(1)).alias("n_convs"),
        F.count_if(F.col("turns") == F.col("depth")).alias("n_ends"), held.alias("held"), F.max("depth").alias("at"),
    )
    counts.where((F.col("held") > container_turns) | (F.col("at") == 0)).drop("held", "at").write.parquet(f"{folder}/heads")
    heads = spark.read.parquet(f"{folder}/heads")

    # Below the heads.  The first turn that is no head names the container of all that follow it.
    down = Window.partitionBy("conv_id").orderBy("depth")
    marked = paths.join(heads.select("node", "smallest"), "node", "left").withColumn("parent", F.lag("smallest").over(down))
    first = F.first(F.when(F.col("smallest").isNull(), F.struct("node", "parent")), ignorenulls=True).over(down)
    suffixes = marked.withColumn("container", first).where(F.col("smallest").isNull()).select(
        F.col("container.node").alias("container"), F.col("container.parent").alias("parent"), "conv_id", "depth", "node", "chars"
    )

    def text_of(node: str):
        return F.concat(F.hex(F.col(node)["a"]), F.lit("."), F.hex(F.col(node)["b"]))

    in_order = suffixes.withColumn("container", text_of("container")).withColumn("node", text_of("node"))
    in_order = in_order.repartition("container").sortWithinPartitions("container", "conv_id", "depth")
    in_order.mapInArrow(_sweep_containers, _SWEPT).write.parquet(f"{folder}/swept")
    swept = spark.read.parquet(f"{folder}/swept")

    # The heads themselves.  Seen from a conversation, the nodes below a head are those further along its own turns.
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    tops = swept.where("top").select("conv_id", F.col("n_leaves").alias("top_leaves"), F.col("saved_tokens").alias("top_saved"))
    members = paths.join(heads, "node")
    named = F.col("conv_id") == F.col("smallest")
    own_leaf = (named & (F.col("n_ends") == F.col("n_convs"))).cast("long")
    own_saved = F.when(named, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)
    last = F.row_number().over(up) == 1
    along = members.join(tops, "conv_id", "left").select(
        "node", "smallest", "depth", "n_convs", F.lead("smallest").over(up).alias("parent"),
        F.when(last, F.col("top_leaves").isNotNull()).otherwise(F.lag(named).over(up)).cast("long").alias("children"),
        (own_leaf + F.when(last, F.coalesce("top_leaves", F.lit(0))).otherwise(0)).alias("leaves"),
        (own_saved + F.when(last, F.coalesce("top_saved", F.lit(0))).otherwise(0)).alias("saved"),
        "conv_id",
    )
    along = along.withColumn("leaves", F.sum("leaves").over(up)).withColumn("saved", F.sum("saved").over(up))
    ends = members.where("turns = depth").select(text_of("node").alias("node"), "conv_id")
    ends = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_digest_ends, "node string, ends_sha256 string")
    top_nodes = along.groupBy("node").agg(
        F.max("smallest").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"), F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    ).withColumn("node", text_of("node")).join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS)))
    return top_nodes.drop("node").unionByName(swept.drop("top"))
