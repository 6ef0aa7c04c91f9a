"""A trie of conversation prefixes, to see what prefix caching or sharing would save.

A node stands for a sequence of first turns; the conversations that start with
it are its members.  Conversations are cut into blocks of ``BLOCK_TURNS``
turns, and each block gets a digest of everything up to its end.  Conversations
are grouped by block first.  Where all that go on from a block share the next
one, its inner nodes have the same members and need no further look.  Only
where siblings diverge are the distinct blocks, not the conversations, opened
and grouped again turn by turn.

Sums over subtrees need no walk through the tree.  A node's smallest member
stands for it, and a conversation stands for all nodes from some depth on; what
the others store before that depth is what sharing would save.

Turns are ordered by number (null first), then by role and the start of the
text.  Null roles and texts count as empty.  Repeated rows are repeated turns.
Rows without a conversation id form one conversation, with the smallest id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daystar.session import new_run_folder

BLOCK_TURNS = 4

NO_ID = -2**63  # stands for a null id
_ROOT = b""

# Turns of equal number are told apart by so many characters of their text, so
# that whole texts need not travel.
_TIE_CHARS = 200

# Blocks written at once; text of ids that is hashed as one piece.
_ROWS = 20_000
_PIECE = 1_000_000

# A parent with over this share of all nodes as children is looked up apart;
# there are fewer such parents than its inverse.
_BUSY_SHARE = 0.001

_TURN = "struct<node:binary,above:binary,depth:bigint,size:bigint,before:bigint>"
_BLOCK = f"conv_id bigint, block binary, above binary, ends boolean, bytes bigint, turns array<{_TURN}>"


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of conversations whose turns arrive in order.

    A turn's node is the digest of its parent's node and the turn, a block's
    digest is the node of its last turn.  A conversation without turns is one
    block without digest.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("block", pa.binary()), ("above", pa.binary()), ("ends", pa.bool_()),
                        ("bytes", pa.int64()), ("turns", pa.list_(pa.struct([
                            ("node", pa.binary()), ("above", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()),
                            ("before", pa.int64())])))])
    rows: list[dict] = []
    conversation, turns, node, depth, before = None, [], _ROOT, 0, 0

    def close(ends: bool) -> None:
        rows.append({"conv_id": conversation, "block": turns[-1]["node"] if turns else None,
                     "above": turns[0]["above"] if turns else None, "ends": ends, "bytes": before, "turns": turns})

    for batch in batches:
        for conv_id, digest, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "size"))):
            if conv_id != conversation:
                if conversation is not None:
                    close(True)
                conversation, turns, node, depth, before = conv_id, [], _ROOT, 0, 0
            if digest is None:  # names a conversation
                continue
            if len(turns) == BLOCK_TURNS:
                close(False)
                turns = []
            above, node, depth = node, hashlib.blake2b(node + digest, digest_size=16).digest(), depth + 1
            turns.append({"node": node, "above": above, "depth": depth, "size": size, "before": before})
            before += size
        if len(rows) >= _ROWS:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows.clear()
    if conversation is not None:
        close(True)
    yield pa.RecordBatch.from_pylist(rows, schema)


def conversation_blocks(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per block of each conversation, with the nodes of its turns.

    ``conversations`` may name more conversations, without turns, by ``conv_id``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own_id = F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id")
    rows = turns.select(own_id, F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        F.left(text, F.lit(_TIE_CHARS)).alias("start"),
                        F.unhex(F.sha2(F.concat_ws("\n", F.length(role), role, text), 256)).alias("digest"),
                        F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(own_id), allowMissingColumns=True)
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "start", "digest"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "digest", "size").mapInArrow(_chain, _BLOCK)


def _per_node(blocks: DataFrame, *sums: str) -> DataFrame:
    """Nodes of distinct blocks; blocks with siblings are opened and grouped by turn.

    ``blocks`` has ``first`` (its smallest member comes first in it) and the columns to be summed over members.
    """
    opened = blocks.select("alone", "first", *sums, F.explode("turns").alias("turn"))
    alone = opened.where("alone").select("turn.*", "first", *sums)
    shared = opened.where("not alone").groupBy("turn.node").agg(
        F.any_value("turn").alias("turn"), F.min("first").alias("first"), *[F.sum(c).alias(c) for c in sums])
    return alone.unionByName(shared.select("turn.*", "first", *sums))


def _digest_members(ended: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, in order and joined by commas.

    The ids of one node may lie in many partitions: each writes its part as text, and only texts are hashed in a row.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first, ids, length = None, None, [], 0
        pieces: list[tuple] = []
        for batch in batches:
            for end, conv_id in zip(batch.column("end").to_pylist(), batch.column("conv_id").to_pylist()):
                if end != node or length > _PIECE:
                    if ids:
                        pieces.append((node, first, ",".join(ids)))
                    node, first, ids, length = end, conv_id, [], 0
                ids.append("" if conv_id == NO_ID else str(conv_id))
                length += len(ids[-1]) + 1
            yield as_batch(pieces)
            pieces.clear()
        if ids:
            yield as_batch([(node, first, ",".join(ids))])

    def as_batch(pieces: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pieces], kind) for i, kind in enumerate(
            (pa.binary(), pa.int64(), pa.string()))], names=["end", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for end, ids in zip(batch.column("end").to_pylist(), batch.column("ids")):
                if end == node:
                    running.update(b",")
                else:
                    if running:
                        done.append((node, running.hexdigest()))
                    node, running = end, hashlib.sha256()
                running.update(ids.as_py().encode())
            yield finished(done)
        if running:
            yield finished([(node, running.hexdigest())])

    def finished(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                           pa.array([d[1] for d in done], pa.string())], names=["end", "ends_sha256"])

    pieces = ended.repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id").mapInArrow(
        write, "end binary, first bigint, ids string")
    return pieces.repartition("end").sortWithinPartitions("end", "first").select("end", "ids").mapInArrow(
        digest, "end binary, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``; children of a busy parent stay where they are."""
    lookup = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    least = int(nodes.count() * _BUSY_SHARE)
    busy = F.broadcast(lookup.where(F.col("n_children") > least).drop("n_children"))
    others = lookup.where(F.col("n_children").between(1, least)).drop("n_children")
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    below = nodes.where("depth > 0")
    return root.unionByName(below.join(busy, "above"), allowMissingColumns=True).unionByName(
        below.join(busy, "above", "left_anti").join(others, "above"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name conversations without turns.  Returns one row
    per node, the root with depth 0 included:

    * ``conv_id``, the smallest member, ``depth`` and ``parent_conv_id``;
    * ``n_convs``, ``n_children`` and ``n_leaves`` (childless nodes in its subtree);
    * ``saved_bytes``: text that members share from this turn on, less one copy;
    * ``ends_sha256`` of the members that end here: their ids, ascending, joined by commas.

    Without any conversation there are no nodes.
    """
    spark = turns.sparkSession
    folder = new_run_folder(spark, "prefix-trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    blocks = stored(conversation_blocks(turns, conversations), "blocks")
    distinct = blocks.where("block is not null").groupBy("block").agg(
        F.any_value("above").alias("above"), F.any_value("turns").alias("turns"),
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("first"))
    distinct = stored(distinct, "distinct-blocks")
    only = distinct.groupBy("above").agg(F.count(F.lit(1)).alias("n"), F.min("block").alias("block")).where("n = 1")
    distinct = stored(distinct.join(only.select("block", F.lit(True).alias("alone")), "block", "left")
                      .withColumn("alone", F.coalesce("alone", F.lit(False))), "marked-blocks")

    # Where each conversation begins to stand for its nodes, and whether it ends at a leaf.
    nodes = stored(_per_node(distinct).select("node", "above", "before", F.col("first").alias("conv_id")), "owners")
    children = nodes.groupBy(F.col("above").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    owners = nodes.join(children, "node", "left").groupBy("conv_id").agg(
        F.min("before").alias("own_from"), F.max(F.col("n_children").isNull().cast("long")).alias("leaf"))
    ended = blocks.where("ends").select("conv_id", "bytes", F.coalesce("block", F.lit(_ROOT)).alias("end"))
    ended = stored(ended.join(owners, "conv_id", "left").select(
        "conv_id", "end", F.coalesce("own_from", "bytes").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")), "ends")

    sums = [F.sum("shared").alias("shared"), F.sum("leaf").alias("n_leaves"),
            F.min(F.struct("conv_id", F.col("shared"))).alias("first")]
    weighed = blocks.where("block is not null").select("conv_id", "block").join(ended, "conv_id").groupBy("block").agg(*sums)
    below = _per_node(distinct.drop("first").join(weighed, "block"), "n_convs", "shared", "n_leaves")
    root = ended.agg(F.count(F.lit(1)).alias("n_convs"), *sums).where("n_convs > 0").select(
        F.lit(_ROOT).alias("node"), F.lit(None).cast("binary").alias("above"), *[F.lit(0).cast("long").alias(c) for c in (
            "depth", "size", "before")], "first", "n_convs", "shared", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"))
    saved = F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("before")
    whole = below.unionByName(root).join(children, "node", "left").select(
        "node", "above", "depth", F.col("first.conv_id").alias("conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", saved.alias("saved_bytes"))
    named = _with_parents(stored(whole, "nodes"))
    nobody = F.sha2(F.lit(""), 256)
    return named.join(_digest_members(ended), F.col("node") == F.col("end"), "left").select(
        F.nullif("conv_id", F.lit(NO_ID)).alias("conv_id"), "depth", F.nullif("parent_conv_id", F.lit(NO_ID)).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_bytes", F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
