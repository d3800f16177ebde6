"""Prefix trie of conversations, to train shared openings once: nodes come from bitmaps of conversations by turn."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.tables import written

SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 1 << 18
NO_TURNS = b""
ROOT = bytes(16)
PIECES = "node binary, parent binary, depth long, conv_id long, n_convs long, n_bytes long, ends string"


def turn_digest(role: Column, text: Column) -> Column:
    """16 bytes that stand for a turn's role and text."""
    return F.unhex(F.md5(F.concat_ws(":", F.char_length(role), role, text)))


def _below(prefix: bytes, turn: bytes) -> bytes:
    return hashlib.md5(prefix + turn).digest()


def chain_nodes(conversation: int, turns: list[tuple[bytes, int]], prefix: bytes, depth: int) -> Iterator[tuple]:
    """Nodes below ``prefix`` for the next turns of one long conversation."""
    for turn, size in turns:
        prefix, parent, depth = _below(prefix, turn), prefix, depth + 1
        yield prefix, parent, depth, conversation, 1, size, None


def shard_nodes(shard: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """Nodes of the trie over one shard of (id, turns), by rising id; ``ends`` lists the ids of conversations that end there.

    Every position has an index from turn to the bitmap of conversations that hold it
    there. A node is the bitmap of its members; its children are its intersections
    with the postings of the turns that its members have next, depth first.
    """
    postings: defaultdict[int, defaultdict[bytes, int]] = defaultdict(lambda: defaultdict(int))
    ended: defaultdict[int, int] = defaultdict(int)
    for place, (_, turns) in enumerate(shard):
        for position, (turn, _) in enumerate(turns):
            postings[position][turn] |= 1 << place
        ended[len(turns)] |= 1 << place
    open_nodes = [((1 << len(shard)) - 1, ROOT, None, 0, 0)] if shard else []
    while open_nodes:
        members, node, parent, depth, size = open_nodes.pop()
        first = (members & -members).bit_length() - 1
        done = members & ended[depth]
        ends = [str(shard[place][0]) for place in range(first, done.bit_length()) if done >> place & 1] if done else None
        yield node, parent, depth, shard[first][0], members.bit_count(), size, ends and ",".join(ends)
        left = members & ~done
        while left:
            turn, size = shard[(left & -left).bit_length() - 1][1][depth]
            child = members & postings[depth][turn]
            left &= ~child
            open_nodes.append((child, _below(node, turn), node, depth + 1, size))


def _pieces(rows: Iterator[tuple[int, bytes | None, int]]) -> Iterator[tuple]:
    """Nodes of all shards of a partition whose rows are sorted by conversation and turn.

    A conversation too long for a shard becomes a chain that is never held whole.
    """
    shard, turns, last, held, prefix, depth = [], [], None, 0, ROOT, 0

    def close() -> Iterator[tuple]:
        """The conversation read last is complete."""
        nonlocal prefix, depth
        if depth:
            *chain, end = chain_nodes(last, turns, prefix, depth)
            yield from chain
            yield *end[:-1], str(last)
            yield ROOT, None, 0, last, 1, 0, None
        elif last is not None:
            shard.append((last, turns))
        prefix, depth = ROOT, 0

    for conversation, turn, size in rows:
        if conversation != last:
            yield from close()
            last, turns = conversation, []
            if len(shard) >= SHARD_CONVERSATIONS or held >= SHARD_TURNS:
                yield from shard_nodes(shard)
                shard, held = [], 0
        if len(turns) > SHARD_TURNS:  # at least one turn stays for the end
            *nodes, = chain_nodes(last, turns, prefix, depth)
            yield from nodes
            prefix, depth, turns = nodes[-1][0], nodes[-1][2], []
        if turn is not None:
            turns.append((turn, size))
            held += 1
    yield from close()
    yield from shard_nodes(shard)


def _in_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)


def shard_tries(turns: DataFrame) -> DataFrame:
    """One row for each node of each shard's trie, from rows (conv_id, turn, digest, n_bytes).

    Shards are runs of conversations by id, so the lists of a node's ends follow each
    other when sorted by their shards' first ids.
    """
    names = [part.split()[0] for part in PIECES.split(", ")]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 4, pa.string()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (row for b in batches for row in zip(b["conv_id"].to_pylist(), b["digest"].to_pylist(), b["n_bytes"].to_pylist(), strict=True))
        yield from _in_batches(_pieces(read), names, types)

    ordered = turns.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    return ordered.select("conv_id", "digest", "n_bytes").mapInArrow(rows, PIECES)


def hash_ends(pieces: DataFrame) -> DataFrame:
    """(ended, ends_sha256): SHA-256 of each node's comma-joined ends, read as a stream."""

    def hashed(rows: Iterator[tuple[bytes, str]]) -> Iterator[tuple[bytes, str]]:
        node, digest = None, None
        for at, ends in rows:
            if at != node:
                if digest:
                    yield node, digest.hexdigest()
                node, digest = at, hashlib.sha256(ends.encode())
            else:
                digest.update(f",{ends}".encode())
        if digest:
            yield node, digest.hexdigest()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (row for b in batches for row in zip(b["node"].to_pylist(), b["ends"].to_pylist(), strict=True))
        yield from _in_batches(hashed(read), ["ended", "ends_sha256"], [pa.binary(), pa.string()])

    ends = pieces.where("ends IS NOT NULL").select("node", "conv_id", "ends")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").select("node", "ends").mapInArrow(rows, "ended binary, ends_sha256 string")


def subtree_sums(nodes: DataFrame, depth: int) -> DataFrame:
    """Add to ``n_leaves`` and ``saved_tokens`` of (node, parent, ...) those of all nodes below.

    In every round a node takes in what the nodes ``2**round`` levels below have
    gathered, so the rounds grow with the logarithm of the depth.
    """
    state = nodes.withColumnRenamed("parent", "up")
    for _ in range(depth.bit_length()):
        below = state.where("up IS NOT NULL").groupBy(F.col("up").alias("top")).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        above = state.where("up IS NOT NULL").select(F.col("node").alias("via"), F.col("up").alias("next"))
        state = state.join(below, F.col("node") == F.col("top"), "left").join(above, F.col("up") == F.col("via"), "left").select(
            "node", F.col("next").alias("up"), (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"))
        state = written(state, "subtree-sums")
    return state.drop("up")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of ``turns`` (conv_id, turn, role, text), the empty one included.

    A conversation's turns are ordered by ``turn``, NULL first, ties by a hash of their
    content; repeated rows are turns of their own. A NULL role or text reads as empty.
    ``conversations`` may name further ids, which have no turns. Rows without conv_id are
    left out; without any conversation there are no nodes.

    conv_id is the node's smallest member and parent_conv_id its parent's. n_convs
    counts members, n_children the different next turns, n_leaves the childless nodes
    of its subtree. saved_tokens is what training shared turns once saves below and at
    the node, in UTF-8 bytes. ends_sha256 identifies the conversations that end there.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), turn_digest(role, text).alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    pieces = written(shard_tries(rows.where("conv_id IS NOT NULL")), "shard-tries")
    nodes = written(pieces.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.min("n_bytes").alias("n_bytes")), "trie-nodes")

    # Below a node with one member lies a single chain, so only shared nodes need sums over their subtrees.
    shared = nodes.where("n_convs > 1")
    tops = shared.select(F.col("node").alias("top"), F.col("conv_id").alias("top_conv_id"))
    nodes = nodes.join(tops, F.col("parent") == F.col("top"), "left")
    children = nodes.where("top IS NOT NULL").groupBy("top").agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    children = written(children, "trie-children").withColumnRenamed("top", "above")
    starts = shared.join(children, F.col("node") == F.col("above"), "left").select(
        "node", "parent", F.coalesce("single", F.lit(1)).alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"))
    sums = subtree_sums(written(starts, "subtree-starts"), shared.agg(F.max("depth")).first()[0] or 0)
    sums = sums.join(children, F.col("node") == F.col("above"), "left").withColumnRenamed("node", "summed").drop("above", "single")

    joined = nodes.join(sums, F.col("node") == F.col("summed"), "left").join(hash_ends(pieces), F.col("node") == F.col("ended"), "left")
    alone = F.col("n_convs") == 1
    return joined.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("top_conv_id", "conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(alone, F.col("ended").isNull().cast("long")).otherwise(F.coalesce("n_children", F.lit(0))).alias("n_children"),
        F.when(alone, 1).otherwise(F.col("n_leaves")).alias("n_leaves"), F.when(alone, 0).otherwise(F.col("saved_tokens")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(NO_TURNS).hexdigest())).alias("ends_sha256"))
