"""Prefix trie of conversations: which first turns they share, and what sharing them saves.

Conversations are dealt into shards by ranges of their id. A shard holds vertical bitmaps: for
each position and turn, the set of its conversations that have this turn there. The trie is
walked depth first: a node's set, intersected with the posting of a next turn, is a child.
Shards agree on a node by the hash of its path, so what they found is added up by path; a
prefix that a third of all conversations share is one row for each shard.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnrank.llm.store import stored

#: Most conversations in a shard, which is also the length of its bitmaps.
SHARD_CONVERSATIONS = 4096
#: A shard also ends behind the conversation that reaches so many turns.
SHARD_TURNS = 1_000_000

_NODES = "shard long, node long, parent long, path binary, depth long, chars long, conv_id long, n_convs long, n_children long, ends array<long>"
_COUNTED = "path binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


class Trie(NamedTuple):
    """``nodes``: one row per distinct prefix, keyed by ``path``. ``ends``: the ids of the
    conversations that end at a node, as ascending lists ``conv_ids`` of one ``shard`` each."""

    nodes: DataFrame
    ends: DataFrame


def _members(bits: int) -> Iterator[int]:
    while bits:
        lowest = bits & -bits
        yield lowest.bit_length() - 1
        bits ^= lowest


def shard_nodes(conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """The trie of one shard in depth-first order, as rows of ``_NODES``.

    ``conversations`` are ascending ids, each with the hash and length of all its turns.
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    longer: dict[int, int] = defaultdict(int)
    for k, (_, turns) in enumerate(conversations):
        for position, (turn, _) in enumerate(turns):
            postings[position, turn] |= 1 << k
            longer[position] |= 1 << k
    shard, node = conversations[0][0], 0
    waiting = [((1 << len(conversations)) - 1, 0, -1, b"", 0)]
    while waiting:
        members, depth, parent, path, chars = waiting.pop()
        going_on = members & longer[depth]
        ends, n_children = members ^ going_on, 0
        while going_on:
            turn, length = conversations[(going_on & -going_on).bit_length() - 1][1][depth]
            child = going_on & postings[depth, turn]
            going_on ^= child
            waiting.append((child, depth + 1, node, hashlib.blake2b(path + turn, digest_size=16).digest(), length))
            n_children += 1
        first = conversations[(members & -members).bit_length() - 1][0]
        yield shard, node, parent, path, depth, chars, first, members.bit_count(), n_children, [conversations[k][0] for k in _members(ends)]
        node += 1


def _batches(rows: Iterator[tuple], schema: pa.Schema, limit: int = 20_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= limit:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split(" ") for x in schema.split(", "))])


def _walk_shards(most: int):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        held: list[tuple[int, list[tuple[bytes, int]]]] = []
        n_turns = 0
        for batch in batches:
            for conv_id, turn, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not held or held[-1][0] != conv_id:
                    if len(held) >= most or n_turns >= SHARD_TURNS:
                        yield held
                        held, n_turns = [], 0
                    held.append((conv_id, []))
                if turn is not None:
                    held[-1][1].append((turn, chars))
                    n_turns += 1
        if held:
            yield held

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((row for shard in shards(batches) for row in shard_nodes(shard)), _arrow(_NODES))

    return walk


def _count_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the subtrees of each shard; a node that several shards hold counts in its first one."""

    def counted(shard: pa.Table) -> pa.RecordBatch:
        x = {name: shard.column(name).to_numpy() for name in ("parent", "depth", "chars", "conv_id", "n_convs", "least", "is_leaf")}
        own = x["conv_id"] == x["least"]
        leaves, saved, children = (own & x["is_leaf"]).astype(np.int64), (x["n_convs"] - own) * x["chars"], np.zeros(len(own), np.int64)
        np.add.at(children, x["parent"][1:], own[1:])
        by_depth = np.argsort(-x["depth"], kind="stable")
        for level in np.split(by_depth, np.flatnonzero(np.diff(x["depth"][by_depth])) + 1)[:-1]:
            np.add.at(leaves, x["parent"][level], leaves[level])
            np.add.at(saved, x["parent"][level], saved[level])
        parents = pa.array(x["least"][x["parent"]], mask=x["parent"] < 0)
        columns = [shard.column("path").combine_chunks(), pa.array(x["least"]), pa.array(x["depth"]), parents, pa.array(x["n_convs"]), pa.array(children), pa.array(leaves), pa.array(saved)]
        return pa.record_batch([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns], schema=_arrow(_COUNTED))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch.column(batch.schema.get_field_index("node")).to_numpy() == 0)
        for begin, end in zip([0, *starts], [*starts, batch.num_rows], strict=True):
            if begin in starts and held:
                yield counted(pa.Table.from_batches(held))
                held = []
            if end > begin:
                held.append(batch.slice(begin, end - begin))
    if held:
        yield counted(pa.Table.from_batches(held))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int = SHARD_CONVERSATIONS) -> Trie:
    """Build the trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is a distinct sequence of first turns, compared by role and text; the root is the
    empty one. Per node: ``conv_id`` (the smallest of its members, the conversations that begin
    with it), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included) and
    ``saved_tokens``: over its subtree, the characters of each last turn times the members
    that needn't store it again.

    Turns go by ``turn``, nulls first; turns of equal number go by their hash, and repeated rows
    are repeated turns. Null roles and texts are empty. Turns without a conversation id are left
    out. ``conversations`` may name further ids (``conv_id``), which then have no turns. Other
    columns are ignored, and an empty input gives an empty trie. A task holds the hashes of a
    shard's turns, about 200 bytes each, so that limits the length of a single conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), 1, 32))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), said.alias("said"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in rows.dtypes[1:]]
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), *nothing))
    ordered = rows.where("conv_id IS NOT NULL").repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "said")
    local = stored(ordered.select("conv_id", "said", "chars").mapInArrow(_walk_shards(shard_conversations), _NODES), "shard-tries")

    same = Window.partitionBy("path")
    known = local.drop("ends").withColumns({"least": F.min("conv_id").over(same), "is_leaf": F.max("n_children").over(same) == 0})
    counted = known.repartition("shard").sortWithinPartitions("shard", "node").mapInArrow(_count_subtrees, _COUNTED)
    same_in_all = ["conv_id", "depth", "parent_conv_id"]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = counted.groupBy("path").agg(*[F.first(c).alias(c) for c in same_in_all], *sums)
    return Trie(nodes, local.where("size(ends) > 0").select("path", "shard", F.col("ends").alias("conv_ids")))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        node, digest = None, None
        for batch in batches:
            for path, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if path != node:
                    if digest:
                        yield node, digest.hexdigest()
                    node, digest = path, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ids)).encode())
        if digest:
            yield node, digest.hexdigest()

    yield from _batches(rows(), _arrow("path binary, ends_sha256 string"))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie, each with a checksum of the conversations that end there.

    ``ends_sha256`` is the SHA-256 of their ids in ascending order, joined by commas. Lists are
    read shard by shard, so a node at which very many conversations end needs no more memory.
    """
    trie = build_trie(turns, conversations)
    ends = trie.ends.repartition("path").sortWithinPartitions("path", "shard").select("path", "conv_ids").mapInArrow(_digest, "path binary, ends_sha256 string")
    nobody = F.lit(hashlib.sha256().hexdigest())
    return trie.nodes.join(ends, "path", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)).drop("path")
