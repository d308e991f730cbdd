"""Prefix trie of conversations: which openings conversations share, and what that saves.

A node is a sequence of first turns; its members are the conversations that start
with it.  Conversations are sorted by their turns over all tasks.  Every batch of them
is inserted into a z-fast trie: compacted nodes are found under the hash of their
handle, the prefix whose length is the number in their edge that the largest power of
two divides, so that a binary search over such lengths finds where a conversation
leaves the trie.  Then edges are expanded to one row for each depth.

Neighbouring batches share only the nodes on the path of the last conversation of one
and the first of the next.  These rows are added up over batches, less what a joint
counts twice; all other rows are final where they are made.

Rows: a null role or text counts as empty; turns with a null number come first, equal
numbers in the order of a hash; repeated rows are repeated turns; turns without a
conversation id belong to no conversation and are left out; an empty table has no
nodes, not even a root; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from .common import staged

# A turn in a path: its MD5, then the number of its code points.
WIDTH = 20
NO_ENDS = sha256().hexdigest()
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = ("conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends string, key binary, up binary, place long, first binary, last binary")
ARROW = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                   for name, kind in (column.split() for column in NODES.split(", "))])


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


def common_depth(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * WIDTH] == b[:middle * WIDTH]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_keys(path: bytes) -> list[bytes]:
    """A key for every first part of a path, the empty one included."""
    state, keys = md5(), []
    for at in range(0, len(path) + 1, WIDTH):
        keys.append(state.digest())
        state.update(path[at:at + WIDTH])
    return keys


class Node:
    """A compacted node: the path to it, and the conversations that end there."""

    __slots__ = ("path", "depth", "parent", "ids", "n", "least", "leaves", "children", "saved", "shared")

    def __init__(self, path: bytes, parent: Node | None):
        self.path, self.depth, self.parent, self.ids = path, len(path) // WIDTH, parent, []
        self.n = self.leaves = self.children = self.saved = self.shared = 0
        self.least = None


class ZFastTrie:
    """Compacted trie with its nodes hashed by handle."""

    def __init__(self):
        self.root = Node(b"", None)
        self.nodes = [self.root]
        self.handles: dict[bytes, Node] = {}
        self.branches: dict[bytes, Node] = {}  # by the path up to the first turn of the edge

    def exit_node(self, path: bytes) -> tuple[Node, Node | None]:
        """The deepest node that ``path`` goes through, and the one below on whose edge it leaves."""
        node, low, high = self.root, 0, len(path) // WIDTH
        while low < high:
            fat = two_fattest(low, high)
            found = self.handles.get(path[:fat * WIDTH])
            if found is None:
                high = fat - 1
            elif path.startswith(found.path):
                node, low = found, found.depth
            else:
                return found.parent, found
        return node, self.branches.get(path[:(node.depth + 1) * WIDTH]) if len(path) > len(node.path) else None

    def _hang(self, node: Node, parent: Node) -> None:
        node.parent = parent
        self.handles[node.path[:two_fattest(parent.depth, node.depth) * WIDTH]] = node
        self.branches[node.path[:(parent.depth + 1) * WIDTH]] = node

    def _new(self, path: bytes, parent: Node) -> Node:
        node = Node(path, parent)
        self.nodes.append(node)
        self._hang(node, parent)
        return node

    def insert(self, path: bytes) -> Node:
        """The node where ``path`` ends; new if needed."""
        node, below = self.exit_node(path)
        if below is not None:
            split = common_depth(path, below.path)
            del self.handles[below.path[:two_fattest(node.depth, below.depth) * WIDTH]]
            node = self._new(path[:split * WIDTH], node)
            self._hang(below, node)
        return node if len(path) == len(node.path) else self._new(path, node)


def batch_nodes(paths: list[bytes], ids: list[int], place: int) -> pa.RecordBatch:
    """Rows of all nodes of a sorted batch, as if there were no other conversations.

    Nodes that other batches may have too get a key; their members' ids stay as text.
    """
    trie, end, previous = ZFastTrie(), None, None
    for path, conv_id in zip(paths, ids):
        if path != previous:
            end, previous = trie.insert(path), path
        end.ids.append(conv_id)
    edges = [(path, prefix_keys(path)) for path in {paths[0], paths[-1]}]
    for node in sorted(trie.nodes, key=lambda x: -x.depth):
        node.n += len(node.ids)
        node.least = min(node.ids + ([] if node.least is None else [node.least]))
        node.leaves = node.leaves or 1
        chars = sum(int.from_bytes(node.path[at - 4:at]) for at in
                    range(len(node.path), len(node.parent.path) if node.parent else 0, -WIDTH))
        if up := node.parent:
            up.n, up.leaves, up.children = up.n + node.n, up.leaves + node.leaves, up.children + 1
            up.saved += node.saved + (node.n - 1) * chars
            up.least = node.least if up.least is None else min(up.least, node.least)
    rows = []
    for node in sorted(trie.nodes, key=lambda x: x.depth):
        above = node.parent
        keys, up_key = None, None
        if above is None or above.shared == above.depth:
            node.shared, keys = max((common_depth(node.path, path), keys) for path, keys in edges)
        saved = node.saved
        for depth in range(node.depth, above.depth if above else -1, -1):
            last, shared = depth == node.depth, keys is not None and depth <= node.shared
            if depth:
                saved += (node.n - 1) * int.from_bytes(node.path[depth * WIDTH - 4:depth * WIDTH])
                up_key = keys[depth - 1] if keys and depth - 1 <= node.shared else None
            ends = ",".join(map(str, node.ids)) if last and node.ids else None
            if not shared:
                ends = sha256(ends.encode()).hexdigest() if ends else NO_ENDS
            parent = (node.least if depth > above.depth + 1 else above.least) if depth else None
            rows.append((node.least, parent, depth, node.n, node.children if last else 1, node.leaves, saved, ends,
                         keys[depth] if shared else None, up_key if depth else None, place, None, None))
    return _record(rows)


def joint(last: bytes, first: bytes) -> list[tuple]:
    """What neighbouring batches count twice, given the paths on both sides."""
    shared = common_depth(last, first)
    ends = shared == len(last) // WIDTH
    keys, saved, rows = prefix_keys(first[:shared * WIDTH]), 0, []
    for depth in range(shared, -1, -1):
        if depth:
            saved += int.from_bytes(first[depth * WIDTH - 4:depth * WIDTH])
        rows.append((None, None, depth, 0, -(depth < shared), -ends, saved, None, keys[depth],
                     keys[depth - 1] if depth else None, None, None, None))
    return rows


def _record(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(ARROW)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW)], schema=ARROW)


def _insert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all batches of a task, and one row with the task's first and last path."""
    place, first, last = TaskContext.get().partitionId() << 32, None, None
    for batch in batches:
        if batch.num_rows:
            paths = batch["path"].to_pylist()
            yield batch_nodes(paths, batch["conv_id"].to_pylist(), place)
            if first is None:
                first = paths[0]
            else:
                yield _record(joint(last, paths[0]))
            place, last = place + 1, paths[-1]
    if first is not None:
        yield _record([(*[None] * 10, place, first, last)])


def _join_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for last, first in zip(batch["last"].to_pylist(), batch["first"].to_pylist()):
            yield _record(joint(last, first))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key over its pieces in order, however many there are."""
    key, state = None, None
    for batch in batches:
        keys, digests = [], []
        for now, piece in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if now != key:
                if key is not None:
                    keys.append(key)
                    digests.append(state.hexdigest())
                key, state = now, sha256(piece.encode())
            else:
                state.update(b"," + piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], ["key", "ends"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([state.hexdigest()])], ["key", "ends"])


def conversation_turns(turns: DataFrame) -> DataFrame:
    """conv_id and its turns in order, each as the text of its hash and length.

    Texts stay where they are: 40 characters stand for a turn, however long.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    symbol = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)),
                      F.lpad(F.hex(F.length(text)), 8, "0"))
    return (turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", symbol.alias("symbol"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "symbol")))["symbol"].alias("turns")))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie of conversations (conv_id, turns).

    Columns: conv_id, the smallest member; depth; parent_conv_id; n_convs, the members;
    n_children; n_leaves, the childless nodes below or at the node; saved_tokens, the
    code points that need no second copy below or at the node if each node is kept
    once; ends_sha256, the digest of the members that end at the node.
    """
    order = ["path", "conv_id"]
    sorted_paths = (conversations.select("conv_id", F.unhex(F.array_join("turns", "")).alias("path"))
                    .repartitionByRange(*order).sortWithinPartitions(*order))
    nodes = staged(sorted_paths.mapInArrow(_insert_batches, NODES), "trie-nodes")

    # One row for each task.
    edges = nodes.where("first is not null").select("place", "first", F.lag("last").over(
        Window.orderBy("place")).alias("last")).where("last is not null")
    shared = nodes.where("key is not null")
    digests = (shared.where("ends is not null").select("key", "place", "ends").repartition("key")
               .sortWithinPartitions("key", "place").mapInArrow(_hash_ends, "key binary, ends string"))
    merged = (shared.unionByName(edges.mapInArrow(_join_tasks, NODES)).groupBy("key")
              .agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("up").alias("up"),
                   *[F.sum(c).alias(c) for c in SUMS]))
    merged = staged(merged.join(digests, "key", "left"), "trie-shared-nodes")

    parents = merged.select(F.col("key").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    final = nodes.where("key is null and first is null")
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256")]
    return (final.where("up is null").select(*columns)
            .unionByName(final.where("up is not null").drop("parent_conv_id").join(parents, "up", "left").select(*columns))
            .unionByName(merged.join(parents, "up", "left").select(*columns)))
