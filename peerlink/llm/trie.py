"""Which beginnings conversations share: a trie over their turns, built in adaptive radix trees.

A turn is known by 16 bytes: the size of its text (big-endian) and a digest of its
role and text.  A conversation is the string of these, so texts are read once
and never shuffled.  The strings are cut into ranges in their order; every range is a radix
tree in a task of its own.  Only nodes on the way to a range's first or last
string can go on in another range; these are added up afterwards.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlink.storage import Outputs

TURN_BYTES = 16
# About how many conversations one task takes, and how many ids go into one row of a list that spans tasks.
RANGE_ROWS = 20_000
LISTED_IDS = 50_000

PART_SCHEMA = (
    "node binary, above binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_bytes long, ends_sha256 string, last_bytes long, part int, piece int, ids string"
)
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


class RadixNode:
    """A node of an adaptive radix tree: the bytes that lead to it, its branches and the ids that end here.

    Branches have one of three layouts, by their number: up to 16 in the order of
    their sorted ``labels``; up to 48, found through an index of 256 places; or 256 places.
    """

    __slots__ = ("prefix", "labels", "children", "ends", "names")

    def __init__(self, prefix: bytes, ends: list[int] | None = None):
        self.prefix, self.ends = prefix, ends or []
        self.labels, self.children, self.names = bytearray(), [], None

    def child(self, label: int) -> "RadixNode | None":
        if self.labels is None:
            return self.children[label]
        if len(self.labels) <= 16:
            at = self.labels.find(label)
            return self.children[at] if at >= 0 else None
        return self.children[self.labels[label] - 1] if self.labels[label] else None

    def add(self, node: "RadixNode") -> None:
        """Hang ``node`` below this one; its first byte must be new here."""
        label = node.prefix[0]
        if self.labels is not None and len(self.labels) < 16:
            at = bisect(self.labels, label)
            self.labels.insert(at, label)
            self.children.insert(at, node)
            return
        if self.labels is not None and len(self.labels) == 16:
            index = bytearray(256)
            for place, known in enumerate(self.labels, 1):
                index[known] = place
            self.labels = index
        if self.labels is not None and len(self.children) == 48:
            self.children = [self.children[place - 1] if place else None for place in self.labels]
            self.labels = None
        if self.labels is None:
            self.children[label] = node
        else:
            self.children.append(node)
            self.labels[label] = len(self.children)

    def split(self, at: int) -> None:
        """End this node after ``at`` bytes and hang the rest below it."""
        rest = RadixNode(self.prefix[at:], self.ends)
        rest.labels, rest.children = self.labels, self.children
        self.prefix, self.labels, self.children, self.ends = self.prefix[:at], bytearray(), [], []
        self.add(rest)


def common_bytes(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at their beginning."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differ.bit_length() + 7) // 8


def insert(root: RadixNode, key: bytes, id: int) -> None:
    node, at = root, 0
    while True:
        if not key.startswith(node.prefix, at):
            node.split(common_bytes(node.prefix, key[at : at + len(node.prefix)]))
        at += len(node.prefix)
        if at == len(key):
            node.ends.append(id)
            return
        below = node.child(key[at])
        if below is None:
            node.add(RadixNode(key[at:], [id]))
            return
        node = below


def mark_open(root: RadixNode, key: bytes) -> None:
    """Give the nodes on the way to ``key``, which is in the tree, the names of its beginnings by number of turns."""
    from hashlib import blake2b

    so_far = blake2b(digest_size=16)
    names = [so_far.digest()]
    for at in range(0, len(key), TURN_BYTES):
        so_far.update(key[at : at + TURN_BYTES])
        names.append(so_far.digest())
    node, at = root, 0
    while node is not None:
        node.names = names
        at += len(node.prefix)
        node = node.child(key[at]) if at < len(key) else None


def tree_rows(root: RadixNode, part: int) -> list[list]:
    """Rows in ``PART_SCHEMA`` for all beginnings of whole turns in the tree of range ``part``.

    Nodes with names can go on in other ranges.  They get what this range adds:
    the sums over their finished branches, and lists of the ids that end there.
    """
    from hashlib import sha256

    order = [(root, None, 0, b"")]  # a node, its parent's place, the bytes before it, and those of an unfinished turn
    for place, (node, _, start, begun) in enumerate(order):
        end, text = start + len(node.prefix), begun + node.prefix
        order += [(c, place, end, text[len(text) - end % TURN_BYTES :]) for c in node.children if c is not None]
    # Of everything below a node: ids, the smallest one, highest nodes, leaves, saved bytes, and rows without a parent yet.
    sums = [[0, None, 0, 0, 0, []] for _ in order]
    rows = []
    for (node, parent, start, begun), below in zip(reversed(order), reversed(sums)):
        n, least, tops, leaves, saved, waiting = below
        n, least = n + len(node.ends), min([*node.ends, *([] if least is None else [least])])
        end, text = start + len(node.prefix), begun + node.prefix
        for depth in range(end // TURN_BYTES, start // TURN_BYTES if parent is not None else -1, -1):
            last = depth * TURN_BYTES - start + len(begun)
            size = int.from_bytes(text[last - TURN_BYTES : last - TURN_BYTES + 4]) if depth else 0
            ends = sorted(node.ends) if depth * TURN_BYTES == end else []
            if node.names is not None:
                name = node.names[depth]
                for row in waiting:
                    row[1] = name
                rows.append([name, node.names[depth - 1] if depth else None, least, depth, None, n, tops, leaves, saved, None, size, part, None, None])
                for at in range(0, len(ends), LISTED_IDS):
                    listed = ",".join(map(str, ends[at : at + LISTED_IDS]))
                    rows.append([name, *[None] * 10, part, at // LISTED_IDS, listed])
                tops, leaves, saved, waiting = 0, 0, 0, []
            else:
                leaves, saved = leaves or 1, saved + (n - 1) * size
                for row in waiting:
                    row[4] = least
                ended = sha256(",".join(map(str, ends)).encode()).hexdigest()
                rows.append([None, None, least, depth, None, n, tops, leaves, saved, ended, size, part, None, None])
                tops, waiting = 1, [rows[-1]]
        if parent is not None:
            up = sums[parent]
            up[0], up[1] = up[0] + n, least if up[1] is None else min(up[1], least)
            up[2], up[3], up[4] = up[2] + tops, up[3] + leaves, up[4] + saved
            up[5] += waiting
    return rows


def _build_range(batches: Iterator) -> Iterator:
    """A task's function: the radix tree of its range, as rows."""
    import pyarrow as pa
    from pyspark import TaskContext

    root, first, last = RadixNode(b""), None, None
    for batch in batches:
        for id, key in zip(batch["id"].to_pylist(), batch["key"].to_pylist()):
            insert(root, key, id)
            first, last = key if first is None else min(first, key), key if last is None else max(last, key)
    if first is None:
        return
    mark_open(root, first)
    mark_open(root, last)
    rows = tree_rows(root, TaskContext.get().partitionId())
    types = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    names, kinds = zip(*(field.split() for field in PART_SCHEMA.split(", ")))
    for at in range(0, len(rows), 50_000):
        columns = zip(*rows[at : at + 50_000])
        yield pa.RecordBatch.from_arrays([pa.array(c, types[kind]) for c, kind in zip(columns, kinds)], names)


def _hash_lists(batches: Iterator) -> Iterator:
    """The SHA-256 of each node's ids from the pieces of its list, which come in order."""
    from hashlib import sha256

    import pyarrow as pa

    node, so_far = None, None
    for batch in batches:
        done = []
        for own, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if own == node:
                so_far.update(b",")
            else:
                done += [(node, so_far.hexdigest())] if node is not None else []
                node, so_far = own, sha256()
            so_far.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], ["node", "ended"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([so_far.hexdigest()])], ["node", "ended"])


def _add_up(batches: Iterator) -> Iterator:
    """Add to each node what the nodes below it sum up to; the deepest nodes come first."""
    import pyarrow as pa

    below: dict[bytes, tuple[int, int, int]] = {}
    for batch in batches:
        sums = []
        for node, above, n, size, *own in zip(*(batch[c].to_pylist() for c in ("node", "above", "n_convs", "last_bytes", "n_children", "n_leaves", "saved_bytes"))):
            children, leaves, saved = (a + b for a, b in zip(own, below.pop(node, (0, 0, 0))))
            leaves, saved = leaves or 1, saved + (n - 1) * size
            sums.append((children, leaves, saved))
            if above is not None:
                below[above] = tuple(a + b for a, b in zip((1, leaves, saved), below.get(above, (0, 0, 0))))
        for place, name in enumerate(("n_children", "n_leaves", "saved_bytes")):
            batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array([s[place] for s in sums], pa.int64()))
        yield batch


def turn_key(role: str, text: str) -> Column:
    """The 32 hexadecimal digits that stand for a turn: its text's size in bytes, and a digest of role and text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.lpad(F.hex(F.octet_length(text)), 8, "0"), F.substring(digest, 1, 2 * TURN_BYTES - 8))


def conversation_trie(
    turns: DataFrame,
    out: Outputs,
    conversations: DataFrame | None = None,
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row for every distinct beginning of a conversation, from the empty one (depth 0) on.

    A beginning of ``depth`` turns (equal roles and texts, null counts as empty) has:

    * ``conv_id``, the smallest conversation that begins so; with ``depth`` it names the row
    * ``parent_conv_id``, that of the beginning one turn shorter
    * ``n_convs``, conversations that begin so; ``n_children``, different next turns
    * ``n_leaves``, different conversations that begin so and go on as no other does after their end
    * ``saved_bytes``, bytes of text that need not be stored or computed again from here on if it is shared
    * ``ends_sha256`` of the ids, ascending and joined by commas, of the conversations that end here

    Turns are ordered by ``turn``, null first, equal ones by a fixed order.  Rows
    without a conversation id are left out.  ``conversations`` may name further
    ones in its column ``id``, which then have no turns.  An empty table has no beginnings.

    Texts can be of any size.  One conversation's turns meet in a task, at 16
    bytes each; conversations that begin alike, or are alike, need not.
    """
    spark = turns.sparkSession
    known = turns.select(F.col(id).cast("long").alias("id"), F.struct(F.col(turn).alias("turn"), turn_key(role, text).alias("key")).alias("row"))
    if conversations is not None:
        bare = conversations.select(F.col(id).cast("long").alias("id"), F.lit(None).cast(known.schema["row"].dataType).alias("row"))
        known = known.unionByName(bare)
    gathered = known.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    keys = out.save(gathered.select("id", F.unhex(F.array_join("rows.key", "")).alias("key")), "keys")
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), keys.count() // RANGE_ROWS)
    rows = out.save(keys.repartitionByRange(ranges, "key", "id").mapInArrow(_build_range, PART_SCHEMA), "ranges")

    lists = rows.where("ids is not null").select("node", "part", "piece", "ids")
    ended = lists.repartition("node").sortWithinPartitions("node", "part", "piece").mapInArrow(_hash_lists, "node binary, ended string")
    sums = {c: F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")}
    spanning = rows.where("node is not null and ids is null").groupBy("node", "above", "depth", "last_bytes").agg(F.min("conv_id").alias("conv_id"), *sums.values())
    # One task takes these: at most two conversations' beginnings from each range, whatever its size.
    one = spanning.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_add_up, spanning.schema)
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    spanning = out.save(one.join(ended, "node", "left").withColumn("ends_sha256", F.coalesce("ended", nothing)).drop("ended"), "spanning")

    inner = rows.where("node is null")
    parents = spanning.select(F.col("node").alias("above"), F.col("conv_id").alias("parent"))
    below = inner.where("above is not null").drop("parent_conv_id").select("above", *[c for c in NODE_COLUMNS if c != "parent_conv_id"])
    below = below.unionByName(spanning.select(below.columns)).join(parents, "above", "left").withColumnRenamed("parent", "parent_conv_id")
    return inner.where("above is null").select(NODE_COLUMNS).unionByName(below.select(NODE_COLUMNS))
