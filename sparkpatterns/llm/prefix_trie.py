"""The trie of conversation prefixes: which conversations begin alike, and what sharing saves.

Every task inserts its conversations into a Z-fast trie (Belazzougui et al., "Monotone minimal
perfect hashing", SODA 2009). Chains of turns without a branch are one compacted node, and each
node is found in a hash table under the prefix at the two-fattest depth of its chain, that is the
depth divisible by the highest power of two. A conversation's exit from the trie is then located
by a binary search over depths, which looks up about log2(n) prefixes instead of n. Prefixes are
known by chained 128-bit hashes, so texts stay behind.

Compacted nodes are expanded to one row per prefix, and the rows of all tasks are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkpatterns.llm.arrow_rows import batches_of, rows_of
from sparkpatterns.llm.scratch import written
from sparkpatterns.operators.lookups import spread_lookup

#: Turns in the conversations of one trie; a fuller one is given out and the next begins.
TRIE_TURNS = 1 << 19
#: Consecutive conversation ids whose list is put together at once.
ID_BUCKET = 1 << 16


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A chain of prefixes, from depth ``top + 1`` to ``depth``, of the conversation with ``path``."""

    __slots__ = ("path", "upto", "top", "depth", "above", "low", "ends", "sums")

    def __init__(self, path: list[bytes], upto: list[int], top: int, depth: int, above: Node | None):
        self.path, self.upto, self.top, self.depth, self.above = path, upto, top, depth, above
        self.low, self.ends, self.sums = None, 0, [0, 0]


class ZFastTrie:
    """Conversations given as prefix hashes. Values are kept where a conversation ends."""

    def __init__(self) -> None:
        self.root = Node([b""], [0], 0, 0, None)
        self.nodes: list[Node] = [self.root]
        self.handles: dict[bytes, Node] = {}
        self.firsts: dict[bytes, Node] = {}

    def _hang(self, node: Node) -> None:
        self.handles[node.path[fattest(node.top, node.depth)]] = node
        self.firsts[node.path[node.top + 1]] = node

    def exit(self, path: list[bytes]) -> Node:
        """The deepest node whose whole chain lies on ``path``."""
        at, low, high = self.root, 0, len(path) - 1
        while low < high:
            probe = fattest(low, high)
            found = self.handles.get(path[probe])
            if found is None:
                high = probe - 1
            elif found.depth < len(path) and path[found.depth] == found.path[found.depth]:
                at, low = found, found.depth
            else:  # the path leaves the trie inside this chain
                return found.above
        return at

    def insert(self, path: list[bytes], upto: list[int], name: int, values: tuple[int, int]) -> None:
        at, n = self.exit(path), len(path) - 1
        chain = self.firsts.get(path[at.depth + 1]) if at.depth < n else None
        if chain is not None:
            same, other = chain.top + 1, min(n, chain.depth) + 1
            while other - same > 1:
                middle = (same + other) // 2
                if path[middle] == chain.path[middle]:
                    same = middle
                else:
                    other = middle
            at = self._split(chain, same)
        if at.depth < n:
            at = Node(path, upto, at.depth, n, at)
            self.nodes.append(at)
            self._hang(at)
        at.ends += 1
        at.low = name if at.low is None else min(at.low, name)
        at.sums = [a + b for a, b in zip(at.sums, values)]

    def _split(self, chain: Node, depth: int) -> Node:
        """The part of ``chain`` down to ``depth``, as a node of its own."""
        if depth == chain.depth:
            return chain
        upper = Node(chain.path, chain.upto, chain.top, depth, chain.above)
        del self.handles[chain.path[fattest(chain.top, chain.depth)]]
        chain.top, chain.above = depth, upper
        self.nodes.append(upper)
        self._hang(upper)
        self._hang(chain)
        return upper

    def expanded(self) -> Iterator[tuple]:
        """For each prefix: its hash, the one before, depth, code points of its last turn and up to
        it, the smallest conversation, how many end here, and the sums of their values below."""
        for node in sorted(self.nodes, key=lambda x: -x.depth):
            if node.above is not None:
                above = node.above
                above.low = node.low if above.low is None else min(above.low, node.low)
                above.sums = [a + b for a, b in zip(above.sums, node.sums)]
            for d in range(node.top + 1, node.depth + 1):
                ends = node.ends if d == node.depth else 0
                yield node.path[d], node.path[d - 1], d, node.upto[d] - node.upto[d - 1], node.upto[d], node.low, ends, *node.sums
        yield b"", None, 0, 0, 0, self.root.low, self.root.ends, *self.root.sums


_PATHS = ["conv_id", "path", "upto"]
_PREFIX = "prefix binary, above binary, depth long, chars long, upto long, conv_id long, ends long, sum_0 long, sum_1 long"
_PREFIX_NAMES = [c.split()[0] for c in _PREFIX.split(", ")]
_PREFIX_TYPES = [pa.binary(), pa.binary(), *[pa.int64()] * 7]


def _paths(rows: Iterable[tuple]) -> Iterator[tuple]:
    """(conv_id, hashes of all prefixes, code points up to each) from (conv_id, turn hash, code
    points) in order. A row without a hash stands for a conversation without turns."""
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        path, upto = [b""], [0]
        for _, digest, chars in turns:
            if digest is not None:
                path.append(hashlib.blake2b(path[-1] + digest, digest_size=16).digest())
                upto.append(upto[-1] + chars)
        yield conv_id, path, upto


def _prefix_sums(paths: DataFrame, values: list[str]) -> DataFrame:
    """One row per prefix of ``paths``, with the two ``values`` summed over the conversations that
    begin with it."""

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def prefixes() -> Iterator[tuple]:
            trie, held = ZFastTrie(), 0
            for conv_id, path, upto, *own in rows_of(batches):
                trie.insert(path, upto, conv_id, own)
                held += len(path)
                if held > TRIE_TURNS:
                    yield from trie.expanded()
                    trie, held = ZFastTrie(), 0
            if held:
                yield from trie.expanded()

        yield from batches_of(prefixes(), _PREFIX_NAMES, _PREFIX_TYPES)

    parts = paths.select(*_PATHS, *values).mapInArrow(insert, _PREFIX)
    return parts.groupBy("prefix").agg(
        *[F.max(c).alias(c) for c in ("above", "depth", "chars", "upto")],
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("ends", "sum_0", "sum_1")],
    )


def _id_hashes(ends: DataFrame) -> DataFrame:
    """(prefix, ends_sha256): the hash of the comma-joined ids, ascending, of ``ends`` (prefix, conv_id).

    Ids are joined in buckets first, so the task that hashes a very common conversation reads its
    ids as a few long strings.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashes() -> Iterator[tuple]:
            for prefix, parts in groupby(rows_of(batches), key=lambda row: row[0]):
                found, between = hashlib.sha256(), ""
                for _, ids in parts:
                    found.update((between + ids).encode())
                    between = ","
                yield prefix, found.hexdigest()

        yield from batches_of(hashes(), ["prefix", "ends_sha256"], [pa.binary(), pa.string()])

    bucket = F.floor(F.col("conv_id") / ID_BUCKET).alias("bucket")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    lists = ends.groupBy("prefix", bucket).agg(ids).repartition("prefix").sortWithinPartitions("prefix", "bucket")
    return lists.select("prefix", "ids").mapInArrow(digest, "prefix binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) of ``turns`` (conv_id, turn,
    role, text), down from the empty one, which all conversations share.

    Columns: ``conv_id``, the smallest conversation that begins with it, which together with
    ``depth`` names it; ``parent_conv_id``; ``n_convs``, the conversations that begin with it;
    ``n_children``, the sequences one turn longer; ``n_leaves``, those below that nothing follows;
    ``saved_tokens``, the code points that need not be stored or computed again when each turn below
    is shared by its conversations; and ``ends_sha256``, the hash of the ids that end here.

    ``conversations`` (conv_id) may name more conversations, which have no turns. Turns are
    ordered by number, NULL first, then role and text hash. A NULL role or text counts as empty.
    Rows without a ``conv_id`` are left out, other columns are ignored, and empty tables give no
    rows.

    A sequence belongs to its smallest conversation, so a conversation owns the last part of its
    way. What lies below a sequence is therefore a sum over the conversations that begin with it.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    named = turns.where("conv_id is not null")
    rows = named.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        more = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(more, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest")

    def join_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of(_paths(rows_of(batches)), _PATHS, [pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64())])

    paths = rows.select("conv_id", "digest", "chars").mapInArrow(join_turns, "conv_id long, path array<binary>, upto array<long>")
    paths = written(paths.withColumn("total", F.element_at("upto", -1)), "conversation-paths")

    found = _prefix_sums(paths.withColumn("one", F.lit(1).cast("long")), ["one", "total"])
    found = written(found.withColumnsRenamed({"sum_0": "n_convs", "sum_1": "total"}), "prefixes")
    # what a conversation owns: code points of its own turns, and its end if nothing follows there
    owned = found.groupBy("conv_id").agg(
        F.sum("chars").alias("own"), F.count_if(F.col("ends") == F.col("n_convs")).alias("leaves"), F.max("upto").alias("way")
    )
    below = _prefix_sums(paths.drop("total").join(owned.drop("way"), "conv_id"), ["own", "leaves"])
    below = below.select("prefix", F.col("sum_0").alias("own_below"), F.col("sum_1").alias("n_leaves"))
    children = found.where("above is not null").groupBy(F.col("above").alias("prefix")).agg(F.count(F.lit(1)).alias("n_children"))
    ends = _id_hashes(paths.select(F.element_at("path", -1).alias("prefix"), "conv_id"))
    parents = found.select(F.col("prefix").alias("above"), F.col("conv_id").alias("parent_conv_id"))

    before = F.col("upto") - F.col("chars")
    # turns below that differ: those owned by others, and the rest of the way of this one's owner
    different = F.col("own_below") - F.col("own") + F.col("way") - before
    nodes = spread_lookup(found.join(below, "prefix"), parents, "above", by="prefix", how="left")
    return (
        nodes.join(owned.drop("leaves"), "conv_id")
        .join(children, "prefix", "left")
        .join(ends, "prefix", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            (F.col("total") - F.col("n_convs") * before - different).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
