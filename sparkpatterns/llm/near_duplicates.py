"""Near-duplicate documents by MinHash with tensored banding.

Documents are sets of word shingles. Instead of one long run of minhashes per hash table, two
small collections of short keys are computed, and table (i, j) is keyed by key i of the first
and key j of the second. ``KEYS * KEYS`` tables thus cost only ``2 * KEYS * WIDTH`` minhashes.
Documents that meet in a table are compared on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkpatterns.llm.components import connected_components
from sparkpatterns.llm.scratch import bucketed, written
from sparkpatterns.llm.words import mix, split_words, text_slices
from sparkpatterns.sources.tables import read_table

#: Words in a shingle.
SHINGLE = 5
#: Documents are linked from this percentage of shared shingles.
PERCENT = 75
#: Keys in each collection, and minhashes in a key. Two documents with Jaccard similarity s share
#: a table with probability (1 - (1 - s ** WIDTH) ** KEYS) ** 2: 0.999 at 0.75, 0.9999 at 0.8.
KEYS = 9
WIDTH = 2

#: A bucket gets a further centre if at least one in so many comparisons with the last one linked.
WORTHWHILE = 2
#: Most 64-bit words in the bitmap that finds the texts to compare.
BITMAP_WORDS = 1 << 20
#: Counters for how common shingles are; those with equal low bits share one.
COUNTERS = 1 << 20

_SEEDS = mix(np.arange(1, 2 * KEYS * WIDTH + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
_PLACE = mix(np.arange(11, 11 + SHINGLE, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles as 64-bit hashes.

    Words are lower-cased in A-Z. A text of fewer than five words is one shingle, a text without
    words, or NULL, has none.
    """
    for _, data, offsets in text_slices(texts):
        words = split_words(data, offsets, lower=True)
        h, n = words.hashes, len(words.hashes)
        runs = sum(
            (h[k : n - SHINGLE + 1 + k] * _PLACE[k] for k in range(SHINGLE)), np.zeros(max(n - SHINGLE + 1, 0), np.uint64)
        )
        runs = mix(runs)
        for a, b in zip(words.first, words.first[1:]):
            if b - a >= SHINGLE:
                yield np.unique(runs[a : b - SHINGLE + 1])
            elif b > a:
                yield mix(np.array([(h[a:b] * _PLACE[: b - a]).sum() + np.uint64(b - a)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)


def minhash_keys(shingles: np.ndarray) -> np.ndarray:
    """``2 * KEYS`` signed 64-bit keys of ``WIDTH`` minhashes each; the first half is one collection."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 1 << 14):
        block = shingles[at : at + (1 << 14)]
        least = np.minimum(least, (_SEEDS[:, None] * (block ^ (_SEEDS[:, None] >> np.uint64(7)))).min(axis=1))
    pairs = least.reshape(-1, WIDTH)
    key = pairs[:, 0].copy()
    for k in range(1, WIDTH):
        key = mix(key) + pairs[:, k]
    return mix(key).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_id, keys) per document. Equal shingle sets have equal
    ``set_id``; it is NULL for empty sets. ``text_key`` is a hash of the text."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, keys = [], [], []
            for s in shingle_sets(batch["text"]):
                counts.append(len(s))
                digest = hashlib.blake2b(s.tobytes(), digest_size=8).digest()
                ids.append(int.from_bytes(digest, "little", signed=True) if len(s) else None)
                keys.append(minhash_keys(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["text_key"],
                    pa.array(counts, pa.int64()),
                    pa.array(ids, pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "n_shingles", "set_id", "keys"],
            )

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sign, f"doc_id {kind}, text_key long, n_shingles long, set_id long, keys array<long>"
    )


def verified_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose shingle sets reach the similarity; ``texts`` is (set_id, text)."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, None
        for batch in batches:
            hit = []
            others = shingle_sets(batch["text_b"])
            for k, (a, other) in enumerate(zip(batch["a"].to_pylist(), others)):
                if a != last:
                    last, own = a, next(shingle_sets(batch["text_a"].slice(k, 1)))
                both = len(np.intersect1d(own, other, assume_unique=True))
                hit.append(100 * both >= PERCENT * (len(own) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(hit, pa.bool_()))

    with_b = pairs.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
    with_both = with_b.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many of ``texts`` (text) have a shingle, by its low bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for s in shingle_sets(batch["text"]):
                np.add.at(counts, (s & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])

    found = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def crossing_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``texts`` (set_id, component, text) from different components, among them
    every pair that reaches the similarity.

    With the shingles of each set in one common order, two similar sets share one of their first
    ``100 - PERCENT`` percent, and behind the first shared one both have enough left for the
    overlap they need. Rare shingles come first, so a passage that many texts share brings two
    of them together only if the rest of both is small.
    """
    counts = shingle_counts(texts)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, s in enumerate(shingle_sets(batch["text"])):
                common = counts[(s & np.uint64(COUNTERS - 1)).astype(np.int64)]
                order = np.argsort(common, kind="stable")[: len(s) * (100 - PERCENT) // 100 + 1]
                # a shingle counted once is in no other set
                place = np.flatnonzero(common[order] > 1)
                row = np.full(len(place), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s[order[place]].view(np.int64)), batch["set_id"].take(pa.array(row)), batch["component"].take(pa.array(row)),
                     pa.array(np.full(len(place), len(s))), pa.array(len(s) - place)],
                    ["shingle", "set_id", "component", "n", "left"],
                )

    entries = texts.select("set_id", "component", "text").mapInArrow(
        first_shingles, "shingle long, set_id long, component long, n long, left long"
    )
    entries = written(entries, "first-shingles")
    # of two components one is not the shingle's largest, so the sets of that one never meet each other
    groups = entries.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("size"))
    groups = groups.groupBy("shingle").agg(F.count(F.lit(1)).alias("parts"), F.max_by("component", "size").alias("largest"))
    met = written(entries.join(groups.where("parts > 1").drop("parts"), "shingle"), "crossing-shingles")
    one = met.where("component <> largest").select("shingle", F.col("set_id").alias("c"), F.col("component").alias("of_c"), F.col("n").alias("n_c"), F.col("left").alias("left_c"))
    return (
        met.join(one, "shingle")
        .where("component <> of_c")
        .where(f"{100 + PERCENT} * least(left, left_c) >= {PERCENT} * (n + n_c)")
        .select(F.least("c", "set_id").alias("a"), F.greatest("c", "set_id").alias("b"))
        .distinct()
    )


def marked_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``texts`` (.., text_key) with a key in ``keys`` (_key), and few others.

    A bitmap of bounded size goes to the texts, so that those nobody asks for are never moved.
    """

    def word(key: str):
        return F.shiftright(key, 6).bitwiseAND(F.lit(BITMAP_WORDS - 1))

    marks = keys.groupBy(word("_key").alias("_word")).agg(F.expr("bit_or(shiftleft(1L, cast(_key & 63 AS INT)))").alias("_bits"))
    found = texts.join(F.broadcast(marks), word("text_key") == F.col("_word"))
    return found.where("getbit(_bits, cast(text_key & 63 AS INT)) = 1").select(texts.columns)


def table_entries(sets: DataFrame) -> DataFrame:
    """(key, set_id, size): the places of ``sets`` (set_id, keys) in the tables' buckets of ``size`` > 1.

    Sets in one bucket agree in a key of each collection. So keys that no other set has are left
    out first, and only the others are combined to buckets.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy("key"))
    keys = sets.select("set_id", F.posexplode("keys").alias("place", "half"))
    keys = keys.select("set_id", (F.col("place") < KEYS).alias("first"), F.xxhash64("place", "half").alias("key"))
    keys = keys.withColumn("size", size).where("size > 1")
    held = keys.groupBy("set_id").agg(*[F.collect_list(F.when(F.col("first") == one, F.col("key"))).alias(name) for name, one in (("a", True), ("b", False))])
    both = F.flatten(F.transform("a", lambda a: F.transform("b", lambda b: F.xxhash64(a, b))))
    return held.select("set_id", F.explode(both).alias("key")).withColumn("size", size).where("size > 1").select("key", "set_id", "size")


def with_centre(members: DataFrame, turn: int) -> DataFrame:
    """``members`` with ``centre``, the member of rank ``turn`` in the same bucket, if that is still ``open``.

    Every member gets one centre at most, so the rows stay as many however large a bucket is.
    """
    centre = F.when(F.col("open") & (F.col("rank") == turn), F.struct("set_id", "n_shingles", "component"))
    return members.withColumn("centre", F.max(centre).over(Window.partitionBy("key")))


def unfinished_buckets(members: DataFrame, found: DataFrame, turn: int) -> DataFrame:
    """The ``members`` (with their centre of this ``turn``) of buckets that still hold uncompared
    sets from different components, with the components of ``found``.

    A bucket stays ``open`` if its centre was linked with enough of the sets compared with it.
    At most a part of them is then left to compare, so all its comparisons together stay within
    a fixed multiple of its members, and the number of turns within a logarithm.
    """
    now = found.select(F.col("node").alias("set_id"), F.col("component").alias("now"))
    placed = members.where(F.col("size") > turn + 1).join(now, "set_id", "left").withColumn("now", F.coalesce("now", "set_id"))
    bucket = Window.partitionBy("key")
    hub = F.max(F.when(F.col("rank") == turn, F.col("now"))).over(bucket)
    compared = F.col("component") != F.col("centre.component")
    placed = placed.withColumn("hub", hub).select(
        "key", "set_id", "size", "n_shingles", "rank",
        F.col("now").alias("component"),
        (F.min("now").over(bucket) < F.max("now").over(bucket)).alias("mixed"),
        F.count_if(compared).over(bucket).alias("compared"),
        F.count_if(compared & (F.col("now") == F.col("hub"))).over(bucket).alias("linked"),
    )
    worthwhile = (F.col("linked") > 0) & (F.col("linked") * WORTHWHILE >= F.col("compared"))
    return placed.where("mixed").withColumn("open", worthwhile).drop("mixed", "compared", "linked")


def linked_sets(sets: DataFrame, docs: DataFrame) -> DataFrame | None:
    """(set_id, component) for all shingle sets that take part in a link, or None without links.

    ``sets`` holds (set_id, doc_id, text_key, n_shingles, keys), one row per distinct set; ``docs``
    the texts.

    Comparing all pairs of a large table bucket would be quadratic, and only the components matter.
    So the members of a bucket are compared with its centre, the member that meets most others
    over all tables, as an original meets its edited copies. What is linked is merged. Buckets
    where that linked many members, but not all, get a further centre, in the same order. Then
    the members of all buckets that still hold uncompared pairs from different components are
    joined on their rarest shingles, which misses no similar pair.
    """
    entries = written(table_entries(sets), "table-entries")
    if entries.isEmpty():
        return None
    involved = entries.groupBy("set_id").agg(F.sum("size").alias("met"))
    involved = written(involved.join(sets.drop("keys"), "set_id"), "involved-sets")
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("met"), "set_id"))
    members = entries.join(involved.select("set_id", "n_shingles", "met"), "set_id").withColumn("rank", rank).drop("met")
    # one text for each set that shares a bucket; only these texts are read from here on
    wanted = involved.select("set_id", F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    named = marked_texts(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")), wanted.select("_key"))
    named = named.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    texts = bucketed(named.groupBy("set_id").agg(F.first("text").alias("text")), "texts", "set_id")

    close = f"100 * least(n_shingles, centre.n_shingles) >= {PERCENT} * greatest(n_shingles, centre.n_shingles)"
    live = members.withColumn("component", F.col("set_id")).withColumn("open", F.lit(True))
    tested = found = None
    turn = 0

    def untested(pairs: DataFrame) -> DataFrame:
        return written(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), "pairs")

    def merged(new: DataFrame) -> DataFrame:
        # what was linked before is one link from each set to its component
        return new if found is None else found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(new)

    while True:
        turn += 1
        live = written(with_centre(live, turn), "table-members")
        pairs = (
            live.where("component <> centre.component")
            .where(close)
            .select(F.least("centre.set_id", "set_id").alias("a"), F.greatest("centre.set_id", "set_id").alias("b"))
            .distinct()
        )
        pairs = untested(pairs)
        new = written(verified_links(pairs, texts), "verified")
        tested = pairs if tested is None else tested.union(pairs)
        if new.isEmpty():
            break
        found = written(connected_components(merged(new)), "components")
        live = written(unfinished_buckets(live, found, turn), "open-buckets")
        if live.where("open").isEmpty():
            break

    # with all but one member as centres, a bucket has been compared in full
    apart = live.where(F.col("size") > turn + 1).select("set_id", "component").distinct()
    apart = written(texts.join(apart, "set_id"), "texts-apart")
    if apart.isEmpty():
        return found
    new = written(verified_links(untested(crossing_pairs(apart)), texts), "verified")
    if new.isEmpty():
        return found
    return written(connected_components(merged(new)), "components")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked when they share 75 % of their distinct five-word shingles;
    ``component_id`` is the smallest id reachable over links, and that document is ``kept``.
    Texts without words are linked with nothing. Rows with equal texts form one class before
    any comparison, however many they are. Rows without an id take part and get the component's
    smallest id; alone they keep NULL. Other columns are ignored.
    """
    signed = written(signatures(docs), "signatures")
    # a set is named by its smallest id, and its text is found by that id and the text's own hash
    first_row = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    sets = written(
        signed.where("set_id is not null")
        .groupBy("set_id")
        .agg(first_row.alias("first"), *[F.first(c).alias(c) for c in ("n_shingles", "keys")])
        .select("set_id", "first.doc_id", "first.text_key", "n_shingles", "keys"),
        "shingle-sets",
    )
    components = linked_sets(sets, docs)
    smallest = sets.select("set_id", F.col("doc_id").alias("component_id"))
    if components is not None:
        placed = sets.select("set_id", "doc_id").join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        placed = placed.withColumn("component", F.coalesce("component", "set_id"))
        least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        smallest = placed.join(least, "component").select("set_id", "component_id")
    return (
        signed.join(smallest, "set_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each group to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
