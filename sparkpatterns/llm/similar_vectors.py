"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A learned rotation turns vectors into balanced binary codes whose Hamming distance follows the
angle. Each code is cut into substrings, and every substring keys a table; vectors that agree on
one are compared by their exact cosine. Several rotations give independent chances to meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpatterns.llm.components import connected_components
from sparkpatterns.llm.samples import smallest_hashes
from sparkpatterns.llm.scratch import written
from sparkpatterns.llm.vectors import matrix, usable
from sparkpatterns.sources.tables import read_table

#: Vectors with at least this cosine are linked.
COSINE = 0.93
#: Least rotations and tables, and bits in a substring. With 64 dimensions there are 8 * 4 tables; two
#: vectors meet in one with probability 0.99 at the least cosine and 0.9999 at 0.97. Shorter vectors
#: have fewer substrings and get more rotations.
ROTATIONS = 8
TABLES = 32
BITS = 16
#: Vectors the rotations are learned from.
MAX_SAMPLE = 4000
#: Larger buckets are compared in pairs of blocks of about this many vectors.
BLOCK = 2048


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest component first keeps tiny and huge rows exact."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x**2).sum(axis=1, keepdims=True))


def learn_rotation(sample: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """An orthogonal matrix that brings the rotated sample close to its own signs."""
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))
    for _ in range(steps):
        u, _, v = np.linalg.svd(sample.T @ np.where(sample @ rotation >= 0, 1.0, -1.0))
        rotation = u @ v
    return rotation


def substrings(x: np.ndarray, centre: np.ndarray, rotations: list[np.ndarray]) -> np.ndarray:
    """The table keys of each row: its code's substrings for every rotation. Rows shorter than a
    substring give one key per rotation."""
    keys = []
    for rotation in rotations:
        bits = ((x - centre) @ rotation) >= 0
        for at in range(0, max(bits.shape[1] - BITS + 1, 1), BITS):
            part = bits[:, at : at + BITS]
            keys.append(part @ (1 << np.arange(part.shape[1])))
    return np.column_stack(keys).astype(np.int32)


def _keys_udf(models: dict[int, tuple[np.ndarray, list[np.ndarray]]]):
    def add(batches):
        for batch in batches:
            keys: list[np.ndarray | None] = [None] * len(batch)
            sizes = np.array([len(v) for v in batch["embedding"]], dtype=np.int64)
            for d in np.unique(sizes):
                rows = np.flatnonzero(sizes == d)
                found = substrings(unit(matrix(batch["embedding"].take(pa.array(rows)))), *models[int(d)])
                for row, own in zip(rows, found):
                    keys[row] = own
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int32()))], [*batch.schema.names, "keys"])

    return add


def _compare(group: pa.Table) -> pa.Table:
    """Links inside one bucket: per vector the copies linked to it, and a vector of its component.

    A pair counts only in the first table where it meets.
    """
    x, keys = unit(matrix(group["embedding"])), matrix(group["keys"]).astype(np.int32)
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    part, table = group["part"].to_numpy(), int(group["place"][0].as_py())
    low, high = group["low"][0].as_py(), group["high"][0].as_py()
    links = np.zeros(len(ids), dtype=np.int64)
    label = np.arange(len(ids))
    for at in range(0, len(ids), 256):
        near = x[at : at + 256] @ x.T >= COSINE
        near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        if low != high:
            near &= part[at : at + 256, None] != part[None, :]
        row, column = np.nonzero(near)
        for k in range(0, len(row), 1 << 16):
            i, j = row[k : k + (1 << 16)] + at, column[k : k + (1 << 16)]
            new = ~(keys[i, :table] == keys[j, :table]).any(axis=1)
            np.add.at(links, i[new], copies[j[new]])
        for i in np.flatnonzero(near.any(axis=1)):
            met = label[near[i]]
            if (met != label[at + i]).any():
                merged = np.unique(np.append(met, label[at + i]))
                label[np.isin(label, merged)] = merged[0]
    hit = (links > 0) | (label != np.arange(len(ids)))
    return pa.table({"id": ids[hit], "links": links[hit], "other": ids[label[hit]]})


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors with equal labels and a cosine of 0.93 or more are linked. ``n_links`` counts a
    vector's partners, ``component_id`` is the smallest id reachable over links. Vectors that are
    NULL, zero or hold NULL or non-finite components, and those without a label, are linked with
    nothing. Equal vectors of one label form one class before any comparison.
    """
    able = usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    same = [F.when(able, F.xxhash64("label", "embedding")).alias("h1"), F.when(able, F.hash("embedding", "label")).alias("h2")]
    rows = vectors.select("vec_id", "embedding", "label", *same)
    classes = rows.where("h1 is not null").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"), F.first("label").alias("label")
    )
    classes = written(classes, "vector-classes")
    lengths = [r[0] for r in classes.select(F.size("embedding")).distinct().collect()]
    models = {}
    for d in lengths:
        sample = smallest_hashes(classes.where(F.size("embedding") == d), MAX_SAMPLE, "id").select("embedding").toArrow()
        x = unit(matrix(sample["embedding"]))
        centre = x.mean(axis=0) if len(x) > d else np.zeros(d)
        rotations = max(ROTATIONS, -(-TABLES // max(d // BITS, 1)))
        models[d] = centre, [learn_rotation(x - centre, seed) for seed in range(rotations)]
    schema = "h1 long, h2 int, id long, copies long, embedding array<float>, label int, keys array<int>"
    coded = written(
        classes.select("h1", "h2", F.col("id").cast("long"), "copies", F.col("embedding").cast("array<float>"), F.col("label").cast("int"))
        .mapInArrow(_keys_udf(models), schema),
        "codes",
    )
    bucket = ["label", "dims", "place", "key"]
    entries = coded.select("id", "label", F.size("embedding").alias("dims"), F.posexplode("keys").alias("place", "key"))
    sizes = entries.groupBy(*bucket).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    met = (
        entries.join(sizes, bucket)
        .withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("id", *bucket, "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .join(coded.select("id", "copies", "embedding", "keys"), "id")
    )
    pairs = written(met.groupBy(*bucket, "low", "high").applyInArrow(_compare, "id long, links long, other long"), "vector-links")
    found = connected_components(pairs.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = pairs.groupBy("id").agg(F.sum("links").alias("links"))
    result = (
        classes.select("h1", "h2", "id", "copies")
        .join(counts, "id", "left")
        .join(found.withColumnRenamed("node", "id"), "id", "left")
        .select("h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"), F.coalesce("component", "id").alias("component"))
    )
    return rows.select("vec_id", "h1", "h2").join(result, ["h1", "h2"], "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component", "vec_id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label, and which vector of each to keep."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
