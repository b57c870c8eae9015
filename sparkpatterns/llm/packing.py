"""Packing tokenized documents into sequences of fixed capacity with little padding.

Harmonic packing: a piece of length x belongs to class j = capacity // x, and every bin of class
j holds exactly j pieces. The count alone decides when a bin is full, so the pieces of a class
are numbered in parallel and never weighed against each other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkpatterns.llm.scratch import written
from sparkpatterns.sources.tables import read_table

CAPACITY = 1024
#: Most tokens by which a piece may fall short of its class's even share before it is cut.
SLACK = 8
#: Pieces of a class are numbered in this many independent groups.
GROUPS = 256
#: Words whose ids a worker remembers.
CACHE_WORDS = 1_000_000
#: Characters tokenized before their pieces are passed on.
SLICE_CHARS = 4_000_000


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, equal to those of ``tokenizer``.

    For byte-level BPE tokenizers that make a single line break a token of its own and put a
    single space to the word behind it. Such words are encoded alone and remembered, those at the
    start of a line with their line break. Texts with other white space, or with the text of a
    special token, are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes | None] = {}
        self.newline = self._ids("\n")

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words joined by line breaks and cut the ids there. Words that cannot stand
        alone are remembered as None."""
        plain = []
        for word in words:
            bare = word[1:] if word[:1] == "\n" else word
            if bare.split() == [bare] and not any(s in bare for s in self.special):
                plain.append(word)
            else:
                self.known[word] = None
        for at in range(0, len(plain), 4000):
            part = plain[at : at + 4000]
            raw = self._ids("\n".join(w[1:] if w[0] == "\n" else f" {w}" for w in part))
            cuts = (4 * np.flatnonzero(np.frombuffer(raw, "<u4") == np.frombuffer(self.newline, "<u4")[0])).tolist()
            if len(cuts) != len(part) - 1:
                raise ValueError("the tokenizer does not keep line breaks apart")
            for word, a, b in zip(part, [0, *(c + 4 for c in cuts)], [*cuts, len(raw)]):
                self.known[word] = self.newline + raw[a:b] if word[0] == "\n" else raw[a:b]

    def encode(self, texts: list[str]) -> list[bytes]:
        # every text gets a line break in front, whose id is cut off again
        parts = [f"\n{t}".replace("\n", " \n").split(" ")[1:] for t in texts]
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        self._learn(list(set().union(*parts).difference(self.known)))
        out = []
        for text, words in zip(texts, parts):
            try:
                out.append(b"".join(map(self.known.__getitem__, words))[4:])
            except TypeError:  # a word that cannot stand alone
                out.append(self._ids(text))
        return out


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder, which keeps its words from task to task."""
    return WordEncoder(definition)


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Piece lengths for a document of ``tokens`` tokens: full sequences first, then pieces that
    fill an even share of a sequence to within ``SLACK`` tokens."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        share = capacity // rest
        if capacity // share - rest <= SLACK:
            pieces.append(rest)
            break
        pieces.append(capacity // (share + 1))
        rest -= pieces[-1]
    return pieces


def tokenized_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Cut documents (doc_id, text) into pieces: doc_id, start, length, doc_tokens, ids.

    ``definition`` is the tokenizer's JSON text. ``ids`` holds the piece's token ids as
    little-endian unsigned 32-bit integers. Every document ends with ``end_id``, so an empty or
    NULL text gives one piece of one token.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            for at, texts in _slices(batch["text"]):
                rows: list[tuple[int, int, int, int, bytes]] = []
                for k, ids in enumerate(encoder.encode(texts)):
                    ids += end
                    start = 0
                    for n in cut_lengths(len(ids) // 4, capacity):
                        rows.append((at + k, start, n, len(ids) // 4, ids[4 * start : 4 * (start + n)]))
                        start += n
                of, start, length, total, own = zip(*rows)
                columns = [pa.array(x, pa.int64()) for x in (start, length, total)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(of)), *columns, pa.array(own, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary"
    )


def _slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(index of the first text, texts) in slices of bounded size; NULL counts as empty."""
    texts: list[str] = []
    size = first = 0
    for k, value in enumerate(column):
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= SLICE_CHARS or k == len(column) - 1:
            yield first, texts
            texts, size, first = [], 0, k + 1


def _first_fit(capacity: int):
    """Packs the few pieces that fill no bin of their class, longest first."""

    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        used: list[int] = []
        place = []
        for n in pieces["length"]:
            k = next((k for k, u in enumerate(used) if u + n <= capacity), len(used))
            if k == len(used):
                used.append(0)
            place.append((k, used[k]))
            used[k] += n
        return pieces.assign(sequence_id=[k for k, _ in place], offset=[o for _, o in place])

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, start, length, ..) with their ``sequence_id`` and ``offset`` in it.

    Reads its input more than once, so pass a written table. Only the last bin of a class can
    stay incomplete. The pieces left there, fewer than capacity * ln(capacity) + capacity however
    large the input, are packed by first fit in one small task.
    """
    pieces = pieces.drop("sequence_id", "offset")
    staged = pieces.withColumn("_class", F.floor(F.lit(capacity) / F.col("length")).cast("int")).withColumn(
        "_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(GROUPS)).cast("int")
    )
    counts = staged.groupBy("_class", "_group").agg(F.count(F.lit(1)).alias("_n"))
    by_class = Window.partitionBy("_class")
    ahead = by_class.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_class",
        "_group",
        F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_ahead"),
        F.sum("_n").over(by_class).alias("_total"),
    )
    order = Window.partitionBy("_class", "_group").orderBy("doc_id", "start")
    numbered = (
        staged.withColumn("_local", F.row_number().over(order) - 1)
        .join(F.broadcast(offsets), ["_class", "_group"])  # classes * GROUPS rows at most
        .withColumn("_number", F.col("_ahead") + F.col("_local"))
        .withColumn("_bin", F.floor(F.col("_number") / F.col("_class")))
        .withColumn("_full", (F.col("_bin") + 1) * F.col("_class") <= F.col("_total"))
    )
    numbered = written(numbered.select(*pieces.columns, "_class", "_bin", "_number", "_full"), "numbered-pieces")
    before = Window.partitionBy("_class", "_bin").orderBy("_number").rowsBetween(Window.unboundedPreceding, -1)
    full = numbered.where("_full").select(
        *pieces.columns,
        (F.col("_class") * F.lit(1 << 40) + F.col("_bin")).cast("long").alias("sequence_id"),
        F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset"),
    )
    rest = numbered.where("not _full").select(*pieces.columns)
    schema = full.schema
    rest = rest.groupBy().applyInPandas(_first_fit(capacity), schema)
    return full.unionByName(rest)


def packed_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each token of ``docs`` (doc_id, text) lies in the packed sequences, one row per piece,
    with a checksum of the piece's ids in place of the ids."""
    pieces = tokenized_pieces(docs, definition, capacity).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(written(pieces, "pieces"), capacity)


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """JSON text of a tokenizer; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"), tokenizer_definition(tokenizer_dir))
