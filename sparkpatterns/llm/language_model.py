"""A hidden Markov language model: the exact log-probability of whole texts.

A text is a walk through a few latent states, each of which emits a word and then moves on. The
very frequent words are emitted by themselves. All others are emitted by way of a word class,
given by their last letters, and within its class a word has its share of the corpus. So the
states stay small at any size of the vocabulary, while every word of the corpus counts.

Baum-Welch counts are made in every task over all training texts and added up by Spark. Scores
come from the scaled forward recursion; the later stretches of a long text are passed as
matrices, side by side, and multiplied afterwards, which gives the same sum over all walks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkpatterns.llm.scratch import written
from sparkpatterns.llm.words import Words, mix, split_words, text_slices
from sparkpatterns.sources.tables import read_table

STATES = 8
ROUNDS = 8
#: A word is emitted by itself from this share of all tokens, so there are at most 16,384 such words.
OWN_SHARE = 2.0**-14
#: The counts of words with this share of all tokens, at most 524,288, are sent to all tasks.
SENT_SHARE = 2.0**-19
#: Word classes for the rest.
CLASSES = 1024
#: Tokens that pass the recursion between two looks at the states: in training, and in scoring.
TRAIN_STRETCH, SCORE_STRETCH = 64, 256
#: Stretches treated side by side.
SIDE_BY_SIDE = 4096
#: Words whose counts one task holds before it passes them on.
HELD_WORDS = 1 << 21

#: The hash that stands for the end of a text among the word hashes.
END = 0x6E64


class Vocabulary(NamedTuple):
    """Corpus totals, the frequent words sorted by hash, and the word classes.

    The last of ``hashes`` is larger than any word's, so that a lookup always has a place.

    ``symbols`` has the symbol of a word that is emitted by itself, or -1; symbol 0 is the end of
    a text, and the classes follow the last word's. ``class_logs`` has log10 of a class's tokens
    plus its different words plus one, so a word unknown to the corpus has a share too.
    """

    tokens: int
    different: int
    ends: int
    hashes: np.ndarray
    logs: np.ndarray
    symbols: np.ndarray
    class_logs: np.ndarray
    shares: np.ndarray


class StateModel(NamedTuple):
    """Probabilities of the first state of a text and of a later stretch, of moves between states,
    and of symbols (one row each) from states."""

    first: np.ndarray
    later: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def word_classes(words: Words) -> np.ndarray:
    """The class of every word: a hash of its last three bytes, lower-cased in A-Z."""
    code = np.zeros(len(words.starts), dtype=np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        byte = words.data[np.maximum(at, 0)].astype(np.uint64)
        byte += np.where((byte >= 65) & (byte <= 90), 32, 0).astype(np.uint64)
        code = code * np.uint64(257) + np.where(at >= words.starts, byte + np.uint64(1), np.uint64(0))
    return (mix(code) % np.uint64(CLASSES)).astype(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, class, n) for every different word of ``texts`` (text), and for the end of a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = texts_seen = 0

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            words, kinds, counts = (np.concatenate(c) for c in zip(*held))
            found, at, of = np.unique(words, return_index=True, return_inverse=True)
            return found, kinds[at], np.bincount(of, weights=counts).astype(np.int64)

        def batch(words: np.ndarray, kinds: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(kinds), pa.array(counts)], ["word", "class", "n"])

        for texts_batch in batches:
            texts_seen += len(texts_batch)
            for _, data, offsets in text_slices(texts_batch["text"]):
                words = split_words(data, offsets, lower=True)
                found, at, counts = np.unique(words.hashes, return_index=True, return_counts=True)
                held.append((found, word_classes(words)[at], counts))
                size += len(found)
            if size > HELD_WORDS:
                held = [merged()]
                size = len(held[0][0])
                if size > HELD_WORDS // 2:
                    yield batch(*held[0])
                    held, size = [], 0
        if size:
            yield batch(*merged())
        if texts_seen:
            yield batch(np.array([END], np.uint64), np.array([-1]), np.array([texts_seen]))

    parts = texts.select("text").mapInArrow(count, "word long, class long, n long")
    return parts.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """What all tasks need to know of ``counts`` (word, class, n). Its size is bounded."""
    tokens, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    sent = counts.where((F.col("n") >= F.lit(SENT_SHARE * tokens)) & (F.col("word") != END)).toArrow()
    hashes, n = sent["word"].to_numpy().view(np.uint64), sent["n"].to_numpy()
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]
    own = n >= OWN_SHARE * tokens
    symbols = np.where(own, np.cumsum(own), -1)
    in_classes = counts.where((F.col("n") < F.lit(OWN_SHARE * tokens)) & (F.col("word") != END))
    per_class = in_classes.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
    sizes = np.ones(CLASSES)
    sizes[per_class["class"].to_numpy()] += per_class["n"].to_numpy() + per_class["words"].to_numpy()
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shares = np.concatenate([[ends + 1.0], n[own].astype(float), sizes])
    return Vocabulary(
        tokens,
        different,
        ends,
        np.append(hashes, np.uint64(2**64 - 1)),
        np.append(np.log10(n + 1.0), 0.0),
        np.append(symbols, -1),
        np.log10(sizes),
        shares / shares.sum(),
    )


_ENCODED = "n_tokens long, n_known long, known_log double, class_log double, symbols binary, others array<long>"


def encoded_texts(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``docs`` (text) as symbols, with what the words sent to all tasks add to the scores.

    ``known_log`` sums log10 of the counts plus one, ``class_log`` does so for words emitted by a
    class, less the sizes of the classes. ``others`` has the hashes of words too rare to be sent.
    """
    last_own = int(vocab.symbols.max(initial=0))
    keep = [c for c in docs.columns if c != "text"]
    schema = T.StructType([*(docs.schema[c] for c in keep), *T.StructType.fromDDL(_ENCODED)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch["text"]):
                words = split_words(data, offsets, lower=True)
                n, bounds = len(offsets) - 1, words.first
                of = np.repeat(np.arange(n), np.diff(bounds))
                place = np.searchsorted(vocab.hashes, words.hashes)
                sent = vocab.hashes[place] == words.hashes
                own = np.where(sent, vocab.symbols[place], -1)
                logs = np.where(sent, vocab.logs[place], 0.0)
                kinds = word_classes(words)
                symbols = np.where(own >= 0, own, last_own + 1 + kinds).astype(np.uint16)
                symbols = np.insert(symbols, bounds[1:], 0)
                ends = (bounds + np.arange(n + 1)).astype(np.int32)
                spelled = np.where(own >= 0, 0.0, logs - vocab.class_logs[kinds])
                rare = np.concatenate([[0], np.cumsum(~sent)])[bounds].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch[c].slice(at, n) for c in keep),
                        pa.array(np.diff(bounds) + 1),
                        pa.array(np.bincount(of, weights=sent, minlength=n).astype(np.int64)),
                        pa.array(np.bincount(of, weights=logs, minlength=n), pa.float64()),
                        pa.array(np.bincount(of, weights=spelled, minlength=n), pa.float64()),
                        pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends * np.int32(2)), pa.py_buffer(symbols.tobytes())]),
                        pa.ListArray.from_arrays(pa.array(rare), pa.array(words.hashes[~sent].view(np.int64))),
                    ],
                    schema.names,
                )

    return docs.mapInArrow(encode, schema)


def _symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All symbols of a batch in one array, and where each text begins."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint16), offsets // 2


def _stretches(bounds: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, number in the text, start, length) of stretches of at most ``most`` tokens."""
    sizes = np.diff(bounds)
    parts = -(-sizes // most)
    text = np.repeat(np.arange(len(sizes)), parts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = bounds[text] + number * most
    return text, number, start, np.minimum(most, bounds[text + 1] - start)


def _side_by_side(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(indices, tokens, live) for blocks of stretches, longest first: ``tokens[t, i]`` is token t of
    stretch i, and ``live[t]`` the number of stretches that have a token t."""
    order = np.argsort(-length, kind="stable")
    for k in range(0, len(order), SIDE_BY_SIDE):
        pick = order[k : k + SIDE_BY_SIDE]
        steps = np.arange(length[pick[0]])
        tokens = data[np.minimum(start[pick] + steps[:, None], len(data) - 1)]
        yield pick, tokens, np.searchsorted(-length[pick], -steps, side="left")


def _count_walks(model: StateModel, data: np.ndarray, bounds: np.ndarray, counts: StateModel) -> float:
    """Add the expected uses of every probability to ``counts``; returns the log-likelihood."""
    text, number, start, length = _stretches(bounds, TRAIN_STRETCH)
    total = 0.0
    for pick, tokens, live in _side_by_side(data, start, length):
        n, opens = len(pick), number[pick] == 0
        ahead = np.zeros((*tokens.shape, STATES), dtype=np.float32)
        scale = np.ones(tokens.shape, dtype=np.float32)
        now = np.where(opens[:, None], model.first, model.later)
        for t, m in enumerate(live):
            now = (now[:m] @ model.moves if t else now) * model.emits[tokens[t, :m]]
            scale[t, :m] = now.sum(axis=1)
            now /= scale[t, :m, None]
            ahead[t, :m] = now
        total += float(np.log(scale).sum(dtype=np.float64))
        behind = np.ones((n, STATES), dtype=np.float32)
        for t in range(len(live) - 1, -1, -1):
            m = live[t]
            seen = model.emits[tokens[t, :m]] * behind[:m] / scale[t, :m, None]
            ahead[t, :m] *= behind[:m]
            if t:
                counts.moves[:] += model.moves * (ahead[t - 1, :m].T @ seen)
                behind[:m] = seen @ model.moves.T
        flat = tokens.ravel()
        for s in range(STATES):
            counts.emits[:, s] += np.bincount(flat, weights=ahead[:, :, s].ravel(), minlength=len(counts.emits))
        counts.first[:] += ahead[0][opens].sum(axis=0)
        counts.later[:] += ahead[0][~opens].sum(axis=0)
    return total


def _parameters(counts: StateModel, shares: np.ndarray) -> StateModel:
    """Probabilities from expected uses. Every state keeps a little of the corpus's own shares."""
    emits = counts.emits + 10 * shares[:, None]
    moves = counts.moves + 0.1
    return StateModel(
        *[((v + 0.1) / (v + 0.1).sum()).astype(np.float32) for v in (counts.first, counts.later)],
        (moves / moves.sum(axis=1, keepdims=True)).astype(np.float32),
        (emits / emits.sum(axis=0)).astype(np.float32),
    )


def train_states(encoded: DataFrame, vocab: Vocabulary, rounds: int = ROUNDS) -> tuple[StateModel, list[float]]:
    """The model after ``rounds`` of Baum-Welch over all of ``encoded`` (symbols), and the mean
    natural log-likelihood of a token in every round. Training begins with states that differ a
    little at random and tend to stay."""
    size = len(vocab.shares)
    noise = np.exp(np.random.default_rng(12).normal(size=(size, STATES)) * 0.5)
    even = np.ones(STATES)
    model = _parameters(StateModel(even, even, 20 * np.eye(STATES) + 1, vocab.shares[:, None] * noise * 1e4), vocab.shares)
    history = []
    for _ in range(rounds):

        def count(batches: Iterator[pa.RecordBatch], model: StateModel = model) -> Iterator[pa.RecordBatch]:
            sums = StateModel(np.zeros(STATES), np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((size, STATES)))
            total = tokens = 0.0
            for batch in batches:
                data, bounds = _symbols(batch["symbols"])
                total += _count_walks(model, data, bounds, sums)
                tokens += bounds[-1] - bounds[0]
            if tokens:
                extra = np.zeros((1, STATES))
                extra[0, :2] = total, tokens
                table = np.vstack([sums.first, sums.later, extra, sums.moves, sums.emits])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table))), *map(pa.array, table.T)], ["slot", *names])

        names = [f"s{k}" for k in range(STATES)]
        parts = encoded.select("symbols").mapInArrow(count, "slot long, " + ", ".join(f"{c} double" for c in names))
        found = parts.groupBy("slot").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
        if not len(found):
            break
        table = np.zeros((size + STATES + 3, STATES))
        table[found["slot"].to_numpy()] = np.column_stack([found[c].to_numpy() for c in names])
        history.append(table[2, 0] / table[2, 1])
        model = _parameters(StateModel(table[0], table[1], table[3 : 3 + STATES], table[3 + STATES :]), vocab.shares)
    return model, history


def log_likelihoods(model: StateModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 of the probability of each text's symbols, summed over all walks through the states."""
    first, moves, emits = (x.astype(np.float64) for x in (model.first, model.moves, model.emits))
    text, number, start, length = _stretches(bounds, SCORE_STRETCH)
    logs = np.zeros(len(text))
    passed = np.zeros((len(text), STATES, STATES))
    for opens in (True, False):
        chosen = np.flatnonzero((number == 0) == opens)
        for pick, tokens, live in _side_by_side(data, start[chosen], length[chosen]):
            # the opening stretch starts from known chances, a later one from each state in turn
            now = np.broadcast_to(first if opens else np.eye(STATES), (len(pick), 1 if opens else STATES, STATES))
            for t, m in enumerate(live):
                if m < len(now):
                    passed[chosen[pick[m : len(now)]], : now.shape[1]] = now[m:]
                    now = now[:m]
                stepped = now if opens and not t else (now.reshape(-1, STATES) @ moves).reshape(now.shape)
                now = stepped * emits[tokens[t, :m]][:, None, :]
                scale = now.sum(axis=(1, 2))
                logs[chosen[pick[:m]]] += np.log10(scale)
                now = now / scale[:, None, None]
            passed[chosen[pick[: len(now)]], : now.shape[1]] = now
    result = np.bincount(text, weights=logs, minlength=len(bounds) - 1)
    state = passed[number == 0][:, 0]
    for k in range(1, int(number.max(initial=0)) + 1):
        part = np.flatnonzero(number == k)
        after = np.einsum("ns,nst->nt", state[text[part]], passed[part])
        scale = after.sum(axis=1)
        result[text[part]] += np.log10(scale)
        state[text[part]] = after / scale[:, None]
    return result


def scored_texts(encoded: DataFrame, model: StateModel) -> DataFrame:
    """``encoded`` with ``walks``, log10 of the probability of its symbols, in their place."""
    keep = [c for c in encoded.columns if c not in ("symbols", "others")]
    schema = T.StructType([*(encoded.schema[c] for c in keep), T.StructField("walks", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                walks = log_likelihoods(model, *_symbols(batch["symbols"]))
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(walks)], schema.names)

    return encoded.select(*keep, "symbols").mapInArrow(score, schema)


def language_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """``docs`` (text) without the text, with the columns below; those with a name among them are replaced.

    The model learns from the rows where ``held_out`` is not true. ``n_tokens``: the words, split at
    white space and lower-cased in A-Z, and the end of the text; ``n_known``: those seen in training;
    ``train_tokens``: all tokens in training; ``base_score``: log10 of the text's probability when
    tokens are drawn by their training counts plus one; ``score``: the same by the hidden Markov
    model. NULL texts count as empty. Each repeated row is learned from and scored. Texts of any
    length are scored whole. An empty table gives no rows.
    """
    names = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rows = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    counts = written(word_counts(rows.where("not held_out")), "word-counts")
    vocab = vocabulary(counts)
    keep = [c for c in docs.columns if c not in ("text", *names)]
    # The numbers tie a text to its rare words; they are stored before they are used.
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "held_out", F.struct(F.lit(1).alias("_"), *keep).alias("own"), "text")
    encoded = written(encoded_texts(numbered, vocab), "encoded-texts")
    model, _ = train_states(encoded.where("not held_out"), vocab)

    logs = counts.where(F.col("word") != END).select("word", F.log10(F.col("n") + 1.0).alias("log"))
    rare = (
        encoded.select("row", F.explode("others").alias("word"))
        .join(logs.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("more_known"), F.sum("log").alias("more_log"))
    )
    end_log, known_ends = float(np.log10(vocab.ends + 1.0)), int(vocab.ends > 0)
    more = F.coalesce("more_log", F.lit(0.0))
    even = float(np.log10(vocab.tokens + vocab.different + 1.0))
    return (
        scored_texts(encoded, model)
        .join(rare, "row", "left")
        .select(
            *[F.col("own")[c].alias(c) for c in keep],
            "held_out",
            "n_tokens",
            (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + known_ends).alias("n_known"),
            F.lit(vocab.tokens).cast("long").alias("train_tokens"),
            (F.col("known_log") + more + end_log - F.col("n_tokens") * even).alias("base_score"),
            (F.col("walks") + F.col("class_log") + more).alias("score"),
        )
    )


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is; a seventh of them, by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_scores(read_table(spark, data_dir, "documents").select("doc_id", "text"), held_out)
